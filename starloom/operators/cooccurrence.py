"""Metrics on the item co-occurrence graph, where an edge's weight is the number of baskets containing both items.

The graph is never materialized, because a basket of k items would add k * (k - 1) edges. All metrics
take `basket_items`, with one row per numeric `basket` and `item` ID, and a `basket_size` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join, many_to_many
from starloom.operators.ordered import add_row_numbers
from starloom.session import cached
from starloom.workspace import materialize

# Maximum number of items whose scores (two numbers per item) are small enough to broadcast.
BROADCAST_ITEMS = 2_000_000
# Baskets with more items than this are aggregated across multiple tasks.
LARGE_BASKET = 10_000
# Baskets with up to this many items are cheap to replicate once per item.
SHORT_BASKET = 64

_MEMBERS_PER_TASK = 2_000_000
_ITERATIONS_PER_JOB = 5


def neighbour_counts(basket_items: DataFrame) -> DataFrame:
    """Return the exact `neighbour_count` of each `item` that shares a basket with another.

    Baskets are encoded as bitsets, 64 items per word, and combined with bitwise OR. Short baskets are
    combined per item. Long baskets are combined once per item group (`kind`), the items that appear in
    the same long baskets. Items are numbered group by group, so the bitsets of long baskets are dense.
    """
    basket_items = basket_items.filter("basket_size > 1").withColumn(
        "is_long", F.col("basket_size") > SHORT_BASKET
    )
    # Fingerprint each item's long baskets with two hash sums (96 bits in total) to avoid collecting them.
    hash_sums = (
        f"sum(IF(is_long, CAST({hash_function}(basket) AS decimal(28)), 0))"
        for hash_function in ("xxhash64", "hash")
    )
    items = basket_items.groupBy("item").agg(
        F.expr(f"struct({', '.join(hash_sums)}) AS kind")
    )
    items, _ = add_row_numbers(items, ["kind", "item"], "number")
    basket_items = skew_aware_join(basket_items, items, ["item"])
    bitsets = basket_items.groupBy(
        "basket", "is_long", F.shiftright("number", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, CAST(number & 63 AS int))) AS bits"))

    item_groups = basket_items.filter("is_long").select("basket", "kind").distinct()
    long_bitsets = many_to_many(
        item_groups, bitsets.filter("is_long"), ["basket"]
    ).groupBy("kind", "word")
    long_bitsets = materialize(
        long_bitsets.agg(F.bit_or("bits").alias("far_bits")), "united-baskets"
    )
    short_bitsets = (
        basket_items.filter("NOT is_long")
        .select("basket", "item", "kind")
        .join(bitsets.filter("NOT is_long"), "basket")
    )
    short_bitsets = short_bitsets.groupBy("item", "kind", "word").agg(
        F.bit_or("bits").alias("bits")
    )

    group_counts = long_bitsets.groupBy("kind").agg(
        F.sum(F.bit_count("far_bits")).alias("reached")
    )
    long_counts = skew_aware_join(items, group_counts, ["kind"]).select(
        "item", "reached"
    )
    short_only_counts = skew_aware_join(
        short_bitsets, long_bitsets, ["kind", "word"], "left"
    ).selectExpr("item", "bit_count(bits & ~nvl(far_bits, 0))")
    return (
        long_counts.union(short_only_counts)
        .groupBy("item")
        .agg((F.sum("reached") - 1).alias("neighbour_count"))
    )


def page_rank(basket_items: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the weighted PageRank `score` of each `item` that shares a basket with another.

    Each iteration sums the items' contributions per basket, and gives each item that sum minus its own
    contribution. The cost therefore scales with the number of input rows, regardless of basket size.

    The input is cached, sorted by basket. If the scores can be broadcast and no basket is large, it is
    never reshuffled; otherwise each iteration uses shuffle joins whose skewed keys Spark can split.
    """
    basket_items = basket_items.filter("basket_size > 1")
    items = basket_items.groupBy("item").agg(
        F.sum(F.col("basket_size") - 1).alias("weight"),
        F.count("*").alias("baskets"),
        F.max("basket_size").alias("largest"),
    )
    items = materialize(items, "items")
    item_count, row_count, max_basket_size = items.agg(
        F.count("*"), F.sum("baskets"), F.max("largest")
    ).first()
    scores = items.select("item", F.lit(1 / max(item_count, 1)).alias("score"))
    if not item_count:
        return scores

    can_broadcast = item_count <= BROADCAST_ITEMS
    has_large_basket = max_basket_size > LARGE_BASKET
    new_score = (1 - damping) / item_count + damping * F.sum(
        F.col("paid_in") - F.col("payment")
    )
    num_partitions = max(
        basket_items.sparkSession.sparkContext.defaultParallelism,
        row_count // _MEMBERS_PER_TASK,
    )
    links = skew_aware_join(basket_items, items, ["item"]).select(
        "basket", "item", "weight"
    )
    links = links.repartition(
        num_partitions, "basket", *(["item"] if has_large_basket else [])
    )
    with cached(links.sortWithinPartitions("basket")) as links:
        for remaining in reversed(range(iterations)):
            scored = (
                links.join(F.broadcast(scores), "item")
                if can_broadcast
                else skew_aware_join(links, scores, ["item"])
            )
            contributions = scored.selectExpr(
                "basket", "item", "score / weight AS payment"
            )
            scores = (
                _with_basket_sums(contributions, has_large_basket)
                .groupBy("item")
                .agg(new_score.alias("score"))
            )
            if has_large_basket or remaining % _ITERATIONS_PER_JOB == 0:
                scores = materialize(scores, "scores")
    return scores


def _with_basket_sums(contributions: DataFrame, has_large_basket: bool) -> DataFrame:
    if has_large_basket:
        return skew_aware_join(
            contributions,
            contributions.groupBy("basket").agg(F.sum("payment").alias("paid_in")),
            ["basket"],
        )
    return contributions.withColumn(
        "paid_in", F.sum("payment").over(Window.partitionBy("basket"))
    )
