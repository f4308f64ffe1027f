"""Frequent itemset mining."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join, many_to_many
from starloom.operators.upsert import union_all
from starloom.workspace import materialize

# Maximum basket size for FP-growth, which stores each basket in one row and recurses once per item.
LONG_BASKET = 200
# FP-growth also sends all frequent items to every task, so it is skipped if there could be more than this many.
MANY_ITEMS = 2_000_000


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the sorted `items` and `basket_count` of each set of two or more items in at least `min_baskets` baskets.

    `basket_items` has one row per numeric `basket` and `item` ID. The result is exact for baskets of any size.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    basket_items = materialize(
        skew_aware_join(
            basket_items.select("basket", "item"), frequent_items, ["item"], "left_semi"
        ),
        "frequent-items",
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count, max_size, total_size = (
        basket_sizes.filter("size > 1")
        .agg(F.count("*"), F.max("size"), F.sum("size"))
        .first()
    )
    if basket_count and (
        max_size > LONG_BASKET or total_size // min_baskets > MANY_ITEMS
    ):
        return _grow_itemsets(basket_items, basket_sizes, min_baskets)

    baskets = (
        basket_items.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
    )
    itemsets = (
        FPGrowth(minSupport=min((min_baskets - 0.5) / max(basket_count, 1), 1.0))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") > 1) & (F.col("freq") >= min_baskets)
    ).select(F.sort_array("items").alias("items"), F.col("freq").alias("basket_count"))


def _grow_itemsets(
    basket_items: DataFrame, basket_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Extend frequent itemsets one item at a time using joins, so that no basket has to fit into a single row.

    Candidates are generated mainly from short baskets, then checked for support in long ones.
    """
    basket_items = materialize(
        _with_candidate_flags(basket_items, basket_sizes, min_baskets), "basket-roles"
    )
    extension_items = basket_items.filter("proposes").select(
        "basket", "item", "in_long"
    )
    long_basket_items = basket_items.filter("is_long").selectExpr(
        "basket", "item", "proposes AS item_proposes"
    )

    # One row per frequent itemset of the current size and basket that contains it.
    occurrences = basket_items.selectExpr(
        "basket", "is_long", "proposes", "array(item) AS items"
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        extended = many_to_many(
            occurrences.filter("proposes"), extension_items, ["basket"]
        ).filter("item > array_max(items)")
        extended = materialize(extended, "grown-sets")
        max_support = F.count_if(~F.col("is_long")) + F.max("in_long")
        candidates = (
            extended.groupBy("items", "item")
            .agg(max_support.alias("at_most"))
            .filter(F.col("at_most") >= min_baskets)
        )
        long_matches = many_to_many(
            occurrences.filter("is_long"), candidates, ["items"]
        ).join(long_basket_items, ["basket", "item"])
        long_matches = long_matches.withColumn(
            "proposes", F.expr("proposes AND item_proposes")
        )
        next_occurrences = union_all(
            df.selectExpr(
                "basket", "is_long", "proposes", "concat(items, array(item)) AS items"
            )
            for df in (
                extended.filter("NOT is_long"),
                materialize(long_matches, "held-sets"),
            )
        )
        support_counts = next_occurrences.groupBy("items").agg(
            F.count("*").alias("basket_count")
        )
        levels.append(
            materialize(
                support_counts.filter(F.col("basket_count") >= min_baskets),
                "frequent-sets",
            )
        )
        occurrences = materialize(
            skew_aware_join(next_occurrences, levels[-1], ["items"], "left_semi"),
            "set-holders",
        )
    return union_all(levels)


def _with_candidate_flags(
    basket_items: DataFrame, basket_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Add `is_long` (basket is long), `in_long` (the item's long-basket count) and `proposes` (generates candidates).

    A frequent itemset found in no short basket must be in at least `min_baskets` long ones. Long baskets
    therefore only generate candidates from items in that many long baskets, and the `min_baskets - 1`
    longest need not generate any.
    """
    long_baskets = basket_sizes.filter(F.col("size") > LONG_BASKET)
    longest_baskets = (
        long_baskets.orderBy(F.desc("size"), "basket")
        .limit(min_baskets - 1)
        .selectExpr("basket", "true AS is_longest")
    )
    basket_items = skew_aware_join(
        basket_items,
        long_baskets.join(longest_baskets, "basket", "left"),
        ["basket"],
        "left",
    )
    long_basket_counts = basket_items.groupBy("item").agg(
        F.count("size").alias("in_long")
    )
    return skew_aware_join(basket_items, long_basket_counts, ["item"]).selectExpr(
        "basket",
        "item",
        "size IS NOT NULL AS is_long",
        "in_long",
        f"size IS NULL OR (in_long >= {min_baskets} AND is_longest IS NULL) AS proposes",
    )
