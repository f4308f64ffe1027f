"""Product recommendations using item-to-item collaborative filtering.

Similarity is based on how often customers bought two products consecutively, so training uses one
pair per purchase rather than all pairs of a customer's products. A candidate's score is its highest
similarity to any product the customer has bought; unrelated candidates rank below these, by
popularity. The result is the exact top N over the whole catalogue, computed without a cross join
of customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import is_known_member
from starloom.operators.balance import (
    skew_aware_join,
    many_to_many,
    estimate_partition_count,
)
from starloom.operators.ordered import with_window_columns
from starloom.reports.star import read_dated_sales, last_date
from starloom.sources.tables import open_tables
from starloom.workspace import materialize

# Smoothing term added to each product's total pair count, to down-weight rarely bought products.
SHRINKAGE = 10
# Approximate number of (customer, candidate) pairs that each task generates or compares.
CANDIDATES_PER_TASK = 1_000_000

_PURCHASE_KEY = ["customer_id", "product_id"]
_RANKS_PER_ROW = 1_000


def fit_rankings(purchases: DataFrame) -> DataFrame:
    """Rank the products related to each `source` product, returning their `score` and 1-based rank `place`.

    The null source is a popularity fallback that ranks all products by distinct buyers. Its scores are
    negative, so they sort below every similarity score.
    """
    order_by = ["full_date", "sale_id"]
    pair_counts = (
        with_window_columns(
            purchases,
            ["customer_id"],
            order_by,
            previous={"other": F.col("product_id")},
        )
        .filter("other != product_id")
        .selectExpr(
            "stack(2, other, product_id, product_id, other) AS (source, product_id)"
        )
        .groupBy("source", "product_id")
        .agg(F.count("*").alias("times"))
    )
    totals = pair_counts.groupBy("source").agg(
        (F.sum("times") + SHRINKAGE).alias("total")
    )
    related = skew_aware_join(pair_counts, totals, ["source"]).selectExpr(
        "source", "product_id", "times / total AS score"
    )
    popular = purchases.groupBy("product_id").agg(
        (-1 / F.count_distinct("customer_id")).alias("score")
    )
    scored = related.unionByName(popular, allowMissingColumns=True).withColumn(
        "descent", -F.col("score")
    )
    scored = materialize(scored, "relations")
    return with_window_columns(
        scored, ["source"], ["descent", "product_id"], running={"place": F.lit(1)}
    ).drop("descent")


def _get_top_candidates(
    sources: DataFrame, rankings: DataFrame, top_n: int, num_partitions: int
) -> DataFrame:
    """Return the `top_n` highest-ranked candidates for each customer and source."""
    # Wrap the join key in a struct so that the null source matches too.
    sources, rankings = (
        df.withColumn("ranking", F.struct("source")) for df in (sources, rankings)
    )
    top_ranked = rankings.filter(F.col("place") <= top_n).drop("source")
    return many_to_many(sources, top_ranked, ["ranking"], num_partitions).drop(
        "ranking"
    )


def _get_extended_candidates(
    underfilled: DataFrame, purchased: DataFrame, rankings: DataFrame, list_length: int
) -> DataFrame:
    """Return enough candidates per underfilled (customer, source) to fill a list after excluding all past purchases."""
    required_counts = purchased.groupBy("customer_id").agg(
        (F.count("*") + list_length).alias("needed")
    )
    ranking_sizes = rankings.groupBy("source").agg(F.count("*").alias("length"))
    depths = skew_aware_join(
        skew_aware_join(underfilled, required_counts, ["customer_id"]),
        ranking_sizes,
        ["source"],
    )
    # Explode the ranks in two steps, so that no single row holds a large customer's entire range.
    ranks = (
        depths.selectExpr("customer_id", "source", "least(needed, length) AS depth")
        .withColumn("first", F.expr(f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L))"))
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, depth)))"
            ),
        )
    )
    return skew_aware_join(ranks.drop("depth", "first"), rankings, ["source", "place"])


def recommend(purchases: DataFrame, list_length: int = 10) -> DataFrame:
    """Return the top `list_length` products for each customer, among those that only other customers have bought.

    Only the first `list_length` unpurchased products of a ranking can be recommended. They are nearly always
    within its top `2 * list_length`; if the customer has bought most of those, more candidates are fetched.

    Each purchase fans out to a full set of top candidates. Spark sizes partitions by a join's input bytes and
    does not account for fan-out, so the partition count is set explicitly from the number of candidates.
    """
    rankings = materialize(fit_rankings(purchases), "rankings")
    purchased = purchases.select(*_PURCHASE_KEY).distinct()
    sources = purchases.selectExpr(
        "customer_id", "explode(array(product_id, NULL)) AS source"
    ).distinct()
    sources = materialize(sources, "sources")
    num_partitions = estimate_partition_count(
        purchases.sparkSession, sources.count() * 2 * list_length, CANDIDATES_PER_TASK
    )
    top_candidates = _get_top_candidates(
        sources, rankings, 2 * list_length, num_partitions
    )
    # Spark would push a semi join below the repartition. `purchased` is distinct, so an inner join is equivalent.
    purchased_candidates = top_candidates.repartition(
        num_partitions, *_PURCHASE_KEY
    ).join(purchased, _PURCHASE_KEY)
    underfilled = (
        purchased_candidates.groupBy("customer_id", "source")
        .count()
        .filter(F.col("count") > list_length)
    )

    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        top_candidates.unionByName(
            _get_extended_candidates(underfilled, purchased, rankings, list_length)
        )
        .repartition(num_partitions, *_PURCHASE_KEY)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"))
        .join(purchased, _PURCHASE_KEY, "left_anti")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("list_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("list_rank") <= list_length)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, held_out_days: int = 90
) -> DataFrame:
    """Recommend ten new products per customer, holding out the last `held_out_days` days for evaluation."""
    sales = read_dated_sales(open_tables(spark, data_dir))
    is_training = F.datediff(last_date(sales), "full_date") >= held_out_days
    purchases = sales.filter(
        is_training & is_known_member("customer_id") & is_known_member("product_id")
    )
    return recommend(
        materialize(
            purchases.select("customer_id", "product_id", "full_date", "sale_id"),
            "purchases",
        )
    )
