"""Seller and supplier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import is_known_member
from starloom.operators.ranks import exact_median, rank_within_group
from starloom.reports.star import read_dated_sales
from starloom.schema import DIM_PRODUCT, DIM_SELLER, DIM_SUPPLIER, FACT_SALES
from starloom.sources.tables import open_tables


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by yearly revenue within their country, and include prior-year revenue. Ties share a rank."""
    star = open_tables(spark, data_dir)
    prior_year_window = (
        Window.partitionBy("seller_id")
        .orderBy(F.col("year_num").cast("int"))
        .rangeBetween(-1, -1)
    )
    yearly_totals = (
        read_dated_sales(star)
        .filter(is_known_member("seller_id"))
        .groupBy("year_num", "seller_id")
        .agg(measures.sale_count(), measures.revenue())
        .withColumn("previous_revenue", F.max("revenue").over(prior_year_window))
        .join(star.read(DIM_SELLER).select("seller_id", "country"), "seller_id")
    )
    return rank_within_group(
        yearly_totals, ["year_num", "country"], -F.col("revenue"), "country_rank"
    ).select(
        "year_num",
        "seller_id",
        "country",
        "sale_count",
        "revenue",
        "country_rank",
        "previous_revenue",
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's sales, distinct products and stores, median sale total and average product rating."""
    star = open_tables(spark, data_dir)
    facts = star.read(FACT_SALES)
    ratings = star.read(DIM_PRODUCT).filter(F.col("product_rating").between(1, 5))
    sales_metrics = (
        facts.groupBy("supplier_email", "product_id")
        .agg(measures.sale_count(), measures.revenue())
        .join(ratings, "product_id", "left")
        .groupBy("supplier_email")
        .agg(
            *measures.rolled_up_totals(),
            F.count("*").alias("product_count"),
            F.avg("product_rating").alias("average_rating"),
        )
    )
    store_counts = facts.groupBy("supplier_email").agg(
        F.count_distinct("store_key").alias("store_count")
    )
    medians = exact_median(
        facts, ["supplier_email"], "sale_total_price", "median_total"
    )

    scorecard = star.read(DIM_SUPPLIER)
    for metrics in (sales_metrics, store_counts, medians):
        scorecard = scorecard.join(metrics, "supplier_email", "left")
    return scorecard.select(
        "supplier_email",
        "supplier_name",
        *(
            measures.null_to_zero(name).alias(name)
            for name in ("sale_count", "product_count", "store_count")
        ),
        measures.as_revenue("revenue").alias("revenue"),
        "median_total",
        "average_rating",
    )
