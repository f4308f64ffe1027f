"""Product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.dates import try_parse_date
from starloom.functions.keys import is_known_member
from starloom.reports.star import read_dated_sales
from starloom.schema import DIM_PRODUCT, FACT_SALES
from starloom.sources.tables import open_tables


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the `top_n` products by revenue in each category, with their share of the category's revenue."""
    star = open_tables(spark, data_dir)
    product_totals = (
        star.read(FACT_SALES)
        .filter(is_known_member("product_id"))
        .groupBy("product_id")
        .agg(measures.quantity(), measures.revenue())
        .join(star.read(DIM_PRODUCT), "product_id")
        .withColumn("category", F.struct("product_category"))
    )
    # Aggregate category totals separately so that Spark can apply the top-N limit in each task before the window.
    category_totals = product_totals.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = product_totals.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    ).filter(F.col("revenue_rank") <= top_n)
    return top_products.join(category_totals, "category").select(
        "product_id",
        "product_category",
        "revenue_rank",
        "product_name",
        "quantity",
        "revenue",
        measures.safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
            "revenue_share"
        ),
    )


def sales_outside_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales made before their product's release or after its expiry. An unparseable date sets no limit."""
    star = open_tables(spark, data_dir)
    shelf_lives = (
        star.read(DIM_PRODUCT)
        .filter(is_known_member("product_id"))
        .select(
            "product_id",
            try_parse_date(F.col("product_release_date")).alias("released"),
            try_parse_date(F.col("product_expiry_date")).alias("expires"),
        )
    )
    is_before_release = F.col("full_date") < F.col("released")
    return (
        read_dated_sales(star)
        .join(shelf_lives, "product_id")
        .filter(is_before_release | (F.col("full_date") > F.col("expires")))
        .select(
            "sale_id",
            "product_id",
            "full_date",
            F.when(is_before_release, "before_release")
            .otherwise("after_expiry")
            .alias("finding"),
            F.when(is_before_release, F.col("released"))
            .otherwise(F.col("expires"))
            .alias("limit_date"),
        )
        .withColumn("days_outside", F.abs(F.datediff("full_date", "limit_date")))
    )
