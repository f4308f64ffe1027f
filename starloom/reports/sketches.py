"""Approximate aggregations using small sketches that are built in parallel and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import is_known_member
from starloom.reports.star import read_dated_sales
from starloom.schema import AMOUNT_TYPE, DIM_PRODUCT, FACT_SALES
from starloom.sources.tables import Tables, open_tables
from starloom.workspace import new_folder, write_and_read

# 2**14 registers give a standard error of 0.8% in about 16 KB.
SKETCH_BITS = 14

PERCENTILES = (1, 25, 50, 75, 95, 99)
# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def build_monthly_buyer_sketches(star: Tables) -> DataFrame:
    """Return each month's count of dated sales to known customers, and a HyperLogLog sketch of those customers."""
    return (
        read_dated_sales(star)
        .filter(is_known_member("customer_id"))
        .groupBy("year_num", "month_num")
        .agg(
            measures.sale_count(),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into sale counts and estimated distinct buyers per month, per year and overall."""
    return sketches.rollup("year_num", "month_num").agg(
        F.sum("sale_count").alias("sale_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches to `target`, and use them to estimate distinct buyers per month, per year and overall."""
    sketches = build_monthly_buyer_sketches(open_tables(spark, data_dir))
    return estimate_distinct_buyers(
        write_and_read(sketches, target or new_folder(spark, "buyer-sketches"))
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the sale totals in each product category; every estimate is an observed value."""
    star = open_tables(spark, data_dir)
    # The quantile sketch stores doubles, which represent whole cents exactly.
    cents = (F.col("sale_total_price") * 100).cast("bigint")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return (
        star.read(FACT_SALES)
        .filter(F.isnotnull("sale_total_price"))
        .join(star.read(DIM_PRODUCT), "product_id", "left")
        .groupBy("product_category")
        .agg(measures.sale_count(), estimates.alias("estimates"))
        .select(
            "product_category",
            "sale_count",
            F.posexplode("estimates").alias("index", "cents"),
        )
        .select(
            "product_category",
            F.lit(list(PERCENTILES))[F.col("index")].alias("percentile_num"),
            "sale_count",
            (F.col("cents").cast("decimal(14)") / 100)
            .cast(AMOUNT_TYPE)
            .alias("total_estimate"),
        )
    )
