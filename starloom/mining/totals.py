"""Imputation of missing sale totals.

A total is estimated as quantity times unit price. The model uses each product's median unit price,
which is robust to outliers in both quantities and totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import is_known_member
from starloom.functions.numbers import INTEGER_RANGES, is_finite
from starloom.mining.holdout import is_held_out
from starloom.operators.balance import skew_aware_join
from starloom.schema import AMOUNT_TYPE, DIM_PRODUCT, FACT_SALES
from starloom.sources.tables import open_tables

# Sentinel values that lenient casting produces for unparseable or overflowing input.
UNKNOWN_QUANTITIES = (0, *INTEGER_RANGES["int"])
# With fewer training sales than this, a product's list price is a better predictor than its median price.
MIN_SALES = 3


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1_000)


def _list_prices(products: DataFrame) -> DataFrame:
    price = F.col("product_price")
    has_valid_price = (
        is_known_member("product_id")
        & (price > 0)
        & F.isnotnull(price.try_cast(AMOUNT_TYPE))
    )
    return products.filter(has_valid_price).select(
        "product_id", price.alias("list_price")
    )


def _known_quantity() -> Column:
    """Return the sale quantity, or null if it is unknown."""
    return F.when(
        ~F.col("sale_quantity").isin(*UNKNOWN_QUANTITIES), F.col("sale_quantity")
    )


def estimate_totals(
    training: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a finite `estimated_total` to `facts`, fitted on `training`. It is null only if there is no training data."""
    total = F.col("sale_total_price").cast("double")
    quantity = _known_quantity()
    paid_price = total / quantity
    global_medians = training.agg(
        *map(_approx_median, (total, quantity, paid_price))
    ).first()
    median_total, median_quantity, median_price = (
        F.lit(value).cast("double") for value in global_medians
    )

    product_stats = training.groupBy("product_id").agg(
        _approx_median(paid_price).alias("paid_price"),
        F.count(paid_price).alias("sales"),
    )
    prices = product_stats.join(_list_prices(products), "product_id", "full")
    median_price_ratio = prices.agg(
        _approx_median(F.col("paid_price") / F.col("list_price"))
    ).scalar()
    unit_price = F.coalesce(
        F.when(F.col("sales") >= MIN_SALES, F.col("paid_price")),
        F.col("list_price") * median_price_ratio,
        "paid_price",
        median_price,
    )
    raw_estimate = F.coalesce(quantity, median_quantity) * unit_price
    estimate = F.when(is_finite(raw_estimate), raw_estimate).otherwise(median_total)
    return skew_aware_join(facts, prices, ["product_id"], "left").select(
        *facts.columns, estimate.alias("estimated_total")
    )


def estimate_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate totals for facts that are missing one, and for the holdout set used to evaluate the model."""
    star = open_tables(spark, data_dir)
    facts = star.read(FACT_SALES)
    is_training = F.isnotnull("sale_total_price") & ~is_held_out("sale_id")
    estimated = estimate_totals(
        facts.filter(is_training), facts.filter(~is_training), star.read(DIM_PRODUCT)
    )
    return estimated.select("sale_id", "sale_total_price", "estimated_total")
