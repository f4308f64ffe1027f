"""Forecast daily sales counts per product category.

A forecast multiplies the category's recent level by a day-of-week factor and a yearly seasonal factor
estimated from the same weeks in prior years. Both factors are shrunk toward 1 when sales are sparse.

All three components use medians over weeks, so no sales are discarded, yet a one-day outlier such as
a booked backlog does not distort the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import null_to_zero
from starloom.reports.revenue import YEAR_AGO_DAYS
from starloom.reports.star import read_dated_sales, last_date
from starloom.schema import DIM_PRODUCT
from starloom.sources.tables import open_tables
from starloom.workspace import materialize

HORIZON_DAYS = 28

# Smoothing pseudo-counts, added to the numerator and denominator of the per-fold weekday and seasonal factors.
WEEKDAY_PRIOR = 2
SEASON_PRIOR = 12

# Weeks are assigned round-robin to this many folds, and weekday factors are estimated separately for each.
FOLDS = 5


def _median_of(value: Column, count: int, fill_value: float) -> Column:
    """Compute a group's median after padding it to `count` values with `fill_value`."""
    observed = F.collect_list(value.cast("double"))
    sorted_values = F.sort_array(
        F.concat(observed, F.array_repeat(F.lit(fill_value), count - F.size(observed)))
    )
    return (sorted_values[(count - 1) // 2] + sorted_values[count // 2]) / 2


def _sum_sales_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("sales"))))


def _levels(history: DataFrame, max_age_days: Column) -> DataFrame:
    """Estimate each category's expected daily sales as `level`. `week` counts back from the cutoff date."""
    # In each year, season 0 corresponds to the weeks leading up to the cutoff, and season -1 to the weeks after it.
    age_days = 7 * F.col("week")
    years_back = F.col("years_back")
    seasons = (
        history.groupBy("category", "week")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("years_back", F.floor((age_days + HORIZON_DAYS) / YEAR_AGO_DAYS))
        .groupBy(
            "category",
            years_back,
            F.floor((age_days - years_back * YEAR_AGO_DAYS) / HORIZON_DAYS).alias(
                "season"
            ),
        )
        .agg(_median_of(F.col("sales"), HORIZON_DAYS // 7, 0.0).alias("sales"))
    )
    is_whole_year = (years_back > 0) & (
        years_back * YEAR_AGO_DAYS + HORIZON_DAYS - 1 <= max_age_days
    )
    sales_after, sales_before = (
        _sum_sales_where(F.expr(f"is_whole_year AND season = {index}")) + SEASON_PRIOR
        for index in (-1, 0)
    )
    level = (
        _sum_sales_where(F.expr("years_back = 0 AND season = 0"))
        / 7
        * sales_after
        / sales_before
    )
    return (
        seasons.withColumn("is_whole_year", is_whole_year)
        .groupBy("category")
        .agg(level.alias("level"))
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each category's `weekday_factors`, ordered Monday to Sunday."""
    factors = (
        (_sum_sales_where(F.weekday("full_date") == weekday) + WEEKDAY_PRIOR)
        / (F.sum("sales") / 7 + WEEKDAY_PRIOR)
        for weekday in range(7)
    )
    folds = history.groupBy("category", F.col("week") % FOLDS).agg(
        F.array(*factors).alias("factors")
    )
    medians = (
        _median_of(F.col("factors")[weekday], FOLDS, 1.0) for weekday in range(7)
    )
    return folds.groupBy("category").agg(F.array(*medians).alias("weekday_factors"))


def forecast(daily_sales: DataFrame, cutoff_date: Column) -> DataFrame:
    """Return `forecast_sales` per `category` for each of the HORIZON_DAYS days after `cutoff_date`.

    `daily_sales` contains `sales` per `category` and `full_date`. Missing dates count as 0, and dates after
    `cutoff_date` are ignored.
    """
    age_days = F.datediff(cutoff_date, "full_date")
    history = daily_sales.filter(age_days >= 0).withColumn(
        "week", F.floor(age_days / 7)
    )
    model = _levels(history, daily_sales.agg(F.max(age_days)).scalar()).join(
        _weekday_factors(history), "category"
    )
    dates = F.explode(
        F.sequence(F.date_add(cutoff_date, 1), F.date_add(cutoff_date, HORIZON_DAYS))
    )
    prediction = F.col("level") * F.col("weekday_factors")[F.weekday("full_date")]
    return model.withColumn("full_date", dates).select(
        "category", "full_date", prediction.alias("forecast_sales")
    )


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the latest four weeks using the preceding history, returning forecasts and actuals per category."""
    tables = open_tables(spark, data_dir)
    daily_sales = (
        read_dated_sales(tables)
        .join(tables.read(DIM_PRODUCT), "product_id", "left")
        .groupBy(F.struct("product_category").alias("category"), "full_date")
        .agg(F.count("*").alias("sales"))
    )
    daily_sales = materialize(daily_sales, "daily-sales")
    return (
        forecast(daily_sales, F.date_sub(last_date(daily_sales), HORIZON_DAYS))
        .join(daily_sales, ["category", "full_date"], "left")
        .select(
            "category.*",
            "full_date",
            null_to_zero("sales").alias("actual_sales"),
            "forecast_sales",
        )
    )
