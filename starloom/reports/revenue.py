"""Revenue reports by time, geography and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.reports.star import read_known_dates
from starloom.schema import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE, FACT_SALES
from starloom.sources.tables import open_tables

# 52 weeks, so that a day is compared with the same weekday of the prior year.
YEAR_AGO_DAYS = 364


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, units, revenue and the average total by month and product category."""
    star = open_tables(spark, data_dir)
    average_total = measures.safe_divide(
        F.sum("sale_total_price"), F.count("sale_total_price")
    )
    return (
        star.read(FACT_SALES)
        .join(star.read(DIM_DATE), "date_key", "left")
        .join(star.read(DIM_PRODUCT), "product_id", "left")
        .groupBy("year_num", "month_num", "product_category")
        .agg(
            measures.sale_count(),
            measures.quantity(),
            measures.revenue(),
            average_total.alias("average_total"),
        )
    )


def store_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, stores and revenue from city (level 3) to state, country and the grand total (level 0)."""
    star = open_tables(spark, data_dir)
    geo_columns = ["store_country", "store_state", "store_city"]
    sale_count, revenue = measures.rolled_up_totals()
    level = len(geo_columns) - F.bit_count(F.grouping_id())
    # Each store has one location, so after pre-aggregating by store, the row count is the distinct store count.
    return (
        star.read(FACT_SALES)
        .groupBy("store_key")
        .agg(measures.sale_count(), measures.revenue())
        .join(star.read(DIM_STORE), "store_key", "left")
        .rollup(*geo_columns)
        .agg(
            level.alias("rollup_level"),
            sale_count,
            F.count("*").alias("store_count"),
            revenue,
        )
        .select("rollup_level", *geo_columns, "sale_count", "store_count", "revenue")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue on a gapless date spine, with rolling seven-day, year-to-date and prior-year revenue."""
    star = open_tables(spark, data_dir)
    daily_totals = (
        star.read(FACT_SALES)
        .groupBy("date_key")
        .agg(measures.sale_count(), measures.revenue())
        .join(read_known_dates(star), "date_key")
    )
    date_spine = daily_totals.selectExpr(
        "min(full_date) AS first_day", "max(full_date) AS last_day"
    ).selectExpr(
        "posexplode(sequence(first_day, last_day)) AS (days_passed, full_date)"
    )
    # Shift each day's totals forward to every date whose lookback includes them.
    lags = [*range(7), YEAR_AGO_DAYS]
    lagged_totals = daily_totals.withColumn("lag", F.explode(F.lit(lags))).withColumn(
        "full_date", F.date_add("full_date", "lag")
    )
    metrics = lagged_totals.groupBy("full_date").agg(
        F.expr("sum(sale_count) FILTER (WHERE lag = 0) AS sale_count"),
        F.expr("sum(revenue) FILTER (WHERE lag = 0) AS that_day"),
        F.expr("sum(revenue) FILTER (WHERE lag < 7) AS that_week"),
        F.expr(f"sum(revenue) FILTER (WHERE lag = {YEAR_AGO_DAYS}) AS year_ago"),
    )
    ytd_window = Window.partitionBy(F.year("full_date")).orderBy("full_date")
    return date_spine.join(metrics, "full_date", "left").select(
        "full_date",
        measures.null_to_zero("sale_count").alias("sale_count"),
        measures.as_revenue("that_day").alias("revenue"),
        measures.as_revenue("that_week").alias("revenue_7d"),
        measures.as_revenue(F.sum("that_day").over(ytd_window)).alias("revenue_ytd"),
        F.when(
            F.col("days_passed") >= YEAR_AGO_DAYS, measures.as_revenue("year_ago")
        ).alias("revenue_year_ago"),
    )


def pet_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, customers and revenue by every combination of customer country, pet type and product category.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for country, 2 for pet type and 1 for category. A customer
    has one country and one pet type, so customer counts are additive across those two. Only the category is rolled
    up per customer, which replaces eight distinct counts with plain sums.
    """
    star = open_tables(spark, data_dir)
    sale_count, revenue = measures.rolled_up_totals()
    customer_totals = (
        star.read(FACT_SALES)
        .join(star.read(DIM_PRODUCT), "product_id", "left")
        .groupingSets(
            [["customer_id", "product_category"], ["customer_id"]],
            "customer_id",
            "product_category",
        )
        .agg(
            F.grouping("product_category").alias("any_category"),
            measures.sale_count(),
            measures.revenue(),
        )
    )
    category_columns = ["any_category", "product_category"]
    customer_columns = ["country", "pet_type"]
    grouping_id = (
        F.grouping("country") * 4 + F.grouping("pet_type") * 2 + F.col("any_category")
    )
    return (
        customer_totals.join(star.read(DIM_CUSTOMER), "customer_id", "left")
        .groupingSets(
            [
                category_columns + subset
                for subset in (customer_columns, ["country"], ["pet_type"], [])
            ],
            *category_columns,
            *customer_columns,
        )
        .agg(
            grouping_id.alias("rolled_up"),
            sale_count,
            F.count("*").alias("customer_count"),
            revenue,
        )
        .select(
            "rolled_up",
            *customer_columns,
            "product_category",
            "sale_count",
            "customer_count",
            "revenue",
        )
    )
