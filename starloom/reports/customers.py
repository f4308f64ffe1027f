"""Customer reports. The default member, which represents all sales without a customer, is excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import is_known_member
from starloom.operators.ordered import add_row_numbers, with_window_columns
from starloom.reports.star import read_dated_sales, read_known_dates
from starloom.schema import DIM_CUSTOMER, FACT_SALES
from starloom.sources.tables import open_tables


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases and assign a revenue decile, 1 being the highest."""
    star = open_tables(spark, data_dir)
    purchase_totals = (
        star.read(FACT_SALES)
        .join(read_known_dates(star), "date_key", "left")
        .groupBy("customer_id")
        .agg(
            measures.sale_count(),
            F.count_distinct(
                F.when(is_known_member("product_id"), F.col("product_id"))
            ).alias("product_count"),
            measures.revenue(),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    customers = (
        star.read(DIM_CUSTOMER)
        .filter(is_known_member("customer_id"))
        .join(purchase_totals, "customer_id", "left")
        .select(
            "customer_id",
            measures.null_to_zero("sale_count").alias("sale_count"),
            measures.null_to_zero("product_count").alias("product_count"),
            measures.as_revenue("revenue").alias("revenue"),
            "first_date",
            "last_date",
        )
    )
    ranked, customer_count = add_row_numbers(
        customers, [F.desc("revenue"), "customer_id"], "place"
    )
    decile = F.expr(f"CAST(1 + 10 * (place - 1) DIV {max(customer_count, 1)} AS int)")
    return ranked.withColumn("revenue_decile", decile).drop("place")


def customer_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's dated sales in order, with running revenue and the days since the previous sale."""
    sales = read_dated_sales(open_tables(spark, data_dir)).filter(
        is_known_member("customer_id")
    )
    history = with_window_columns(
        sales,
        ["customer_id"],
        ["full_date", "sale_id"],
        running={
            "sale_num": F.lit(1),
            "spent": measures.null_to_zero("sale_total_price"),
        },
        previous={"previous_date": F.col("full_date")},
    )
    return history.select(
        "sale_id",
        "customer_id",
        "full_date",
        "sale_num",
        F.datediff("full_date", "previous_date").alias("days_since_previous"),
        measures.as_revenue("spent").alias("running_revenue"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month.

    Both windows have one row per month in each partition, so partition size does not grow with sales volume.
    """
    active_months = (
        read_dated_sales(open_tables(spark, data_dir))
        .filter(is_known_member("customer_id"))
        .groupBy("customer_id", F.trunc("full_date", "month").alias("month"))
        .agg(measures.revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            measures.sum_revenue("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )
