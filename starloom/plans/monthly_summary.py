"""Incrementally update a monthly revenue summary from a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.operators.upsert import join_old_and_new, deduplicate_by_key
from starloom.plans.conform import (
    filter_valid_sales,
    feed_position_column,
    sales_from_records,
)
from starloom.schema import DIM_DATE, FACT_SALES, REVENUE_TYPE, SALE_RECORDS, Table
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import Tables, open_tables, read_table
from starloom.workspace import materialize, new_folder

# Facts whose date is missing from `dim_date` are grouped under a null year and month.
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "month": "struct<year_num: smallint, month_num: smallint>",
        "sale_count": "bigint",
        "revenue": REVENUE_TYPE,
    },
    key=("month",),
)


def _aggregate_by_month(totals: DataFrame) -> DataFrame:
    return totals.groupBy(F.struct("year_num", "month_num").alias("month")).agg(
        *measures.rolled_up_totals()
    )


def summarise_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate the given facts into `MONTHLY_SUMMARY` rows."""
    daily_totals = facts.groupBy("date_key").agg(
        measures.sale_count(), measures.revenue()
    )
    return _aggregate_by_month(daily_totals.join(dates, "date_key", "left"))


def apply_backfill_to_summary(
    summary: TableFolder, records: DataFrame, star: Tables
) -> None:
    """Apply a backfill to the summary of `star`: add incoming sales and subtract the stored sales they replace."""
    sales = filter_valid_sales(
        sales_from_records(
            records, ["sale_id", "year_num", "month_num", "sale_total_price"]
        )
    )
    latest_sales = materialize(
        deduplicate_by_key(sales, ["sale_id"], feed_position_column(sales)),
        "latest-sales",
    )
    with summary.transaction() as transaction:
        additions = _aggregate_by_month(
            latest_sales.selectExpr(
                "year_num",
                "month_num",
                "1L AS sale_count",
                "sale_total_price AS revenue",
            )
        )
        replaced_facts = star.read(FACT_SALES).join(
            latest_sales, "sale_id", "left_semi"
        )
        retractions = summarise_facts(replaced_facts, star.read(DIM_DATE)).selectExpr(
            "month", "-sale_count", "-revenue"
        )
        combined = (
            transaction.base.read(MONTHLY_SUMMARY).union(additions).union(retractions)
        )
        monthly_totals = combined.groupBy("month").agg(*measures.rolled_up_totals())
        transaction.replace({MONTHLY_SUMMARY: monthly_totals.filter("sale_count > 0")})


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarise the stored facts by month, apply `sale_records`, and return the totals before and after."""
    star = open_tables(spark, data_dir)
    summary = TableFolder(spark, target or new_folder(spark, "summary"))
    with summary.transaction() as transaction:
        transaction.replace(
            {
                MONTHLY_SUMMARY: summarise_facts(
                    star.read(FACT_SALES), star.read(DIM_DATE)
                )
            }
        )
    before = summary.read(MONTHLY_SUMMARY)
    apply_backfill_to_summary(summary, read_table(spark, data_dir, SALE_RECORDS), star)
    return join_old_and_new(
        before, summary.read(MONTHLY_SUMMARY), MONTHLY_SUMMARY.key
    ).select(
        "month.*",
        measures.null_to_zero("old.sale_count").alias("sales_before"),
        measures.as_revenue("old.revenue").alias("revenue_before"),
        measures.null_to_zero("new.sale_count").alias("sales_after"),
        measures.as_revenue("new.revenue").alias("revenue_after"),
    )
