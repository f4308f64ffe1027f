"""Repair orphaned foreign keys in the fact table by adding inferred dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.plans.compare import count_rows
from starloom.plans.conform import feed_position_column
from starloom.plans.setup import copy_of_star
from starloom.quality.integrity import missing_members
from starloom.schema import DIM_DATE, DIMENSIONS, VERSION, StarTable
from starloom.sinks.database import StarDatabase
from starloom.sinks.table_folder import TableFolder
from starloom.sinks.target import UnitOfWork
from starloom.sources.tables import Tables
from starloom.workspace import materialize


def _build_inferred_members(
    missing_keys: DataFrame, dimension: StarTable, star: Tables
) -> DataFrame:
    key_column = dimension.key_column
    keys = missing_keys.filter(F.col("table_name") == dimension.name).select(
        F.col("key_value").alias(key_column)
    )
    if dimension is DIM_DATE:
        valid_dates = keys.select(
            dates.date_from_key(F.col(key_column)).alias("full_date")
        ).filter("full_date IS NOT NULL")
        members = valid_dates.join(
            star.read(DIM_DATE), "full_date", "left_anti"
        ).withColumns(dates.calendar_columns("full_date"))
    else:
        null_attributes = (
            f"CAST(NULL AS {dimension.columns[name]}) AS {name}"
            for name in dimension.attributes
        )
        members = keys.selectExpr(key_column, *null_attributes)
    return members.withColumn(VERSION, feed_position_column(members))


def add_missing_members(star: TableFolder | StarDatabase) -> None:
    """Insert an inferred member with null attributes per orphaned key. The next record for that key overwrites it.

    Date attributes are derived from the key. Keys that encode an invalid or already stored date are skipped.
    """
    snapshot = star.snapshot()
    missing_keys = materialize(missing_members(snapshot), "missing-members")
    star.commit(
        {
            table: _build_inferred_members(missing_keys, table, snapshot)
            for table in DIMENSIONS
        },
        UnitOfWork(),
    )


def infer_missing_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add inferred members to a copy of the star so inner joins drop no sales, and return counts per dimension."""
    star = copy_of_star(spark, data_dir, target)
    before = star.snapshot()
    add_missing_members(star)
    after = star.snapshot()
    unresolved_counts = (
        missing_members(after)
        .groupBy("table_name")
        .agg(F.count("*").alias("still_missing"))
    )
    return (
        count_rows(before, "rows_before", DIMENSIONS)
        .join(count_rows(after, "rows_after", DIMENSIONS), "table_name")
        .join(unresolved_counts, "table_name", "left")
        .fillna({"still_missing": 0})
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            "still_missing",
        )
    )
