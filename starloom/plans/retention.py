"""Data retention: move old sales and the dimension members they reference to an archive star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.upsert import union_all
from starloom.plans.setup import copy_of_star
from starloom.reports.star import read_known_dates
from starloom.schema import DIMENSIONS, FACT_SALES, STAR_TABLES, StarTable
from starloom.sinks.table_folder import TableFolder
from starloom.workspace import materialize, new_folder


def move_sales_to_archive(
    live: TableFolder, archive: TableFolder, cut_off: date
) -> None:
    """Move facts with a known date before `cut_off` to `archive`, and copy the dimension members they reference.

    Archived members are deleted from `live` unless a remaining fact references them. The archive upsert is
    committed first, then all deletes in a single commit, so a run that fails in between is safe to retry.
    """
    archive.create(STAR_TABLES)
    with live.transaction() as transaction:
        star = transaction.base
        expired_dates = (
            read_known_dates(star)
            .filter(F.col("full_date") < cut_off)
            .selectExpr("date_key", "true AS is_old")
        )
        facts = (
            star.read(FACT_SALES, with_version=True)
            .join(expired_dates, "date_key", "left")
            .fillna({"is_old": False})
        )
        foreign_keys = [dimension.key_column for dimension in DIMENSIONS]
        references = facts.groupingSets(
            [[key] for key in foreign_keys], *foreign_keys
        ).agg(
            F.bool_or("is_old").alias("is_needed"), F.bool_and("is_old").alias("leaves")
        )
        references = materialize(references.filter("is_needed"), "old-members")
        if references.isEmpty():
            return

        def filter_members(
            dimension: StarTable, condition: str, join_type: str
        ) -> DataFrame:
            member_keys = references.filter(condition).select(*dimension.key).dropna()
            return star.read(dimension, with_version=True).join(
                member_keys, dimension.key_column, join_type
            )

        archived_members = {
            dimension: filter_members(dimension, "is_needed", "left_semi")
            for dimension in DIMENSIONS
        }
        archive.commit(archived_members | {FACT_SALES: facts.filter("is_old")})
        retained_members = {
            dimension: filter_members(dimension, "leaves", "left_anti")
            for dimension in DIMENSIONS
        }
        transaction.replace(retained_members | {FACT_SALES: facts.filter("NOT is_old")})


def archive_old_sales(
    spark: SparkSession, data_dir: str, cut_off: date = date(2022, 1, 1)
) -> DataFrame:
    """Archive sales before `cut_off` from a copy of the star, and report whether each row is live, archived or both."""
    live = copy_of_star(spark, data_dir)
    archive = TableFolder(spark, new_folder(spark, "archive-star"))
    move_sales_to_archive(live, archive, cut_off)
    row_locations = union_all(
        star.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({table.key_column} AS string) AS key_value",
            f"{is_live} AS is_live",
        )
        for is_live, star in ((True, live.snapshot()), (False, archive.snapshot()))
        for table in STAR_TABLES
    )
    is_live = F.col("is_live")
    return row_locations.groupBy("table_name", "key_value").agg(
        F.bool_or(is_live).alias("is_live"), F.bool_or(~is_live).alias("is_archived")
    )
