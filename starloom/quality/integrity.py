"""Integrity checks for the stored star schema, covering the key constraints that plain files cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import keys, measures
from starloom.functions.dates import DEFAULT_DATE_KEY
from starloom.operators.balance import skew_aware_join
from starloom.operators.upsert import union_all
from starloom.schema import DIM_DATE, DIMENSIONS, FACT_SALES, STAR_TABLES, StarTable
from starloom.sources.tables import Tables, open_tables

_MEMBER_KEY_COLUMNS = ["table_name", "key_value"]
_UNIQUE_COLUMNS = (
    *((table, table.key_column) for table in STAR_TABLES),
    (DIM_DATE, "full_date"),
)


class UnsoundStarError(Exception):
    """Raised when the star schema has a duplicate key, a null key or an orphaned foreign key."""


def _member_key_sql(table: StarTable) -> str:
    return f"struct('{table.name}' AS table_name, CAST({table.key_column} AS string) AS key_value)"


def _unpivot_keys(
    df: DataFrame, tables: Sequence[StarTable], *passthrough_columns: str
) -> DataFrame:
    """Unpivot the key columns of `tables` into (`table_name`, `key_value`) string pairs in a single scan."""
    return df.selectExpr(
        f"inline(array({', '.join(map(_member_key_sql, tables))}))",
        *passthrough_columns,
    )


def _members(star: Tables) -> DataFrame:
    return union_all(
        _unpivot_keys(star.read(dimension), [dimension]) for dimension in DIMENSIONS
    )


def _get_referenced_members(star: Tables) -> DataFrame:
    """Return one row per member referenced by the facts. Aggregating first avoids skew in downstream joins."""
    references = _unpivot_keys(star.read(FACT_SALES), DIMENSIONS, "sale_id")
    return references.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        F.count("*").alias("fact_rows"), F.min("sale_id").alias("first_sale_id")
    )


def missing_members(star: Tables) -> DataFrame:
    """Return one row per dimension and key that is referenced by a fact but missing from the dimension."""
    return _get_referenced_members(star).join(
        _members(star), _MEMBER_KEY_COLUMNS, "left_anti"
    )


def compute_uniqueness_stats(star: Tables) -> DataFrame:
    """Count the rows, distinct values, nulls and duplicated values for each column that must be unique."""
    values = union_all(
        star.read(table).selectExpr(
            f"{index} AS rule", f"CAST({column} AS string) AS value"
        )
        for index, (table, column) in enumerate(_UNIQUE_COLUMNS)
    )
    stats = (
        values.groupBy("rule", "value")
        .agg(F.count("*").alias("holders"))
        .groupBy("rule")
        .agg(
            F.sum("holders").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.isnull("value"), F.col("holders"))).alias("null_rows"),
            F.count_if(F.isnotnull("value") & (F.col("holders") > 1)).alias(
                "repeated_values"
            ),
        )
    )
    rules_sql = ", ".join(
        f"({index}, '{table.name}', '{column}')"
        for index, (table, column) in enumerate(_UNIQUE_COLUMNS)
    )
    rules = values.sparkSession.sql(
        f"VALUES {rules_sql} AS rules (rule, table_name, column_name)"
    )
    column_stats = rules.join(stats, "rule", "left").drop("rule").fillna(0)
    return column_stats.withColumn(
        "is_valid", F.expr("null_rows = 0 AND repeated_values = 0")
    )


def validate_star_integrity(star: Tables) -> None:
    """Raise UnsoundStarError, listing the affected tables, if any key is duplicated, null or orphaned."""
    uniqueness_violations = (
        compute_uniqueness_stats(star)
        .filter("NOT is_valid")
        .selectExpr("concat('repeated or null key in ', table_name)")
    )
    foreign_key_violations = (
        missing_members(star)
        .selectExpr("concat('missing member in ', table_name)")
        .distinct()
    )
    violations = sorted(
        violation
        for (violation,) in uniqueness_violations.union(
            foreign_key_violations
        ).collect()
    )
    if violations:
        raise UnsoundStarError("; ".join(violations))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the six foreign keys of `fact_sales` and return the missing members, or no rows if all are valid."""
    return missing_members(open_tables(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the seven primary keys and `dim_date.full_date` are unique and non-null in the stored data."""
    return compute_uniqueness_stats(open_tables(spark, data_dir))


def unreferenced_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members that no fact references. They accumulate because loads overwrite facts and never delete rows."""
    star = open_tables(spark, data_dir)
    # Avoid an anti join: Spark would push it into the union, making each task sort all references once per dimension.
    return (
        _members(star)
        .join(_get_referenced_members(star), _MEMBER_KEY_COLUMNS, "left")
        .filter("fact_rows IS NULL")
        .select(*_MEMBER_KEY_COLUMNS)
    )


def default_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sale count and revenue attributed to each default member (the placeholder for a missing key)."""
    supplier_key = F.col("supplier_email")
    conditions = {
        "date": F.col("date_key") == DEFAULT_DATE_KEY,
        "customer": F.col("customer_id") == keys.DEFAULT_MEMBER_ID,
        "seller": F.col("seller_id") == keys.DEFAULT_MEMBER_ID,
        "product": F.col("product_id") == keys.DEFAULT_MEMBER_ID,
        "store": F.col("store_key") == keys.DEFAULT_STORE_KEY,
        "supplier": supplier_key == keys.DEFAULT_SUPPLIER_KEY,
        "supplier_by_name": supplier_key.startswith(keys.DEFAULT_SUPPLIER_KEY)
        & (supplier_key != keys.DEFAULT_SUPPLIER_KEY),
    }
    usage_structs = (
        F.struct(
            F.lit(kind).alias("member_kind"),
            F.count_if(condition).alias("fact_rows"),
            measures.sum_revenue(F.when(condition, F.col("sale_total_price"))).alias(
                "revenue"
            ),
        )
        for kind, condition in conditions.items()
    )
    totals = (
        open_tables(spark, data_dir)
        .read(FACT_SALES)
        .agg(F.array(*usage_structs).alias("usage"), measures.sale_count())
    )
    row_share = measures.safe_divide(F.col("fact_rows"), F.col("sale_count"))
    return (
        totals.select(F.inline("usage"), "sale_count")
        .withColumn("row_share", row_share)
        .drop("sale_count")
    )


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that duplicate an earlier one except for `sale_id`, e.g. when a file is resent under a new number."""
    facts = open_tables(spark, data_dir).read(FACT_SALES)
    attribute_columns = FACT_SALES.attributes
    # Aggregate and join so that Spark can split the work; a window would send all duplicates of a sale to one task.
    groups = facts.groupBy(*attribute_columns).agg(
        F.min("sale_id").alias("first_sale_id"), F.count("*").alias("group_size")
    )
    return (
        skew_aware_join(facts, groups.filter("group_size > 1"), attribute_columns)
        .filter("sale_id != first_sale_id")
        .select("sale_id", "first_sale_id", "group_size", "sale_total_price")
    )
