"""Audits of last-write-wins upserts: key collisions, conflicting records, and overwritten values.

Each check reduces the records using only aggregations, so even a hot key with a third of them is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import keys, measures
from starloom.functions.numbers import is_unstorable_amount
from starloom.operators.balance import skew_aware_join
from starloom.operators.upsert import union_all, deduplicate_by_key
from starloom.plans.conform import filter_valid_sales, sales_from_records, typed_column
from starloom.schema import (
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    MEMBER_ID_FIELDS,
    PUBLISH_ORDER,
    SALE_FIELDS,
    SALE_RECORDS,
    StarTable,
)
from starloom.sources.tables import open_tables, read_table


def _publish_position() -> Column:
    return F.struct(*PUBLISH_ORDER)


def _raw_fields_struct(fields: Iterable[str]) -> Column:
    """Combine raw fields into one array column, treating nulls as empty strings."""
    return F.expr(
        "array({})".format(", ".join(f"coalesce({field}, '')" for field in fields))
    )


def _raw_fields(dimension: StarTable) -> list[str]:
    return [dimension.flat_name(column) for column in dimension.attributes]


def sale_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale ids shared by multiple records; a load keeps only the latest. One version means exact duplicates."""
    records = read_table(spark, data_dir, SALE_RECORDS).select(
        keys.record_sale_id(F.col("file_name"), F.col("id")).alias("sale_id"),
        *PUBLISH_ORDER,
        _raw_fields_struct(field for field in SALE_FIELDS if field != "id").alias(
            "version"
        ),
    )
    collisions = (
        records.groupBy("sale_id", "file_name")
        .agg(F.count("*").alias("records"), F.max("row_num").alias("row_num"))
        .groupBy("sale_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("file_count"),
            F.max(_publish_position()).alias("last"),
        )
        .filter("record_count > 1")
    )
    version_counts = records.groupBy("sale_id").agg(
        F.count_distinct("version").alias("version_count")
    )
    return collisions.join(version_counts, "sale_id").selectExpr(
        "sale_id",
        "record_count",
        "file_count",
        "version_count",
        "last.file_name AS last_file_name",
        "last.row_num AS last_row_num",
    )


def text_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and supplier key collisions caused by truncation, embedded separators or the name fallback."""

    def build_key_struct(dimension: StarTable, *identity_fields: str) -> Column:
        return F.struct(
            F.lit(dimension.name).alias("table_name"),
            typed_column(dimension.key_column).alias("key_value"),
            _raw_fields_struct(identity_fields).alias("identity"),
        )

    store = build_key_struct(DIM_STORE, "store_name", "store_phone", "store_email")
    supplier = build_key_struct(
        DIM_SUPPLIER, "supplier_email", "IF(supplier_email != '', '', supplier_name)"
    )
    return (
        read_table(spark, data_dir, SALE_RECORDS)
        .select(F.inline(F.array(store, supplier)))
        .groupBy("table_name", "key_value")
        .agg(
            F.count_distinct("identity").alias("identity_count"),
            F.count("*").alias("record_count"),
        )
        .filter("identity_count > 1")
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, sellers and products with conflicting records, where the stored row depends on load order."""
    member_versions = (
        F.struct(
            F.lit(dimension.name).alias("table_name"),
            typed_column(dimension.key_column).alias("member_id"),
            _raw_fields_struct(_raw_fields(dimension)).alias("version"),
        )
        for dimension in MEMBER_ID_FIELDS
    )
    return (
        read_table(spark, data_dir, SALE_RECORDS)
        .select(F.inline(F.array(*member_versions)))
        .groupBy("table_name", "member_id", "version")
        .agg(F.count("*").alias("records"))
        .groupBy("table_name", "member_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("version_count"),
            F.max("records").alias("top_version_records"),
        )
        .filter("version_count > 1")
    )


def _find_null_overwrites(records: DataFrame, dimension: StarTable) -> DataFrame:
    """Find cleared fields by comparing each member's latest record with its latest non-empty values in one aggregation."""
    last_non_empty_sql = ", ".join(
        f"struct('{field}' AS field_name, "
        f"max(IF({field} != '', struct(file_name, row_num, {field} AS lost_value), NULL)) AS filled)"
        for field in _raw_fields(dimension)
    )
    return (
        records.groupBy(typed_column(dimension.key_column))
        .agg(
            F.max(_publish_position()).alias("last"),
            F.expr(f"array({last_non_empty_sql}) AS fields"),
        )
        .selectExpr(f"{dimension.key_column} AS member_id", "last", "inline(fields)")
        .filter("filled.file_name != last.file_name OR filled.row_num != last.row_num")
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            "member_id",
            "field_name",
            "filled.lost_value",
            "filled.file_name",
            "filled.row_num",
        )
    )


def null_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes cleared by a member's latest record, and return their last non-empty values."""
    records = read_table(spark, data_dir, SALE_RECORDS).filter(
        ~is_unstorable_amount(F.col("sale_total_price"))
    )
    return union_all(
        _find_null_overwrites(records, dimension) for dimension in MEMBER_ID_FIELDS
    )


def restated_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue reattributed between countries because only each customer's latest version is kept (SCD type 1)."""
    columns = ["sale_id", "customer_id", "customer_country", "sale_total_price"]
    sales = filter_valid_sales(
        sales_from_records(read_table(spark, data_dir, SALE_RECORDS), columns)
    )
    original_totals = (
        deduplicate_by_key(sales, ["sale_id"], _publish_position())
        .groupBy("customer_id", F.col("customer_country").alias("sold_country"))
        .agg(measures.sale_count(), measures.revenue())
    )
    current_countries = sales.groupBy("customer_id").agg(
        F.max_by("customer_country", _publish_position()).alias("current_country")
    )
    restated = skew_aware_join(original_totals, current_countries, ["customer_id"])
    return restated.groupBy("sold_country", "current_country").agg(
        *measures.rolled_up_totals()
    )


def reconcile_records_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file with the facts: rejected, missing, equal and different counts, plus the revenue gap."""
    compared_columns = ["sale_quantity", "sale_total_price"]
    sales = sales_from_records(
        read_table(spark, data_dir, SALE_RECORDS), ["sale_id", *compared_columns]
    )
    records = sales.select(
        "file_name", "sale_id", "reason", F.struct(*compared_columns).alias("recorded")
    )
    facts = (
        open_tables(spark, data_dir)
        .read(FACT_SALES)
        .select("sale_id", F.struct(*compared_columns).alias("stored"))
    )
    outcome = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.isnull("stored"), "missing")
        .when(F.col("recorded") == F.col("stored"), "equal")
        .otherwise("different")
    )
    revenue_gap = measures.null_to_zero(
        "recorded.sale_total_price"
    ) - measures.null_to_zero("stored.sale_total_price")
    return (
        records.join(facts, "sale_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_records")
                for name in ("rejected", "missing", "equal", "different")
            ),
            measures.sum_revenue(
                F.when(F.col("outcome") == "different", revenue_gap)
            ).alias("revenue_gap"),
        )
    )
