"""Data profiling of the raw fields, for review before a load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import numbers
from starloom.schema import (
    MEMBER_ID_FIELDS,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
    SALE_RECORDS,
)
from starloom.sources.tables import read_table

KEY_FIELDS = ("sale_date", *MEMBER_ID_FIELDS.values(), "store_email", "supplier_email")


def _unpivot_fields(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    return records.unpivot([], list(fields), "field_name", "raw_value")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 50 fields: null, empty, blank, padded and exact distinct counts, and the maximum length."""
    values = _unpivot_fields(read_table(spark, data_dir, SALE_RECORDS), RECORD_FIELDS)
    value_counts = values.groupBy("field_name", "raw_value").agg(
        F.count("*").alias("records")
    )
    # Add a zero-count row per field so that every field is reported even when the table is empty.
    zero_counts = spark.sql(
        f"SELECT explode(array{RECORD_FIELDS}), CAST(NULL AS string), 0L"
    )

    raw_value = F.col("raw_value")
    is_blank = raw_value.rlike(r"\A[\x00-\x20]++\z")
    has_padding = (F.substring(raw_value, 1, 1) <= " ") | (
        F.substring(raw_value, -1, 1) <= " "
    )
    count_conditions = {
        "null_count": raw_value.isNull(),
        "empty_count": raw_value == "",
        "blank_count": is_blank,
        "padded_count": (raw_value != "") & has_padding & ~is_blank,
    }
    return (
        value_counts.union(zero_counts)
        .groupBy("field_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("records")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(raw_value).alias("distinct_count"),
            F.max(F.length(raw_value)).alias("max_length"),
        )
    )


def _classify_integer_loss(
    raw_value: Column, number: Column, integer_type: str
) -> Column:
    min_value, max_value = numbers.INTEGER_RANGES[integer_type]
    # A double cannot represent the maximum 64-bit integer exactly, so also check the exclusive upper bound.
    is_out_of_range = (
        (number < float(min_value))
        | (number > float(max_value))
        | (number >= float(max_value + 1))
    )
    return (
        F.when(
            numbers.is_integer_string(raw_value),
            F.when(raw_value.try_cast(integer_type).isNull(), "out_of_range"),
        )
        .when(is_out_of_range, "out_of_range")
        .when(number != F.rint(number), "fraction_cut")
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, by field, the raw values that lenient type coercion turns into zero or a different number."""
    fields = [field for group in NUMERIC_FIELDS.values() for field in group]
    raw_value = F.col("raw_value")
    number = F.col("number")
    loss = F.when(number.isNull(), "unreadable").when(
        ~numbers.is_finite(number), "not_finite"
    )
    for integer_type in numbers.INTEGER_RANGES:
        is_of_type = F.col("field_name").isin(*NUMERIC_FIELDS[integer_type])
        loss = loss.when(
            is_of_type, _classify_integer_loss(raw_value, number, integer_type)
        )
    # Most values are short digit strings that fit every numeric type, so filter them out before parsing.
    return (
        _unpivot_fields(read_table(spark, data_dir, SALE_RECORDS), fields)
        .filter(~raw_value.rlike(r"\A[0-9]{0,9}\z"))
        .withColumn("number", numbers.try_parse_double(raw_value))
        .withColumn("loss", loss)
        .filter("loss IS NOT NULL")
        .groupBy("field_name", "raw_value", "loss")
        .agg(F.count("*").alias("record_count"))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, hot_share: float = 0.01
) -> DataFrame:
    """Detect hot keys using one small frequent-items sketch per field.

    Every value with at least `hot_share` of the records is returned, and none with less than half of that.
    """
    # A sketch tracking t items has an error below 3 / t of the row count: here, under a sixth of `hot_share`.
    max_items_tracked = round(20 / hot_share)
    top_k = round(2 / hot_share)
    sketches_sql = ", ".join(
        f"struct('{field}' AS field_name, approx_top_k(coalesce({field}, ''), {top_k}, {max_items_tracked}) AS top)"
        for field in KEY_FIELDS
    )
    return (
        read_table(spark, data_dir, SALE_RECORDS)
        .selectExpr("count(*) AS records", f"array({sketches_sql}) AS sketches")
        .selectExpr("records", "inline(sketches)")
        .selectExpr(
            "records", "field_name", "inline(top) AS (raw_value, record_estimate)"
        )
        .filter(F.col("record_estimate") >= 0.75 * hot_share * F.col("records"))
        .drop("records")
    )
