"""Views of each landed record's keys and typed values, exactly as a load derives them.

Use them to trace a source row to its rows in the star schema and to see how malformed values were coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates, keys, numbers
from starloom.plans.conform import typed_column
from starloom.schema import SALE_RECORDS
from starloom.sources.tables import read_table


def _select_with_record_key(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return read_table(spark, data_dir, SALE_RECORDS).select(*SALE_RECORDS.key, *columns)


def derive_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's file index, sale id, store key and supplier key."""
    return _select_with_record_key(
        spark,
        data_dir,
        keys.file_index(F.col("file_name")).alias("file_index"),
        keys.record_sale_id(F.col("file_name"), F.col("id")).alias("sale_id"),
        typed_column("store_key"),
        typed_column("supplier_email"),
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each record's ids, age, quantities and review count to integers without failing on malformed values."""
    id_columns = ("customer_id", "seller_id", "product_id")
    count_columns = (
        "customer_age",
        "product_quantity",
        "sale_quantity",
        "product_reviews",
    )
    return _select_with_record_key(
        spark, data_dir, *map(typed_column, id_columns + count_columns)
    )


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each record's price, weight and rating to numbers, and round its total to cents or flag it as rejected."""
    columns = ("product_price", "product_weight", "product_rating", "sale_total_price")
    is_rejected = numbers.is_unstorable_amount(F.col("sale_total_price")).alias(
        "is_rejected"
    )
    return _select_with_record_key(
        spark, data_dir, *map(typed_column, columns), is_rejected
    )


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's sale date and report whether it was clamped or defaulted."""
    outcome = dates.date_parse_status(F.col("sale_date")).alias("outcome")
    parsed = _select_with_record_key(
        spark, data_dir, typed_column("full_date"), outcome
    )
    return parsed.select(
        *SALE_RECORDS.key,
        "full_date",
        dates.date_key("full_date").alias("date_key"),
        "outcome",
    )
