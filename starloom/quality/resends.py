"""Detection of source files that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import file_index
from starloom.operators.balance import skew_aware_join
from starloom.schema import RECORD_FIELDS, SALE_RECORDS
from starloom.sources.tables import read_table

_FINGERPRINT_COLUMNS = ["record_count", "long_hashes", "short_hashes"]


def compute_file_fingerprints(records: DataFrame) -> DataFrame:
    """Return a content fingerprint for each file: its record count and two sums of record hashes.

    Sums allow partial aggregation, so a large file is never shuffled to one task. The two hashes total 96 bits.
    """
    hash_input_sql = ", ".join(
        ["row_num", *(f"coalesce({field}, '')" for field in RECORD_FIELDS)]
    )
    return records.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.expr(f"sum(CAST(xxhash64({hash_input_sql}) AS decimal(28))) AS long_hashes"),
        F.expr(f"sum(CAST(hash({hash_input_sql}) AS decimal(28))) AS short_hashes"),
    )


def resent_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record-for-record duplicates of a file whose name sorts earlier, treating nulls as empty strings.

    A duplicate with the same file index only overwrites its sales. With a different index, it double-counts them.
    """
    fingerprints = compute_file_fingerprints(read_table(spark, data_dir, SALE_RECORDS))
    originals = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("file_name").alias("first_file_name")
    )
    is_double_counted = file_index(F.col("file_name")) != file_index(
        F.col("first_file_name")
    )
    return (
        skew_aware_join(fingerprints, originals, _FINGERPRINT_COLUMNS)
        .filter("file_name != first_file_name")
        .select(
            "file_name",
            "first_file_name",
            "record_count",
            is_double_counted.alias("books_twice"),
        )
    )
