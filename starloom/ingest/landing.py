"""Profile CSV files and land them in a single table of raw string fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import file_index
from starloom.operators.ordered import add_row_numbers
from starloom.schema import CSV_FILES, RECORD_FIELDS
from starloom.session import session_conf
from starloom.sources.csv_files import SMALL_READER_BATCH_CONF, CsvSource
from starloom.sources.csv_records import explode_records, header_indexes, to_chunks
from starloom.sources.tables import table_path
from starloom.workspace import new_folder, write_and_read


def _field_names() -> Column:
    return F.split(F.lit(",".join(RECORD_FIELDS)), ",")


def to_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record: `file_name`, `row_num` and the 50 fields, resolved against each file's header.

    Values are kept verbatim. Fields missing from the header or from a short record are null.
    """
    chunks = to_chunks(files).withColumn(
        "places", header_indexes(F.col("header"), _field_names())
    )
    field_exprs = (
        f"get(values, places[{index}]) AS {field}"
        for index, field in enumerate(RECORD_FIELDS)
    )
    return explode_records(chunks).selectExpr("file_name", "row_num", *field_exprs)


def land_csv_files(source: CsvSource, target: str) -> DataFrame:
    """Write the records of all selected files to the new table `target`. Raises FileNotFoundError if none match."""
    source.require_files()
    with session_conf(source.spark, SMALL_READER_BATCH_CONF):
        return write_and_read(to_records(source.read()), target)


def scan_csv_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the records of all matching CSV files in one table, with their file name and row number."""
    return land_csv_files(
        CsvSource(spark, table_path(data_dir, CSV_FILES)),
        target or new_folder(spark, "landed"),
    )


def build_file_manifest(source: CsvSource) -> DataFrame:
    """Return one row per file with its selection status, publish order, and header and record completeness counts."""
    chunks = to_chunks(source.read()).select(
        "file_name",
        "first_row",
        "text",
        F.size("header").alias("width"),
        F.size(F.array_except(_field_names(), "header")).alias("missing_fields"),
    )
    is_record = F.isnotnull("row_num")
    field_count_diff = F.size("values") - F.col("width")
    file_stats = (
        explode_records(chunks, keep_empty_chunks=True)
        .groupBy("file_name", "missing_fields")
        .agg(
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_record & (field_count_diff < 0)).alias("short_records"),
            F.count_if(is_record & (field_count_diff > 0)).alias("long_records"),
        )
    )
    file_names = source.file_names()
    file_stats = file_names.filter(source.is_selected()).join(
        file_stats, "file_name", "left"
    )
    file_stats = file_stats.fillna({"missing_fields": len(RECORD_FIELDS)}).fillna(0)
    with session_conf(source.spark, SMALL_READER_BATCH_CONF):
        ordered, _ = add_row_numbers(file_stats, ["file_name"], "publish_order")
    selected = ordered.select(
        "file_name",
        F.lit(True).alias("is_selected"),
        "publish_order",
        file_index(F.col("file_name")).alias("file_index"),
        "record_count",
        "short_records",
        "long_records",
        "missing_fields",
    )
    excluded = file_names.filter(~source.is_selected()).withColumn(
        "is_selected", F.lit(False)
    )
    return selected.unionByName(excluded, allowMissingColumns=True)


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which files will be published, in what order, and with which data quality issues."""
    return build_file_manifest(CsvSource(spark, table_path(data_dir, CSV_FILES)))
