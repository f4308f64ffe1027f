"""Split a stored feed so that it can be streamed in multiple micro-batches."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starloom.files import batch_byte_limit
from starloom.schema import Table
from starloom.sources.tables import read_table, table_path
from starloom.workspace import new_folder


class Backlog(NamedTuple):
    """The path of a Parquet table and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


def prepare_backlog(
    spark: SparkSession,
    data_dir: str,
    feed: Table,
    batches: int,
    batch_bytes: int | None = None,
) -> Backlog:
    """Prepare a stored feed for streaming in `batches` micro-batches, or more to keep each within `batch_bytes`.

    The file source never splits a file across batches, so if there are too few files or one is too large,
    the feed is first rewritten into smaller files, without a shuffle.
    """
    path = table_path(data_dir, feed)
    byte_limit = batch_byte_limit(spark, batch_bytes)
    file_count, max_file_bytes, total_bytes = _file_sizes(spark, path)
    if file_count < batches or max_file_bytes > byte_limit:
        df = read_table(spark, data_dir, feed)
        path = table_path(new_folder(spark, "backlog"), feed)
        target_file_count = (
            max(batches, math.ceil(total_bytes / byte_limit))
            * spark.sparkContext.defaultParallelism
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / target_file_count)
        ).parquet(path)
        file_count, max_file_bytes, _ = _file_sizes(spark, path)
    return Backlog(
        path, max(min(math.ceil(file_count / batches), byte_limit // max_file_bytes), 1)
    )


def _file_sizes(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a table's file count, largest file size and total size, without reading file contents."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_count, max_file_bytes, total_bytes = files.agg(
        F.count("*"), F.max("length"), F.sum("length")
    ).first()
    return file_count, max_file_bytes or 1, total_bytes or 0
