"""Discover the sales CSV files and read their raw text. `csv_records` parses that text into records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.files import Folder, file_stream_reader, stream_path
from starloom.schema import CSV_FILES

# File names to publish: start with `MOCK_DATA`, contain an opening parenthesis, and end in `.csv`.
SALES_FILE_PATTERN = r"MOCK_DATA.*\(.*\.csv"

# Each `csv_files` row holds an entire file, so Spark's default batch of 4,096 rows could take gigabytes.
SMALL_READER_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "64"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark percent-encodes file names but leaves plus signs unescaped.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
# Only needed for binary reads: Spark's line reader already strips the byte order mark (BOM).
_CONTENT_WITHOUT_BOM = "CAST(IF(startswith(content, X'EFBBBF'), substring(content, 4), content) AS string) AS content"


@dataclass(frozen=True)
class CsvSource:
    """A folder of CSV files, or, if `location` ends in `.parquet`, a `csv_files` table with one file per row.

    The table format suits storage where millions of small files are slow to list and open.

    Files are read as rows of `file_name` and `content`. In a folder, files larger than `whole_file_bytes`
    are read in parallel, one row per line. For those rows, `block` identifies the source file split; it is
    null for whole files. Every line ends in a newline, and `file_bytes` can be used to tell whether the
    last line originally had one. In both cases, a leading BOM is stripped.
    """

    spark: SparkSession
    location: str
    name_pattern: str = SALES_FILE_PATTERN
    whole_file_bytes: int = 64 * 2**20

    @property
    def _is_table(self) -> bool:
        return self.location.rstrip("/").endswith(".parquet")

    def is_selected(self) -> Column:
        """Return a predicate that checks whether `file_name` fully matches `name_pattern`."""
        return F.col("file_name").rlike(rf"(?s)\A(?:{self.name_pattern})\z")

    def file_names(self) -> DataFrame:
        """Return the `file_name` of every file, whether or not it matches `name_pattern`."""
        if self._is_table:
            return self.spark.read.schema("file_name string").parquet(self.location)
        # A scan skips zero-byte files, but Spark's file index includes them.
        paths = self.spark.read.format("binaryFile").load(self.location).inputFiles()
        names = pa.array(
            [unquote(path.rpartition("/")[2]) for path in paths], pa.string()
        )
        return self.spark.createDataFrame(pa.table({"file_name": names}))

    def require_files(self) -> None:
        """Raise FileNotFoundError if no file matches `name_pattern`."""
        if (
            not Folder(self.spark, self.location).exists()
            or self.file_names().filter(self.is_selected()).isEmpty()
        ):
            raise FileNotFoundError(
                f"no file in {self.location} matches {self.name_pattern}"
            )

    def read(self) -> DataFrame:
        """Read the matching files as a batch."""
        return self._selected(lambda: self.spark.read, self.location)

    def stream(
        self, files_per_batch: int | None = None, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream matching files as they arrive. For a table source, both limits apply to its Parquet files."""
        reader_factory = partial(
            file_stream_reader, self.spark, files_per_batch, batch_bytes
        )
        return self._selected(reader_factory, stream_path(self.spark, self.location))

    def _selected(
        self,
        reader_factory: Callable[[], DataFrameReader | DataStreamReader],
        path: str,
    ) -> DataFrame:
        if self._is_table:
            files_df = (
                reader_factory()
                .schema(CSV_FILES.ddl)
                .parquet(path)
                .select("file_name", "content")
            )
            return files_df.filter(self.is_selected())

        small_df = (
            reader_factory().format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
        )
        small_df = small_df.filter(F.col("length") <= self.whole_file_bytes)
        large_df = (
            reader_factory()
            .text(path, lineSep="\n")
            .filter(F.col("_metadata.file_size") > self.whole_file_bytes)
        )
        whole_files_df = small_df.selectExpr(
            _FILE_NAME,
            _CONTENT_WITHOUT_BOM,
            "CAST(NULL AS bigint) AS block",
            "length AS file_bytes",
        )
        lines_df = large_df.selectExpr(
            _FILE_NAME,
            r"concat(value, '\n')",
            "_metadata.file_block_start",
            "_metadata.file_size",
        )
        return whole_files_df.union(lines_df).filter(self.is_selected())
