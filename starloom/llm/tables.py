"""Corpus table I/O and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import session_conf
from starloom.workspace import materialize

# Spark's default Arrow batches can reach 64 MB, and the executor and its Python worker each hold several copies.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGE_CONF = {
    _BATCH_BYTES_SETTING: str(BATCH_BYTES),
    # Shuffle files are no longer needed once a step's result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table at `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` to shared storage, clean up the shuffle files, and return a DataFrame over the staged data."""
    with session_conf(rows.sparkSession, _STAGE_CONF):
        return materialize(rows, purpose)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to BATCH_BYTES for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(rows: DataFrame, excluded_names: Iterable[str]) -> list[str]:
    """Return the columns of `rows` not in `excluded_names`, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded_names}
    return [name for name in rows.columns if name.lower() not in excluded]


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, keeping the row with the greatest text. All rows with a null id are kept.

    Text is shuffled only if duplicate ids exist.
    """
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    row = F.struct(*map(quoted, documents.columns))
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
