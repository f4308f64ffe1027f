"""Working folders on the storage that the whole cluster shares (`spark.checkpoint.dir`).

Nothing here is ever deleted: returned DataFrames read from these folders lazily, so the retention
rule of the shared folder decides how long they live.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.session import CODE_SIZE_LIMIT, session_conf


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/starloom/{prefix}-{uuid.uuid4().hex}"


def write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    with session_conf(df.sparkSession, CODE_SIZE_LIMIT):
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as Parquet to compute it once and truncate its lineage.

    The written table survives executor loss, allows column pruning downstream, and gives the
    optimizer accurate size statistics for choosing a join strategy. Filters on the `partition_by`
    columns benefit from partition pruning.
    """
    return write_and_read(df, new_folder(df.sparkSession, prefix), partition_by)
