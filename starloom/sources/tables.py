"""Read tables from a load target or a folder of plain Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import Table
from starloom.sinks.database import JDBC_SCHEME, StarDatabase
from starloom.sinks.table_folder import TableFolder


class Tables(Protocol):
    """A consistent set of tables to read from."""

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared columns."""


def table_path(location: str, table: Table) -> str:
    """Return the path of a plain Parquet table, `<location>/<name>.parquet`, which may be a file or a folder."""
    return f"{location.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a plain Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(location, table))


@dataclass(frozen=True)
class ParquetTables:
    """A folder of plain Parquet tables."""

    spark: SparkSession
    location: str

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.location, table)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at `location`: a JDBC URL, a `TableFolder` path, or a folder of plain Parquet tables."""
    if location.startswith(JDBC_SCHEME):
        return StarDatabase(spark, location)
    folder = TableFolder(spark, location)
    return folder.snapshot() if folder.exists() else ParquetTables(spark, location)
