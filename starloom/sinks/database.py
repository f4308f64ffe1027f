"""JDBC sink for the star schema, with primary and foreign keys enforced by the database.

Executors deduplicate each batch by key and write it to staging tables in parallel. A single
transaction then merges those into the target tables, dimensions first, so no rows pass through the
driver. The SQL is standard and requires PostgreSQL 15 or later, or Apache Derby.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.upsert import deduplicate_by_key
from starloom.schema import DIM_DATE, DIMENSIONS, FACT_SALES, VERSION, Table
from starloom.session import run_concurrently
from starloom.sinks.dialects import Dialect, get_dialect, sortable_bytes_sql
from starloom.sinks.target import HISTORY_SCHEMA, MicroBatch, UnitOfWork
from starloom.workspace import is_single_machine

JDBC_SCHEME = "jdbc:"
DEFAULT_CONNECTIONS = 8

_BATCH_LEDGER_TABLE = "load_batches"
_HISTORY_TABLE = "load_history"
_INDEXED_FACT_COLUMNS = ("date_key", "customer_id")


class _Transaction:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> None:
        self._statement.execute(sql)

    def numbers(self, sql: str) -> list[int]:
        """Run a single-row query and return its values as integers, with null as 0."""
        result = self._statement.executeQuery(sql)
        result.next()
        return [
            result.getLong(index + 1)
            for index in range(result.getMetaData().getColumnCount())
        ]

    def has_column(self, table: str, column: str) -> bool:
        metadata = self._connection.getMetaData()
        fold_case = str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
        return metadata.getColumns(
            None, self._connection.getSchema(), fold_case(table), fold_case(column)
        ).next()


class StarDatabase:
    """A star schema accessed over JDBC. Reads and writes use at most `connections` connections per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str = "",
        password: str = "",
        connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.connections = connections
        self.dialect: Dialect = get_dialect(url)
        self.stores_nul = self.dialect.stores_nul
        self._credentials = {
            name: value
            for name, value in (("user", user), ("password", password))
            if value
        }

    def create(self, tables: Collection[Table]) -> None:
        """Create missing tables with their keys and indexes, and add a version column to existing ones if needed."""
        with self._transaction() as txn:
            for table in _sort_facts_last(tables):
                if not txn.has_column(table.name, table.key[0]):
                    for statement in self.create_statements(table):
                        txn.execute(statement)
                elif not table.first_wins and not txn.has_column(table.name, VERSION):
                    txn.execute(
                        f"ALTER TABLE {table.name} ADD COLUMN {VERSION} {self.dialect.binary}"
                    )
            if not txn.has_column(_BATCH_LEDGER_TABLE, "batch_id"):
                txn.execute(
                    f"CREATE TABLE {_BATCH_LEDGER_TABLE} (stream_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL, "
                    "input_rows BIGINT NOT NULL, PRIMARY KEY (stream_id, batch_id))"
                )
            if not txn.has_column(_HISTORY_TABLE, "details"):
                txn.execute(
                    f"CREATE TABLE {_HISTORY_TABLE} (commit_num BIGINT PRIMARY KEY, details VARCHAR(4000) NOT NULL)"
                )

    def has_applied(self, batch: MicroBatch) -> bool:
        condition = f"stream_id = {_quote_literal(batch.stream_id)} AND batch_id = {batch.batch_id:d}"
        with self._transaction() as txn:
            return txn.numbers(
                f"SELECT COUNT(*) FROM {_BATCH_LEDGER_TABLE} WHERE {condition}"
            ) != [0]

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        work: UnitOfWork,
        overwrite_tables: Collection[Table] = (),
    ) -> Mapping[str, int]:
        """Upsert rows into multiple tables in one transaction and return the staged key count per table.

        Existing rows in `overwrite_tables` are deleted first. Any error rolls back the transaction.
        """
        with self._staging_tables(changes) as staging_tables:
            jobs = [
                partial(self._stage, table, changes[table], staging_tables[table])
                for table in changes
            ]
            rows_written = dict(
                zip(
                    (table.name for table in changes),
                    run_concurrently(self.spark, jobs),
                )
            )
            with self._transaction() as txn:
                for table in overwrite_tables:
                    txn.execute(f"DELETE FROM {table.name}")
                for table in _sort_facts_last(changes):
                    txn.execute(self.merge_statement(table, staging_tables[table]))
                if work.batch:
                    values = f"{_quote_literal(work.batch.stream_id)}, {work.batch.batch_id:d}, {work.input_rows:d}"
                    txn.execute(f"INSERT INTO {_BATCH_LEDGER_TABLE} VALUES ({values})")
                commit_num = (
                    txn.numbers(f"SELECT MAX(commit_num) FROM {_HISTORY_TABLE}")[0] + 1
                )
                details = _quote_literal(
                    json.dumps(work.as_history(commit_num, rows_written))
                )
                txn.execute(
                    f"INSERT INTO {_HISTORY_TABLE} VALUES ({commit_num}, {details})"
                )
        return rows_written

    def history(self) -> DataFrame:
        """Return one row per commit with its batch, timestamp, duration, and input and output row counts."""
        history_df = self.spark.read.jdbc(
            self.url, _HISTORY_TABLE, properties=self._credentials
        )
        commits_df = history_df.select(
            F.from_json("details", HISTORY_SCHEMA).alias("noted")
        ).select("noted.*")
        return commits_df.withColumn(
            "committed_at", F.timestamp_seconds("committed_at")
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table. Tables with a bigint key are read in parallel, partitioned by key range."""
        (key,), options = table.key, {"fetchsize": "10000", **self._credentials}
        if table.columns[key] == "bigint":
            with self._transaction() as txn:
                low, high = txn.numbers(
                    f"SELECT MIN({key}), MAX({key}) FROM {table.name}"
                )
            partitioning = {
                "partitionColumn": key,
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": self.connections,
            }
            options |= {name: str(value) for name, value in partitioning.items()}
        raw_df = self.spark.read.jdbc(self.url, table.name, properties=options)
        return raw_df.selectExpr(
            *(
                f"{self.dialect.storage(table, name).load} AS {name}"
                for name in table.columns
            )
        )

    def snapshot(self) -> StarDatabase:
        """Return this database for reading. Unlike a folder snapshot, each read sees the latest committed data."""
        return self

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        connection = _connect(self.spark, self.url, self._credentials)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @contextmanager
    def _staging_tables(self, tables: Collection[Table]) -> Iterator[dict[Table, str]]:
        """Create an empty staging table for each target table, and drop them on exit."""
        staging_tables = {
            table: f"stage_{table.name}_{uuid.uuid4().hex[:12]}" for table in tables
        }
        with self._transaction() as txn:
            for table, staging_table in staging_tables.items():
                columns = ", ".join(
                    f"{name} {sql_type}"
                    for name, sql_type in self._stored_types(table).items()
                )
                txn.execute(
                    f"CREATE TABLE {staging_table} ({columns}, stage_row BIGINT GENERATED ALWAYS AS IDENTITY)"
                )
        try:
            yield staging_tables
        finally:
            with self._transaction() as txn:
                for staging_table in staging_tables.values():
                    txn.execute(f"DROP TABLE {staging_table}")

    def _stage(self, table: Table, df: DataFrame, staging_table: str) -> int:
        """Deduplicate rows by key, write them to a staging table, and return the row count."""
        (key,) = table.key
        deduped_df = deduplicate_by_key(
            df, table.key, VERSION if VERSION in df.columns else key, table.first_wins
        )
        exprs = [
            f"{self.dialect.storage(table, name).save} AS {name}"
            for name in table.columns
        ]
        if not table.first_wins:
            exprs.append(f"{sortable_bytes_sql(VERSION)} AS {VERSION}")
        # The JDBC writer's `numPartitions` option would coalesce, reducing deduplication parallelism as well.
        output_df = deduped_df.selectExpr(*exprs).repartition(
            self.connections if self.dialect.inserts_in_parallel else 1
        )
        output_df.write.jdbc(
            self.url,
            staging_table,
            "append",
            {"batchsize": "5000", **self._credentials},
        )

        # If an executor is lost just after an insert, the retried task writes duplicate rows.
        with self._transaction() as txn:
            row_count, key_count = txn.numbers(
                f"SELECT COUNT(*), COUNT(DISTINCT {key}) FROM {staging_table}"
            )
            if row_count > key_count:
                txn.execute(
                    f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {staging_table} twin "
                    f"WHERE twin.{key} = {staging_table}.{key} AND twin.stage_row < {staging_table}.stage_row)"
                )
        return key_count

    def _stored_types(self, table: Table) -> dict[str, str]:
        types = {
            name: self.dialect.storage(table, name).sql_type for name in table.columns
        }
        return types if table.first_wins else types | {VERSION: self.dialect.binary}

    def create_statements(self, table: Table) -> list[str]:
        """Build the DDL statements that create a table with its keys and indexes."""
        definitions = [
            f"{name} {sql_type}{' NOT NULL' if name in table.required else ''}"
            for name, sql_type in self._stored_types(table).items()
        ]
        definitions.append(f"PRIMARY KEY ({', '.join(table.key)})")
        indexes = []
        if table is DIM_DATE:
            definitions.append("UNIQUE (full_date)")
        if table is FACT_SALES:
            definitions += [
                f"FOREIGN KEY ({dim.key_column}) REFERENCES {dim.name}"
                for dim in DIMENSIONS
            ]
            indexes = [
                f"CREATE INDEX sales_by_{name} ON {table.name} ({name})"
                for name in _INDEXED_FACT_COLUMNS
            ]
        return [f"CREATE TABLE {table.name} ({', '.join(definitions)})", *indexes]

    def merge_statement(self, table: Table, staging_table: str) -> str:
        """Build the SQL statement that merges a staging table into its target table."""
        (key,), columns = table.key, list(self._stored_types(table))
        clauses = [
            f"MERGE INTO {table.name} stored USING {staging_table} staged ON stored.{key} = staged.{key}"
        ]
        if not table.first_wins:
            is_newer = (
                f"stored.{VERSION} IS NULL OR stored.{VERSION} < staged.{VERSION}"
            )
            assignments = ", ".join(
                f"{name} = staged.{name}" for name in columns if name != key
            )
            clauses.append(
                f"WHEN MATCHED AND ({is_newer}) THEN UPDATE SET {assignments}"
            )
        values = ", ".join(f"staged.{name}" for name in columns)
        return " ".join(
            [
                *clauses,
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})",
            ]
        )


def _sort_facts_last(tables: Collection[Table]) -> list[Table]:
    return sorted(tables, key=lambda table: table is FACT_SALES)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _connect(spark: SparkSession, url: str, credentials: Mapping[str, str]):
    """Open a JDBC connection in the session's JVM. Spark's registry also finds JDBC drivers added with `--jars`."""
    jvm = spark._jvm
    jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
        get_dialect(url).connector_class
    )
    properties = jvm.java.util.Properties()
    for name, value in credentials.items():
        properties.setProperty(name, value)
    return jvm.java.sql.DriverManager.getConnection(url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database in the driver JVM, yield its URL, and drop it on exit.

    It needs no server and opens no port, so only a single-machine session can use it.
    """
    if not is_single_machine(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; give the URL of a database server"
        )
    url = f"jdbc:derby:memory:star_{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, f"{url};drop=true", {})
        except Py4JJavaError as error:
            # Derby reports a successful drop as an error with this SQLSTATE.
            if error.java_exception.getSQLState() != "08006":
                raise
