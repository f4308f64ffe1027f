"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return all rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with non-float values first, so floating-point error does not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [f"{value:.6e}" for value in row if isinstance(value, float)]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats approximately and treating NaNs as equal."""
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    ):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=1e-11, abs=0, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{result_df.dtypes} is not {expected.columns}, {expected_types}"
    assert_same_rows(result_df.collect(), expected.fetchall())
