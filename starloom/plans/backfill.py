"""Single-batch backfill of the star schema from landed CSV records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.compare import compare_stars, count_rows, upserted_between
from starloom.plans.conform import sales_from_records, build_star_rows
from starloom.plans.load import BadMessagePolicy, load_sales
from starloom.plans.setup import copy_of_star
from starloom.schema import SALE_RECORDS, STAR_TABLES, Table
from starloom.sinks.database import StarDatabase
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import read_table
from starloom.workspace import materialize


@dataclass(frozen=True)
class _DatabaseExtract:
    """A copy of the database rows referenced by a batch of sales, needed because a database has no snapshots to diff."""

    tables: dict[Table, DataFrame]

    @classmethod
    def of(cls, star: StarDatabase, sales: DataFrame) -> _DatabaseExtract:
        matched_rows = {
            table: star.read(table).join(
                build_star_rows(sales, table), [*table.key], "semi"
            )
            for table in STAR_TABLES
        }
        return cls(
            {table: materialize(df, table.name) for table, df in matched_rows.items()}
        )

    def read(self, table: Table) -> DataFrame:
        return self.tables[table]


def backfill(records: DataFrame, star: TableFolder | StarDatabase) -> DataFrame:
    """Merge records into all seven tables in one commit, and return each table's row counts by outcome.

    Records whose total cannot be stored are quarantined in `rejected_sales`. Each key counts as inserted,
    changed, confirmed (present in the input but unchanged) or untouched. The backfill is idempotent.
    """
    sales = sales_from_records(records)
    is_folder = isinstance(star, TableFolder)
    before = star.snapshot() if is_folder else _DatabaseExtract.of(star, sales)
    rows_written = load_sales(sales, star, BadMessagePolicy.QUARANTINE)
    if is_folder:
        changes = upserted_between(before, star.snapshot())
    else:
        row_counts = materialize(count_rows(star, "rows_after"), "table-sizes")
        changes = (
            compare_stars(before, _DatabaseExtract.of(star, sales))
            .drop("rows_after")
            .join(row_counts, "table_name")
        )
    map_entries = ", ".join(
        f"'{table}', {key_count}L" for table, key_count in rows_written.items()
    )
    rows_written_expr = f"map({map_entries})[table_name]"
    return changes.selectExpr(
        "table_name",
        "rows_inserted",
        "rows_changed",
        f"{rows_written_expr} - rows_inserted - rows_changed AS rows_confirmed",
        f"rows_after - {rows_written_expr} AS rows_untouched",
        "rows_after",
    )


def backfill_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge `sale_records` into a copy of the star schema at `target`, and return row counts by outcome."""
    return backfill(
        read_table(spark, data_dir, SALE_RECORDS), copy_of_star(spark, data_dir, target)
    )
