"""Replace the long natural keys of stores and suppliers with integer surrogate keys that never change."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import (
    DEFAULT_MEMBER_ID,
    DEFAULT_STORE_KEY,
    DEFAULT_SUPPLIER_KEY,
)
from starloom.operators.ordered import add_row_numbers
from starloom.plans.conform import flat_columns, sales_from_records, build_star_rows
from starloom.plans.setup import copy_of_star
from starloom.schema import (
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    SALE_RECORDS,
    StarTable,
    Table,
)
from starloom.sinks.table_folder import Snapshot, TableFolder
from starloom.sources.tables import read_table


class SurrogateKeySpec(NamedTuple):
    """A dimension with a string natural key, its surrogate key column, and the natural key of its default member."""

    dimension: StarTable
    id_column: str
    default_key: str

    @property
    def ids(self) -> Table:
        """The table that maps natural keys to surrogate keys."""
        columns = {self.dimension.key_column: "string", self.id_column: "bigint"}
        return Table(f"{self.id_column}s", columns, self.dimension.key, first_wins=True)

    @property
    def numbered(self) -> Table:
        """The dimension table with its surrogate key column."""
        columns = {self.id_column: "bigint", **self.dimension.columns}
        return Table(f"numbered_{self.dimension.name}", columns, key=(self.id_column,))


SURROGATE_KEY_SPECS = (
    SurrogateKeySpec(DIM_STORE, "store_id", DEFAULT_STORE_KEY),
    SurrogateKeySpec(DIM_SUPPLIER, "supplier_id", DEFAULT_SUPPLIER_KEY),
)
_SURROGATE_KEY_COLUMNS = {
    spec.dimension.key_column: spec.id_column for spec in SURROGATE_KEY_SPECS
}
SURROGATE_KEYED_FACTS = Table(
    "numbered_fact_sales",
    {
        _SURROGATE_KEY_COLUMNS.get(name, name): (
            "bigint" if name in _SURROGATE_KEY_COLUMNS else dtype
        )
        for name, dtype in FACT_SALES.columns.items()
    },
    key=FACT_SALES.key,
    not_null=tuple(_SURROGATE_KEY_COLUMNS.values()),
)


def extend_surrogate_keys(star: TableFolder) -> None:
    """Assign consecutive surrogate keys to unmapped natural keys in the dimensions and facts, in code point order."""
    with star.transaction() as transaction:
        transaction.upsert(
            {
                spec.ids: _generate_surrogate_keys(transaction.base, spec)
                for spec in SURROGATE_KEY_SPECS
            }
        )
    star.compact([spec.ids for spec in SURROGATE_KEY_SPECS])


def _generate_surrogate_keys(star: Snapshot, spec: SurrogateKeySpec) -> DataFrame:
    key_column = spec.dimension.key_column
    id_column = spec.id_column
    natural_keys = (
        star.read(spec.dimension)
        .select(key_column)
        .union(star.read(FACT_SALES).select(key_column))
        .distinct()
    )
    unmapped_keys = natural_keys.filter(F.col(key_column) != spec.default_key).join(
        star.read(spec.ids), key_column, "left_anti"
    )
    new_mappings, _ = add_row_numbers(unmapped_keys, [key_column], id_column)
    if existing_count := star.count(spec.ids):
        return new_mappings.withColumn(id_column, F.col(id_column) + existing_count - 1)
    return new_mappings.union(
        star.spark.range(1).select(F.lit(spec.default_key), F.lit(DEFAULT_MEMBER_ID))
    )


def write_surrogate_keyed_tables(star: TableFolder) -> None:
    """Add surrogate keys to both dimensions and substitute them for the natural keys in the facts, in one commit."""
    with star.transaction() as transaction:
        facts, keyed_dimensions = transaction.base.read(FACT_SALES), {}
        for spec in SURROGATE_KEY_SPECS:
            key_mappings, join_key = (
                transaction.base.read(spec.ids),
                spec.dimension.key_column,
            )
            keyed_dimensions[spec.numbered] = transaction.base.read(
                spec.dimension
            ).join(key_mappings, join_key, "left")
            facts = facts.join(key_mappings, join_key, "left")
        transaction.replace(keyed_dimensions | {SURROGATE_KEYED_FACTS: facts})


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign store and supplier surrogate keys before and after merging `sale_records`, and return the facts."""
    tables = (DIM_STORE, DIM_SUPPLIER, FACT_SALES)
    star = copy_of_star(spark, data_dir, target, tables)
    extend_surrogate_keys(star)
    sales = sales_from_records(
        read_table(spark, data_dir, SALE_RECORDS), flat_columns(*tables)
    )
    star.commit({table: build_star_rows(sales, table) for table in tables})
    star.compact(tables)
    extend_surrogate_keys(star)
    write_surrogate_keyed_tables(star)
    return star.read(SURROGATE_KEYED_FACTS)
