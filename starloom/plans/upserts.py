"""Refresh a single star table from a feed, without modifying other tables or decoding their fields.

Each job merges into a copy of the stored table at `target` (a new folder by default), then reads back
and returns the full table. Rerunning a job on the same target is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.conform import (
    flat_columns,
    sales_from_messages,
    sales_from_records,
    build_star_rows,
)
from starloom.plans.setup import copy_of_star, stored_rows
from starloom.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    SALE_MESSAGES,
    SALE_RECORDS,
    VERSION,
    StarTable,
)
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import Tables, open_tables, read_table
from starloom.workspace import materialize, new_folder


def upsert_messages(
    messages: DataFrame, star: TableFolder, table: StarTable, seed_tables: Tables
) -> None:
    """Upsert valid messages into one table of `star`, seeding it from `seed_tables` in the same write if absent."""
    rows = build_star_rows(sales_from_messages(messages, flat_columns(table)), table)
    with star.transaction() as transaction:
        if not transaction.base.has_table(table):
            rows = rows.unionByName(stored_rows(seed_tables, table))
        transaction.upsert({table: rows})


def upsert_in_increments(
    rows: DataFrame, star: TableFolder, table: StarTable, increments: int
) -> None:
    """Upsert versioned rows in several commits of similar size, so that a failure loses at most one increment.

    Rows are assigned to increments by hash. Versions are stored, so commit order does not affect the result.
    Each commit reads only its own partition, and the table is compacted at the end.
    """
    bucketed_rows = rows.withColumn(
        "increment", F.pmod(F.xxhash64(VERSION), F.lit(increments))
    )
    partitioned_rows = materialize(
        bucketed_rows, "increments", partition_by=["increment"]
    )
    for increment in range(increments):
        star.commit({table: partitioned_rows.filter(F.col("increment") == increment)})
    star.compact([table])


def _refresh_from_messages(
    spark: SparkSession, data_dir: str, target: str | None, table: StarTable
) -> DataFrame:
    star = TableFolder(spark, target or new_folder(spark, "star"))
    upsert_messages(
        read_table(spark, data_dir, SALE_MESSAGES),
        star,
        table,
        open_tables(spark, data_dir),
    )
    return star.read(table)


def insert_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new sale dates from the messages into `dim_date`; existing rows are never updated."""
    return _refresh_from_messages(spark, data_dir, target, DIM_DATE)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert `dim_customer`: a customer's latest message replaces the whole row, nulls included."""
    return _refresh_from_messages(spark, data_dir, target, DIM_CUSTOMER)


def upsert_dim_seller(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert `dim_seller`: a seller's latest message replaces the whole row, nulls included."""
    return _refresh_from_messages(spark, data_dir, target, DIM_SELLER)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert `dim_product`, parsing numeric fields leniently; its two date columns remain strings."""
    return _refresh_from_messages(spark, data_dir, target, DIM_PRODUCT)


def upsert_dim_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert `dim_store` on the key `name|phone|email`, so a changed phone number creates a new row."""
    return _refresh_from_messages(spark, data_dir, target, DIM_STORE)


def upsert_dim_supplier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert `dim_supplier` by email, falling back to the name prefixed with `unknown+` if the email is missing."""
    return _refresh_from_messages(spark, data_dir, target, DIM_SUPPLIER)


def upsert_fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None, increments: int = 3
) -> DataFrame:
    """Upsert `sale_records` into `fact_sales` in several increments, with the same result as a single upsert."""
    star = copy_of_star(spark, data_dir, target, [FACT_SALES])
    sales = sales_from_records(
        read_table(spark, data_dir, SALE_RECORDS), flat_columns(FACT_SALES)
    )
    upsert_in_increments(
        build_star_rows(sales, FACT_SALES), star, FACT_SALES, increments
    )
    return star.read(FACT_SALES)
