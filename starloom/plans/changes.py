"""A change feed of pending fact upserts, and the dimension history (SCD Type 2) that an overwriting load discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordered import with_window_columns
from starloom.operators.upsert import join_old_and_new, deduplicate_by_key
from starloom.plans.conform import flat_columns, sales_from_messages, build_star_rows
from starloom.schema import DIM_CUSTOMER, FACT_SALES, SALE_MESSAGES, VERSION, StarTable
from starloom.sources.tables import open_tables, read_table
from starloom.workspace import materialize


def pending_fact_changes(messages: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per sale that loading the messages would insert or update, listing the changed columns."""
    incoming = build_star_rows(
        sales_from_messages(messages, flat_columns(FACT_SALES)), FACT_SALES
    )
    latest = materialize(
        deduplicate_by_key(incoming, FACT_SALES.key, VERSION).drop(VERSION),
        "pending-facts",
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in FACT_SALES.attributes
    )
    return (
        join_old_and_new(facts, latest, FACT_SALES.key, "right")
        .filter("NOT old <=> new")
        .selectExpr(
            "sale_id",
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            f"IF(old IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "old.sale_total_price AS old_total",
            "new.sale_total_price AS new_total",
        )
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and updates that the pending messages would apply to `fact_sales`."""
    facts = open_tables(spark, data_dir).read(FACT_SALES)
    return pending_fact_changes(read_table(spark, data_dir, SALE_MESSAGES), facts)


def member_history(messages: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the SCD Type 2 history of a dimension: every version of each member, with its validity period.

    A new version starts at each message whose attributes differ from the member's previous message.
    """
    dimension_rows = build_star_rows(
        sales_from_messages(messages, flat_columns(dimension)), dimension
    )
    states = materialize(dimension_rows.distinct(), "member-states")
    attributes = F.struct(*dimension.attributes)
    changes = (
        with_window_columns(
            states, dimension.key, [VERSION], previous={"before": attributes}
        )
        .filter(~F.col("before").eqNullSafe(attributes))
        .select(*states.columns, F.col(VERSION)["appended_at"].alias("valid_from"))
    )
    versions = with_window_columns(
        materialize(changes, "member-versions"),
        dimension.key,
        [VERSION],
        running={"version_num": F.lit(1)},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.select(
        *dimension.key, "version_num", *dimension.attributes, "valid_from", "valid_to"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the sale messages, with each version's validity period."""
    return member_history(read_table(spark, data_dir, SALE_MESSAGES), DIM_CUSTOMER)
