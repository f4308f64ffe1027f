"""Recovery drills: restart, replay and fail the load on real data, and measure the effect on the star schema.

Each drill writes to an isolated star schema in the shared folder; the stored tables are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.balance import repartition_if_needed
from starloom.plans.compare import compare_stars, count_rows, upserted_between
from starloom.plans.conform import sales_from_messages
from starloom.plans.load import load_sales
from starloom.plans.setup import copy_of_star
from starloom.schema import (
    DIMENSIONS,
    FACT_SALES,
    MESSAGE_KEY,
    REJECTED_SALES,
    SALE_MESSAGES,
    Table,
)
from starloom.settings import Settings
from starloom.sinks.table_folder import TableFolder
from starloom.sinks.target import UnitOfWork
from starloom.streaming.backlog import prepare_backlog
from starloom.streaming.star_load import start_star_load
from starloom.workspace import materialize


class InjectedFault(Exception):
    """Raised by the rollback drill to simulate a failure."""


class _FailingFolder(TableFolder):
    """A target whose commits fail after writing the dimensions and before writing the fact table."""

    def commit(
        self, changes: Mapping[Table, DataFrame], work: UnitOfWork | None = None
    ) -> NoReturn:
        with self.transaction(work) as transaction:
            transaction.upsert(
                {dimension: changes[dimension] for dimension in DIMENSIONS}
            )
            raise InjectedFault(f"gave up before writing {FACT_SALES.name}")


def resume_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the load halfway through the messages, resume from its checkpoint, and count the changes."""
    backlog = prepare_backlog(spark, data_dir, SALE_MESSAGES, batches=2)
    settings = Settings.for_stored_feeds(
        spark, data_dir, topic=backlog.path, batch_limit=backlog.files_per_batch
    )
    star = copy_of_star(spark, data_dir, settings.target)
    before = star.snapshot()

    start_star_load(spark, replace(settings, max_batches=1)).wait()
    start_star_load(spark, settings).wait()
    return upserted_between(before, star.snapshot())


def replay_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by loading the topic, replaying it with a new checkpoint, and comparing the snapshots."""
    settings = Settings.for_stored_feeds(spark, data_dir)
    star = TableFolder(spark, settings.target)
    start_star_load(spark, settings).wait()
    before_replay = star.snapshot()
    replay_job = start_star_load(spark, replace(settings, consumer_group="replay"))
    replay_job.wait()
    after_replay = star.snapshot()

    messages = settings.open_topic(spark).read()
    delivery_count, message_count = messages.agg(
        F.count("*"), F.count_distinct(*MESSAGE_KEY)
    ).first()
    (replayed_count,) = (
        star.history()
        .filter(F.col("stream_id") == str(replay_job.query.id))
        .agg(F.sum("input_rows"))
        .first()
    )
    if (replayed_count or 0) != delivery_count:
        raise RuntimeError(
            f"the replay applied {replayed_count} of the topic's {delivery_count} rows"
        )
    return compare_stars(before_replay, after_replay).selectExpr(
        "table_name",
        "rows_before AS rows_first",
        "rows_after AS rows_second",
        "rows_inserted + rows_lost + rows_changed AS rows_different",
        f"{message_count - after_replay.count(REJECTED_SALES)}L AS messages_replayed",
    )


def rollback_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a commit between the dimension and fact writes, show that readers see the old snapshot, then retry."""
    settings = Settings.for_stored_feeds(spark, data_dir)
    star = copy_of_star(spark, data_dir, settings.target)
    before = star.snapshot()
    sales = materialize(
        sales_from_messages(repartition_if_needed(settings.open_topic(spark).read())),
        "sales",
    )
    try:
        load_sales(
            sales, _FailingFolder(spark, settings.target), settings.on_bad_message
        )
    except InjectedFault:
        after_failure = star.snapshot()
    else:
        raise RuntimeError("the load did not pass the failure on")
    load_sales(sales, star, settings.on_bad_message)

    failure_diff = compare_stars(before, after_failure).selectExpr(
        "table_name",
        "rows_before",
        "rows_after AS rows_after_failure",
        "rows_inserted + rows_lost + rows_changed AS rows_changed_by_failure",
    )
    return failure_diff.join(
        count_rows(star.snapshot(), "rows_after_retry"), "table_name"
    )
