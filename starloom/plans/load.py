"""The unit of work shared by all loads: write a batch of flat sales to every table in a single commit."""

from __future__ import annotations

import time
from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.balance import repartition_if_needed
from starloom.plans.conform import (
    feed_position_literal,
    feed_position_column,
    reject_nul_characters,
    build_rejected_rows,
    sales_from_messages,
    build_star_rows,
)
from starloom.schema import ARRIVAL_ORDER, REJECTED_SALES, STAR_TABLES
from starloom.session import cached
from starloom.sinks.target import MicroBatch, Target, UnitOfWork
from starloom.sources.messages import JsonValues


class BadMessagePolicy(StrEnum):
    """How a load handles a message that it cannot store."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


class MessageOrdering(StrEnum):
    """The ordering used to determine the latest message for a key.

    A publisher sends from concurrent tasks, so arrival order is nondeterministic. `FILE` makes a load
    deterministic by ordering messages that have a file name by file name and row only.
    `OFFSET` orders by offset, then partition, so each partition is applied in order regardless of timestamps.
    """

    ARRIVAL = "arrival"
    FILE = "file"
    OFFSET = "offset"

    def positioned(self, messages: DataFrame) -> DataFrame:
        """Return the messages with their position columns adjusted for this ordering."""
        if self is MessageOrdering.ARRIVAL:
            return messages
        if self is MessageOrdering.OFFSET:
            fallback_timestamp = F.when(F.isnull("msg_offset"), F.col("appended_at"))
            return messages.withColumns(
                {"sequence": F.col("msg_offset"), "appended_at": fallback_timestamp}
            )
        return messages.withColumns(
            {name: F.when(F.isnull("file_name"), F.col(name)) for name in ARRIVAL_ORDER}
        )


class BadMessageError(Exception):
    """Raised when a load stops at a bad message. All preceding messages have been committed."""

    def __init__(self, position: dict, reason: str) -> None:
        self.position = {
            name: value for name, value in position.items() if value is not None
        }
        self.reason = reason
        super().__init__(
            f"{reason} at "
            + ", ".join(f"{name}={value}" for name, value in self.position.items())
        )


def find_first_bad_message(
    validated: DataFrame, target: Target
) -> BadMessageError | None:
    """Return an error for the earliest rejected row that is not already quarantined, or None if there is none."""
    rejected = validated.filter("reason IS NOT NULL").select(
        feed_position_column(validated).alias("feed_position"), "reason"
    )
    unhandled = rejected.join(target.read(REJECTED_SALES), "feed_position", "left_anti")
    position, reason = unhandled.agg(
        F.min("feed_position"), F.min_by("reason", "feed_position")
    ).first()
    return BadMessageError(position.asDict(), reason) if position else None


def load_sales(
    sales: DataFrame,
    target: Target,
    bad_message_policy: BadMessagePolicy = BadMessagePolicy.FAIL,
    batch: MicroBatch | None = None,
) -> Mapping[str, int]:
    """Upsert flat sales into all seven tables in one commit, and return the number of distinct input keys per table.

    Each row is versioned by its feed position and only replaces an older version. The result is
    therefore independent of batching, arrival order and duplicate delivery.

    With `QUARANTINE`, invalid sales are written to `rejected_sales` in the same commit. With `FAIL`, the
    sales preceding the first invalid one are committed and BadMessageError is raised. The batch is then
    not marked as applied, so a restarted stream fails at the same message.

    `sales` is scanned once per table. With a columnar source, each scan reads only the columns it needs.
    """
    started_at = time.time()
    sales = sales if target.stores_nul else reject_nul_characters(sales)
    input_count, rejected_count = sales.agg(F.count("*"), F.count("reason")).first()
    error = (
        find_first_bad_message(sales, target)
        if rejected_count and bad_message_policy == BadMessagePolicy.FAIL
        else None
    )
    accepted = (
        sales.filter(
            feed_position_column(sales) < feed_position_literal(error.position)
        )
        if error
        else sales
    )

    changes = {table: build_star_rows(accepted, table) for table in STAR_TABLES}
    if rejected_count and bad_message_policy == BadMessagePolicy.QUARANTINE:
        changes[REJECTED_SALES] = build_rejected_rows(sales)
    rows_written = target.commit(
        changes, UnitOfWork(input_count, None if error else batch, started_at)
    )
    if error:
        raise error
    return rows_written


def load_messages(
    messages: DataFrame,
    target: Target,
    bad_message_policy: BadMessagePolicy = BadMessagePolicy.FAIL,
    batch: MicroBatch | None = None,
    values: JsonValues = JsonValues.TEXT,
) -> None:
    """Load JSON messages with `load_sales`, decoding and casting them once for all tables."""
    with cached(
        sales_from_messages(repartition_if_needed(messages), values=values)
    ) as sales:
        load_sales(sales, target, bad_message_policy, batch)
