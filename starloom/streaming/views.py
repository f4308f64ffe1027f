"""Shared helpers for incremental views: exactly-once commits and offset-based deduplication.

Streaming aggregations do not support retractions, a stream-stream join would send a hot key to a single task, and
streaming `dropDuplicates` keeps a state row per message and has no map-side combine. The views therefore keep minimal
state in tables. Each micro-batch looks up the affected state rows and commits their updates together with the view.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schema import Table
from starloom.session import cached
from starloom.settings import Settings
from starloom.sinks.table_folder import Snapshot
from starloom.sinks.target import MicroBatch, UnitOfWork
from starloom.streaming.runner import StreamJob

ViewUpdater = Callable[[DataFrame, Snapshot], Mapping[Table, DataFrame]]

_BITMAP_WORD_SQL = "shiftright(msg_offset, 6) AS word"
_BIT_MASK_SQL = "shiftleft(1L, CAST(msg_offset & 63 AS int))"


def start_incremental_view(
    name: str,
    stream: DataFrame,
    update_fn: ViewUpdater,
    settings: Settings,
    replacing: Collection[Table] = (),
) -> StreamJob:
    """Start a job that applies `update_fn` to each micro-batch and the target snapshot, and upserts the result.

    Each batch is committed exactly once. Tables in `replacing` are overwritten instead of upserted.
    """
    target = settings.open_folder(stream.sparkSession)

    def apply_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not target.has_applied(batch):
            with cached(batch_df), target.transaction(
                UnitOfWork(batch_df.count(), batch)
            ) as transaction:
                changes = dict(update_fn(batch_df, transaction.base))
                transaction.replace({table: changes.pop(table) for table in replacing})
                transaction.upsert(changes)

    return StreamJob(name, settings).for_each_batch(stream, apply_batch)


def seen_offsets_table(job_name: str) -> Table:
    """Define the bitmap table of a job's processed offsets: one bit per message, 64 consecutive offsets per row."""
    columns = {"topic_partition": "int", "word": "bigint", "bits": "bigint"}
    return Table(f"{job_name}_offsets", columns, key=("topic_partition", "word"))


def deduplicate_deliveries(
    messages: DataFrame,
    base: Snapshot,
    offsets_table: Table,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct messages not yet in `offsets_table`, and the bitmap rows to upsert to record them.

    Messages that still carry payloads are too large to deduplicate in the scan tasks. Set `num_partitions`
    to repartition them up front; they are not shuffled again.
    """
    bitmaps = messages.selectExpr(
        "topic_partition", _BITMAP_WORD_SQL, f"{_BIT_MASK_SQL} AS bits"
    )
    keyed = messages.selectExpr("*", _BITMAP_WORD_SQL)
    new_messages = (
        keyed.repartition(num_partitions, *offsets_table.key)
        if num_partitions
        else keyed
    ).distinct()
    if base.has_table(offsets_table):
        stored = base.look_up(
            offsets_table, bitmaps.select(*offsets_table.key), ranged_by="word"
        ).select(*offsets_table.columns)
        joined = new_messages.join(
            (
                stored.repartition(num_partitions, *offsets_table.key)
                if num_partitions
                else stored
            ),
            list(offsets_table.key),
            "left",
        )
        new_messages = joined.filter(f"nvl(bits, 0) & {_BIT_MASK_SQL} = 0")
        bitmaps = bitmaps.union(stored)
    return new_messages.select(*messages.columns), bitmaps.groupBy(
        *offsets_table.key
    ).agg(F.bit_or("bits").alias("bits"))
