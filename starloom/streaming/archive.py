"""Topic archive, used to rebuild the star schema after messages have expired from the broker."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import Folder
from starloom.schema import MESSAGE_KEY, SALE_MESSAGES
from starloom.session import cached
from starloom.settings import Settings
from starloom.sinks.table_folder import TableFolder
from starloom.sinks.target import MicroBatch, UnitOfWork
from starloom.sources.topics import FolderTopic
from starloom.streaming.runner import StreamJob
from starloom.streaming.views import deduplicate_deliveries, seen_offsets_table

ARCHIVED_OFFSETS = seen_offsets_table("archive")
# Target number of uncompressed payload bytes for each task to deduplicate, sort and write.
PAYLOAD_BYTES_PER_TASK = 32 * 2**20

_ARCHIVE_SCHEMA = f"{SALE_MESSAGES.ddl}, appended_date date"


def _task_count(messages: DataFrame) -> int:
    (payload_bytes,) = messages.agg(F.sum(F.octet_length("payload"))).first()
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil((payload_bytes or 0) / PAYLOAD_BYTES_PER_TASK))


def start_archiver(spark: SparkSession, settings: Settings) -> StreamJob:
    """Start archiving each message exactly once to a folder topic at `settings.target`, one folder per batch.

    An offset bitmap (one bit per message) detects redeliveries no matter how late they arrive. Each batch folder
    is written atomically before its offsets are committed. If the job fails between the two steps, a restart
    commits the missing offsets first.
    """
    archive = FolderTopic(spark, settings.target)
    state_store = TableFolder(spark, f"{settings.target}/_offsets")

    def next_delivery_name() -> str:
        return f"delivery-{state_store.snapshot().commit_num + 1:010d}"

    def archive_batch(messages: DataFrame, batch: MicroBatch) -> None:
        if Folder(spark, settings.target).exists(next_delivery_name()):
            uncommitted = read_archive(
                spark, f"{settings.target}/{next_delivery_name()}"
            )
            state_store.commit(
                {
                    ARCHIVED_OFFSETS: deduplicate_deliveries(
                        uncommitted, state_store.snapshot(), ARCHIVED_OFFSETS
                    )[1]
                }
            )
        if not state_store.has_applied(batch):
            with cached(messages):
                new_messages, offsets = deduplicate_deliveries(
                    messages,
                    state_store.snapshot(),
                    ARCHIVED_OFFSETS,
                    _task_count(messages),
                )
                with_date = new_messages.withColumn(
                    "appended_date", F.to_date("appended_at")
                )
                archive.send(
                    with_date.sortWithinPartitions("appended_at"), next_delivery_name()
                )
                state_store.commit({ARCHIVED_OFFSETS: offsets}, UnitOfWork(batch=batch))

    stream = settings.offset_stream(spark).select(*SALE_MESSAGES.columns)
    return StreamJob("archive", settings).for_each_batch(stream, archive_batch)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the messages from all archived batches under `location`."""
    archive = spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        location, recursiveFileLookup=True
    )
    return archive.select(*MESSAGE_KEY, "appended_at", "appended_date", "payload")


def stream_archive_topic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the topic, including invalid messages, and return the archive. Resumes if `target` already exists."""
    settings = Settings.for_stored_feeds(
        spark, data_dir, **({"target": target} if target else {})
    )
    start_archiver(spark, settings).wait()
    return read_archive(spark, settings.target)
