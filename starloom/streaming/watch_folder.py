"""Streaming publisher that sends CSV files to the topic as they arrive."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.publisher import published_messages, to_messages
from starloom.schema import CSV_FILES
from starloom.session import session_conf
from starloom.settings import Settings
from starloom.sinks.target import MicroBatch
from starloom.sources.csv_files import SMALL_READER_BATCH_CONF
from starloom.streaming.backlog import prepare_backlog
from starloom.streaming.runner import StreamJob
from starloom.workspace import new_folder

log = logging.getLogger(__name__)


def start_publisher(spark: SparkSession, settings: Settings) -> StreamJob:
    """Start publishing files from `settings.csv_source`, limited to `files_per_batch` or `batch_bytes` per `interval`.

    The checkpoint tracks processed files, and each delivery is named after its batch. Across restarts,
    this gives exactly-once delivery to a folder topic and at-least-once delivery to Kafka.
    """
    topic = settings.open_topic(spark)
    topic.create()

    def publish_batch(files: DataFrame, batch: MicroBatch) -> None:
        with session_conf(files.sparkSession, SMALL_READER_BATCH_CONF):
            sent_count = topic.send(
                to_messages(files), f"batch-{batch.stream_id}-{batch.batch_id}"
            )
        log.info("published %d messages in batch %d", sent_count, batch.batch_id)

    file_stream = settings.open_csv_source(spark).stream(
        settings.files_per_batch, settings.batch_bytes
    )
    return StreamJob("publish", settings, output=settings.topic).for_each_batch(
        file_stream, publish_batch
    )


def stream_csv_publish(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Publish the CSV files with rate limiting, stopping and restarting midway, and count the messages per file.

    Each batch is limited to half of the stored files and to `batch_bytes`, whose default depends on the core count.
    """
    backlog = prepare_backlog(spark, data_dir, CSV_FILES, 2, batch_bytes)
    topic = new_folder(spark, "topic")
    settings = Settings(
        csv_source=backlog.path, files_per_batch=backlog.files_per_batch, topic=topic
    )
    start_publisher(spark, replace(settings, max_batches=1)).wait()
    start_publisher(spark, settings).wait()
    return (
        published_messages(spark, topic)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("stream_sale_id").alias("sale_id_count"),
            F.min("stream_sale_id").alias("min_sale_id"),
            F.max("stream_sale_id").alias("max_sale_id"),
        )
    )
