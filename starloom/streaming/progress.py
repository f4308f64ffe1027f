"""Load progress metrics derived from the commit history. They can be queried while the load is running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import null_to_zero, safe_divide
from starloom.schema import REJECTED_SALES, SALE_MESSAGES, STAR_TABLES
from starloom.settings import Settings
from starloom.sinks.target import Target
from starloom.sources.topics import Topic
from starloom.streaming.backlog import prepare_backlog
from starloom.streaming.star_load import start_star_load


def load_progress(star: Target, topic: Topic) -> DataFrame:
    """Return one row per committed micro-batch, with its message count, keys written per table, and duration.

    `backlog_messages` counts the messages currently in the topic that the stream had not read as of that commit.
    """
    # Each window partition holds one row per commit of a stream, regardless of message volume.
    cumulative_input_rows = F.sum("input_rows").over(
        Window.partitionBy("stream_id").orderBy("batch_id")
    )
    rows_written_cols = (
        null_to_zero(F.col("rows_written")[table.name]).alias(f"{table.name}_rows")
        for table in (*STAR_TABLES, REJECTED_SALES)
    )
    return (
        star.history()
        .filter("stream_id IS NOT NULL")
        .select(
            "commit_num",
            "batch_id",
            "committed_at",
            F.col("input_rows").alias("message_count"),
            *rows_written_cols,
            "duration_seconds",
            safe_divide(F.col("input_rows"), F.col("duration_seconds")).alias(
                "messages_per_second"
            ),
            (topic.read().count() - cumulative_input_rows).alias("backlog_messages"),
        )
    )


def stream_load_progress(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load the messages in several commits, and report each commit's metrics and remaining backlog."""
    backlog = prepare_backlog(spark, data_dir, SALE_MESSAGES, batches)
    settings = Settings.for_stored_feeds(
        spark, data_dir, topic=backlog.path, batch_limit=backlog.files_per_batch
    )
    start_star_load(spark, settings).wait()
    return load_progress(settings.open_target(spark), settings.open_topic(spark))
