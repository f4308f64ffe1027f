"""End-to-end pipeline from CSV files through a topic to the star schema, run once or continuously."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest.publisher import publish
from starloom.quality.integrity import validate_star_integrity
from starloom.reports.star import denormalize_sales
from starloom.schema import CSV_FILES
from starloom.settings import Settings
from starloom.sources.tables import Tables
from starloom.streaming.backlog import prepare_backlog
from starloom.streaming.runner import StreamJob
from starloom.streaming.star_load import start_star_load
from starloom.streaming.watch_folder import start_publisher
from starloom.workspace import new_folder

_OVERVIEW_COLUMNS = (
    "sale_id",
    "full_date",
    "customer_email",
    "seller_email",
    "product_name",
    "store_city",
    "supplier_name",
    "sale_quantity",
    "sale_total_price",
)


def run_once(spark: SparkSession, settings: Settings) -> Tables:
    """Publish the CSV files, set up the star schema, stream the topic into it, and return a validated snapshot."""
    publish(settings.open_csv_source(spark), settings.open_topic(spark))
    start_star_load(spark, replace(settings, interval="")).wait()
    star = settings.open_target(spark).snapshot()
    validate_star_integrity(star)
    return star


@contextmanager
def running_live(spark: SparkSession, settings: Settings) -> Iterator[list[StreamJob]]:
    """Yield the publisher and load jobs, in that order, and keep both running until the context exits."""
    settings = replace(settings, interval=settings.interval or "0 seconds")
    with ExitStack() as stack:
        jobs = []
        for start_job in (start_publisher, start_star_load):
            jobs.append(start_job(spark, settings))
            stack.callback(jobs[-1].stop)
        yield jobs


def csv_to_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once on the CSV files and return the loaded sales. On conflict, the last file by name wins."""
    settings = Settings.for_stored_feeds(
        spark, data_dir, topic=new_folder(spark, "topic")
    )
    return denormalize_sales(run_once(spark, settings)).select(*_OVERVIEW_COLUMNS)


def broker_star_load(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Run the publisher and load concurrently and return the loaded sales. On conflict, the latest arrival wins.

    `topic` may be a Kafka address and defaults to a new folder topic with two partitions. The files
    are published in several batches, and the jobs are stopped once both have processed all input.
    """
    backlog = prepare_backlog(spark, data_dir, CSV_FILES, batches=3)
    publish_options = {
        "csv_source": backlog.path,
        "files_per_batch": backlog.files_per_batch,
        "topic_partitions": 2,
    }
    settings = Settings.for_stored_feeds(
        spark, data_dir, topic=topic or new_folder(spark, "topic"), **publish_options
    )
    with running_live(spark, settings) as jobs:
        for job in jobs:
            job.catch_up()
    return denormalize_sales(settings.open_target(spark).snapshot()).select(
        *_OVERVIEW_COLUMNS
    )
