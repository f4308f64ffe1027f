"""Publish each CSV record as one JSON message."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import file_index, record_sale_id
from starloom.schema import CSV_FILES, PUBLISHER_FIELDS
from starloom.session import session_conf
from starloom.sources.csv_files import SMALL_READER_BATCH_CONF, CsvSource
from starloom.sources.csv_records import explode_records, header_indexes, to_chunks
from starloom.sources.tables import table_path
from starloom.sources.topics import FolderTopic, Topic
from starloom.workspace import new_folder

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = "file_name string, row_num bigint, stream_file_index bigint, stream_sale_id bigint, payload string"


def to_messages(files: DataFrame) -> DataFrame:
    """Build one message per CSV record: `file_name`, `row_num`, `stream_file_index`, `stream_sale_id` and `payload`.

    The payload maps each header field to its untrimmed value (null if the record is too short) and
    includes the two derived `stream_*` fields. Values beyond the header's width have no name and are dropped.
    """
    header = F.col("header")
    chunks = (
        to_chunks(files)
        .withColumn("names", F.array_except(header, F.lit(list(PUBLISHER_FIELDS))))
        .withColumn("places", header_indexes(header, F.col("names")))
        .withColumn("id_place", header_indexes(header, F.lit(["id"]))[0])
    )
    field_map = F.map_from_arrays(
        "names", F.transform("places", lambda index: F.get("values", index))
    )
    records = explode_records(chunks).select(
        "file_name",
        "row_num",
        file_index(F.col("file_name")).alias("stream_file_index"),
        record_sale_id(F.col("file_name"), F.get("values", "id_place")).alias(
            "stream_sale_id"
        ),
        F.to_json(field_map).alias("texts"),
    )
    # A map has a single value type, so serialize the string and numeric fields separately and merge the JSON objects.
    metadata_json = F.to_json(F.struct(*PUBLISHER_FIELDS))
    merged_json = F.concat(
        F.rtrim(metadata_json, F.lit("}")), F.lit(","), F.substr("texts", F.lit(2))
    )
    return records.withColumn(
        "payload", F.when(F.col("texts") == "{}", metadata_json).otherwise(merged_json)
    ).drop("texts")


def publish(source: CsvSource, topic: Topic) -> int:
    """Publish all selected files and return the message count. Raises FileNotFoundError if no file matches."""
    source.require_files()
    with session_conf(source.spark, SMALL_READER_BATCH_CONF):
        message_count = topic.send(
            to_messages(source.read()), f"files-{uuid.uuid4().hex}"
        )
    log.info("published %d messages", message_count)
    return message_count


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all messages published to a folder, including the derived `stream_*` columns."""
    return spark.read.schema(_PUBLISHED_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def publish_csv_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each CSV record as a JSON message to the folder `target`, and return the messages."""
    topic = FolderTopic(spark, target or new_folder(spark, "topic"))
    publish(CsvSource(spark, table_path(data_dir, CSV_FILES)), topic)
    return published_messages(spark, topic.location)
