"""Configuration for the publisher and the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.load import MessageOrdering, BadMessagePolicy
from starloom.schema import CSV_FILES, SALE_MESSAGES
from starloom.sinks.database import DEFAULT_CONNECTIONS, JDBC_SCHEME, StarDatabase
from starloom.sinks.table_folder import TableFolder
from starloom.sources.csv_files import SALES_FILE_PATTERN, CsvSource
from starloom.sources.messages import JsonValues
from starloom.sources.tables import table_path
from starloom.sources.topics import DEFAULT_CONSUMER_GROUP, Topic, open_topic
from starloom.workspace import new_folder

ENVIRONMENT_PREFIX = "STARLOOM_"


class SettingsError(ValueError):
    """Raised when a setting is invalid or unsupported by the job."""


def _setting(default, help_text: str, secret: bool = False):
    return field(default=default, repr=not secret, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Source, sink and batching settings. Values may be passed as strings; empty or None uses the default."""

    csv_source: str = _setting(
        "data", "folder of CSV files, or a csv_files Parquet table"
    )
    file_pattern: str = _setting(
        SALES_FILE_PATTERN, "regular expression for the names of the files to publish"
    )
    files_per_batch: int = _setting(
        0, "most files that the watching publisher takes per batch; 0 to suit the cores"
    )
    topic: str = _setting(
        "kafka://localhost:9092/sales-raw", "kafka://host:port/name, or a folder"
    )
    topic_partitions: int = _setting(
        0, "stamp deliveries to a folder with their time and one of so many partitions"
    )
    consumer_group: str = _setting(
        DEFAULT_CONSUMER_GROUP, "names the saved position; a new name replays the topic"
    )
    batch_limit: int = _setting(
        0,
        "most Kafka messages, or files of a folder topic, per batch; 0 to suit the cores",
    )
    batch_bytes: int = _setting(
        0,
        "most bytes of files per batch, unless their number is set; 0 to suit the cores",
    )
    target: str = _setting(
        "sales-star", "folder for the tables, or a JDBC URL for the star"
    )
    database_user: str = _setting("", "user for a JDBC target")
    database_password: str = _setting("", "password for a JDBC target", secret=True)
    database_connections: int = _setting(
        DEFAULT_CONNECTIONS, "connections per table of a JDBC target"
    )
    on_bad_message: BadMessagePolicy = _setting(
        BadMessagePolicy.FAIL, "fail, or quarantine"
    )
    latest_by: MessageOrdering = _setting(
        MessageOrdering.ARRIVAL,
        "which record wins: the last by arrival, file or offset",
    )
    json_values: JsonValues = _setting(
        JsonValues.TEXT, "read arrays, objects and booleans as text, or scalar"
    )
    checkpoint: str = _setting(
        "", "folder for saved stream positions; by default inside the output folder"
    )
    parallelism: int = _setting(0, "shuffle partitions; 0 follows the session")
    interval: str = _setting(
        "",
        "run without end, one batch per interval such as '10 seconds'; else drain and stop",
    )
    max_batches: int = _setting(0, "stop a job after this many batches; 0 for no limit")

    def __post_init__(self) -> None:
        for setting in fields(self):
            raw_value = getattr(self, setting.name)
            try:
                value = (
                    setting.default
                    if raw_value in (None, "")
                    else type(setting.default)(raw_value)
                )
            except ValueError:
                raise SettingsError(
                    f"{setting.name} cannot be {raw_value!r}: {setting.metadata['help']}"
                ) from None
            if isinstance(value, int) and value < 0:
                raise SettingsError(f"{setting.name} must not be negative")
            object.__setattr__(self, setting.name, value)

    @classmethod
    def from_environment(
        cls, environ: Mapping[str, str] = os.environ, **overrides
    ) -> Settings:
        """Build settings from overrides, falling back to `STARLOOM_<NAME>` environment variables, then defaults."""
        env_values = {
            setting.name: environ.get(ENVIRONMENT_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        return cls(
            **(
                env_values
                | {
                    name: value
                    for name, value in overrides.items()
                    if value not in (None, "")
                }
            )
        )

    @classmethod
    def for_stored_feeds(
        cls, spark: SparkSession, data_dir: str, **overrides
    ) -> Settings:
        """Build settings that read the feeds in `data_dir`, quarantine bad messages, and write to a new folder."""
        defaults = {
            "csv_source": table_path(data_dir, CSV_FILES),
            "topic": table_path(data_dir, SALE_MESSAGES),
            "target": new_folder(spark, "tables"),
            "on_bad_message": BadMessagePolicy.QUARANTINE,
        }
        return cls(**(defaults | overrides))

    def open_csv_source(self, spark: SparkSession) -> CsvSource:
        return CsvSource(spark, self.csv_source, self.file_pattern)

    def open_topic(self, spark: SparkSession) -> Topic:
        try:
            return open_topic(
                spark, self.topic, self.consumer_group, self.topic_partitions
            )
        except ValueError as error:
            raise SettingsError(f"topic: {error}") from None

    def message_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self.open_topic(spark).stream(self.batch_limit, self.batch_bytes)

    def offset_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic for jobs that key messages by partition and offset. A null offset fails the query."""
        error_msg = (
            "this job needs a topic with offsets: Kafka, or a dump or an archive of it"
        )
        if not self.open_topic(spark).has_offsets():
            raise SettingsError(error_msg)
        return self.message_stream(spark).withColumn(
            "msg_offset", F.coalesce("msg_offset", F.raise_error(error_msg))
        )

    def open_target(self, spark: SparkSession) -> TableFolder | StarDatabase:
        """Open the target as a database if it is a JDBC URL, otherwise as a folder."""
        if self.target.startswith(JDBC_SCHEME):
            connections = self.database_connections or DEFAULT_CONNECTIONS
            return StarDatabase(
                spark,
                self.target,
                self.database_user,
                self.database_password,
                connections,
            )
        return self.open_folder(spark)

    def open_folder(self, spark: SparkSession) -> TableFolder:
        """Open the target folder for jobs that do not support databases, rejecting JDBC URLs."""
        if self.target.startswith(JDBC_SCHEME):
            raise SettingsError("this job needs a folder as its target")
        return TableFolder(spark, self.target)
