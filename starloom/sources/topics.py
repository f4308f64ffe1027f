"""Topics that the publisher writes to and the streaming jobs consume.

Every topic has the same schema: the message position (see `schema.POSITION_COLUMNS`) and its `payload`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import Folder, file_stream_reader, stream_path
from starloom.schema import ARRIVAL_ORDER, PUBLISH_ORDER
from starloom.session import observe_row_count

KAFKA_SCHEME = "kafka://"
DEFAULT_CONSUMER_GROUP = "star-load"

# Maximum Kafka messages per core in a micro-batch, unless the job sets its own limit.
MESSAGES_PER_CORE = 250_000

_POSITION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in (ARRIVAL_ORDER | PUBLISH_ORDER).items()
)
_MESSAGE_SCHEMA = f"{_POSITION_SCHEMA}, payload string"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files: the publisher's output folder, an archive, or a dump of a broker topic.

    If `partitions` is set, sent messages get a delivery timestamp and a partition, so the latest delivery
    takes precedence in a load. Otherwise they carry only their source file and position, and the last file
    name takes precedence. Only a broker assigns offsets.
    """

    spark: SparkSession
    location: str
    partitions: int = 0

    def create(self) -> None:
        """Create the folder if it does not exist, so that a consumer can start before the first message."""
        folder = Folder(self.spark, self.location)
        if not folder.exists():
            folder.create()

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""
        return self.spark.read.schema(_MESSAGE_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )

    def has_offsets(self) -> bool:
        """Return False if the messages came directly from a publisher rather than through a broker."""
        first_row = self.read().select("file_name", "msg_offset").first()
        return (
            first_row is None
            or first_row.file_name is None
            or first_row.msg_offset is not None
        )

    def stream(
        self, batch_limit: int | None = None, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream from the earliest message, limiting micro-batches to `batch_limit` files, or else `batch_bytes`."""
        reader = file_stream_reader(self.spark, batch_limit, batch_bytes).schema(
            _MESSAGE_SCHEMA
        )
        return reader.parquet(
            stream_path(self.spark, self.location), recursiveFileLookup=True
        )

    def send(self, messages_df: DataFrame, delivery_id: str) -> int:
        """Write messages to the subfolder `delivery_id`, unless it already exists, and return the number sent.

        Deliveries are atomic, because readers ignore the underscore-prefixed staging folder.
        """
        folder = Folder(self.spark, self.location)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if folder.exists(delivery_id):
            return 0
        messages_df, get_row_count = observe_row_count(
            self._with_arrival(messages_df) if self.partitions else messages_df
        )
        messages_df.write.parquet(folder / staging_dir)
        folder.publish(staging_dir, delivery_id)
        return get_row_count()

    def _with_arrival(self, messages_df: DataFrame) -> DataFrame:
        """Add the arrival timestamp and topic partition. Partitioning by file name preserves per-file order."""
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        return messages_df.withColumns(
            {
                "appended_at": now,
                "topic_partition": F.pmod(F.hash("file_name"), self.partitions),
            }
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    consumer_group: str = DEFAULT_CONSUMER_GROUP

    def create(self) -> None:
        """No-op: topic creation is left to the brokers."""

    def has_offsets(self) -> bool:
        return True

    def read_options(self, batch_limit: int | None = None) -> dict[str, str]:
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.consumer_group,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # A topic may have far fewer partitions than the cluster has cores.
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(batch_limit or num_cores * MESSAGES_PER_CORE),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "5",
        }

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, batch_limit: int | None = None, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, with at most `batch_limit` messages per micro-batch.

        `batch_bytes` is ignored because the Kafka source has no byte limit.
        """
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(batch_limit)
        )
        return from_kafka_records(reader.load())

    def send(self, messages_df: DataFrame, delivery_id: str) -> int:
        """Send messages and return the count. A repeated `delivery_id` is resent; downstream upserts deduplicate it."""
        records_df, get_row_count = observe_row_count(to_kafka_records(messages_df))
        records_df.write.format("kafka").options(**self.write_options()).save()
        return get_row_count()


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    address: str,
    consumer_group: str = DEFAULT_CONSUMER_GROUP,
    folder_partitions: int = 0,
) -> Topic:
    """Open the topic at `address`, either `kafka://host:port[,host:port...]/name` or a folder path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, folder_partitions)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(spark, servers, name, consumer_group)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records, with the source file and position in the headers."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in PUBLISH_ORDER
    )
    return messages_df.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages, with `appended_at` in UTC."""

    def get_header(name: str) -> Column:
        return F.try_element_at(
            F.filter("headers", lambda entry: entry["key"] == name), F.lit(-1)
        )["value"]

    return records_df.select(
        F.convert_timezone(
            None, F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")
        ).alias("appended_at"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        *(
            get_header(name).cast("string").try_cast(dtype).alias(name)
            for name, dtype in PUBLISH_ORDER.items()
        ),
        F.col("value").cast("string").alias("payload"),
    )
