"""File system operations that the DataFrame API lacks, for any storage the session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Default micro-batch size in input bytes per core, used unless a job sets its own limit.
BYTES_PER_CORE = 64 * 2**20


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def uri(self) -> str:
        """Return the fully qualified URI, as resolved by the session."""
        return self._file_system.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._file_system.isFile(self._path(name))

    def create(self, name: str = "") -> None:
        self._file_system.mkdirs(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )

    def read_bytes(self, name: str) -> bytes:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def publish(self, staging_name: str, name: str) -> None:
        """Move staged output to its final path with a single rename; fail if the destination exists."""
        if self.exists(name) or not self._file_system.rename(
            self._path(staging_name), self._path(name)
        ):
            raise FileExistsError(f"could not create {self / name}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)


def batch_byte_limit(spark: SparkSession, batch_bytes: int | None = None) -> int:
    """Return the maximum input bytes per micro-batch: `batch_bytes`, or a default based on the core count."""
    return batch_bytes or spark.sparkContext.defaultParallelism * BYTES_PER_CORE


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None, batch_bytes: int | None
) -> DataStreamReader:
    """Build a file stream reader that splits a large backlog into batches and never skips files based on age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_byte_limit(spark, batch_bytes))


def stream_path(spark: SparkSession, location: str) -> str:
    """Return a path that a file stream accepts: a folder unchanged, or a single file as a matching glob."""
    if not Folder(spark, location).is_file():
        return location
    parent, separator, name = location.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
