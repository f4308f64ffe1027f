"""Lifecycle management for `foreachBatch` streaming queries: start, stop and await termination."""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.session import CODE_SIZE_LIMIT, session_conf
from starloom.settings import Settings
from starloom.sinks.database import JDBC_SCHEME
from starloom.sinks.table_folder import Snapshot
from starloom.sinks.target import MicroBatch
from starloom.sources.topics import KAFKA_SCHEME
from starloom.workspace import shared_folder


def _stream_conf(spark: SparkSession, settings: Settings) -> dict[str, str]:
    """Return the Spark config for a stream. Only `parallelism` overrides a value already set on the session."""
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        **CODE_SIZE_LIMIT,
    }
    conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return conf | (
        {"spark.sql.shuffle.partitions": str(settings.parallelism)}
        if settings.parallelism
        else {}
    )


def checkpoint_folder(
    spark: SparkSession, settings: Settings, job_name: str, output: str
) -> str:
    """Return a job's checkpoint location, by default inside its output folder so that the two move together."""
    if settings.checkpoint:
        root = settings.checkpoint
    elif output.startswith((JDBC_SCHEME, KAFKA_SCHEME)):
        root = f"{shared_folder(spark)}/starloom/positions-{hashlib.sha256(output.encode()).hexdigest()[:16]}"
    else:
        root = f"{output}/_checkpoints"
    return f"{root}/{settings.consumer_group}/{job_name}"


class StreamJob:
    """A streaming query whose trigger is configured by its settings.

    `wait` calls the `on_complete` callback once, after the job has processed all its input and terminated.
    """

    def __init__(
        self,
        name: str,
        settings: Settings,
        output: str | None = None,
        on_complete: Callable[[], None] | None = None,
    ) -> None:
        self.name = name
        self.settings = settings
        self.output = output or settings.target
        self.query: StreamingQuery | None = None
        self._when_drained = on_complete
        self._started = threading.Event()
        self._batches_handled = 0
        self._error: Exception | None = None

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamJob:
        """Start the query from the job's checkpoint."""
        interval = self.settings.interval
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option(
            "checkpointLocation",
            checkpoint_folder(spark, self.settings, self.name, self.output),
        )
        # A query copies the session config when it starts, so the caller's config can be restored immediately.
        with session_conf(spark, _stream_conf(spark, self.settings)):
            self.query = writer.start()
        self._started.set()
        return self

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamJob:
        """Start calling `handler` on each micro-batch. The last batch may be replayed after a restart."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._started.wait()
            try:
                handler(batch_df, MicroBatch(str(self.query.id), batch_id))
            except Exception as error:
                self._error = error
                raise
            self._batches_handled += 1
            if self._has_reached_limit():
                self._stop_from_within()

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(on_batch)
        )

    def wait(self, timeout: float | None = None) -> bool:
        """Wait up to `timeout` seconds and return whether the job terminated. Handler errors are re-raised as is."""
        self._passing_on_errors(lambda: self.query.awaitTermination(timeout))
        if self.query.isActive:
            return False
        callback, self._when_drained = self._when_drained, None
        if callback:
            callback()
        return True

    def catch_up(self) -> None:
        """Block until the job has processed all currently available input."""
        if self.settings.interval:
            self._passing_on_errors(self.query.processAllAvailable)
        else:
            self.wait()

    def stop(self) -> None:
        self._when_drained = None
        self.query.stop()

    def _has_reached_limit(self) -> bool:
        return 0 < self.settings.max_batches <= self._batches_handled

    def _stop_from_within(self) -> None:
        """Call `stop` on another thread, since it blocks on the running batch, then poll until the query stops."""
        threading.Thread(target=self.stop).start()
        while self.query.isActive:
            time.sleep(0.005)

    def _passing_on_errors(self, wait_fn: Callable[[], object]) -> None:
        try:
            wait_fn()
        except StreamingQueryException:
            if self._error is not None:
                raise self._error from None
            # Spark stops a query by interrupting it, and may report that interrupt as a failure.
            if not self._has_reached_limit():
                raise


def drain_stored_topic(
    start_job: Callable[[SparkSession, Settings], StreamJob],
    spark: SparkSession,
    data_dir: str,
) -> Snapshot:
    """Run a job over all `sale_messages` stored in `data_dir`, and return a snapshot of its output tables."""
    settings = Settings.for_stored_feeds(spark, data_dir)
    start_job(spark, settings).wait()
    return settings.open_folder(spark).snapshot()
