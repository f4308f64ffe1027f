"""Spark session setup and job execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

# Casting a whole record in one generated method would exceed the JVM's size limit for JIT compilation.
CODE_SIZE_LIMIT = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_CACHE_CONF = {
    # The cache lasts one batch, and compressing its string columns would take as long as decoding them did.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Skip whole-stage codegen for full records, since the compiled method would be discarded as too large.
    "spark.sql.codegen.maxFields": "40",
    **CODE_SIZE_LIMIT,
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions: one customer, product or store may account for a third of the fact rows.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load batch generates more classes than Spark caches by default, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODE_SIZE_LIMIT,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    with session_conf(rows.sparkSession, _CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disks until the context exits, preserving partitioning and lineage."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Materialize eagerly; otherwise each query branch would compute the rows without knowing their partitioning.
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gets its row count after a write, without a second pass."""
    observation = Observation()
    return (
        rows.observe(observation, F.expr("count(*) AS rows")),
        lambda: observation.get["rows"],
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results. Errors are raised after all jobs finish."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
