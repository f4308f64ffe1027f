"""Topic monitors: aggregate views updated incrementally by each micro-batch.

Messages are deduplicated by partition and offset after being projected to the few columns a view
needs, which keeps payloads out of both the shuffle and the state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import default_date
from starloom.operators.upsert import union_all
from starloom.plans.conform import (
    decode_and_validate,
    filter_valid_sales,
    sales_from_messages,
)
from starloom.schema import ARRIVAL_ORDER, MEMBER_ID_FIELDS, MESSAGE_KEY, Table
from starloom.settings import Settings
from starloom.sinks.table_folder import Snapshot
from starloom.sources.tables import Tables, open_tables
from starloom.streaming.runner import StreamJob, drain_stored_topic
from starloom.streaming.views import (
    deduplicate_deliveries,
    start_incremental_view,
    seen_offsets_table,
)

SESSION_GAP = "5 minutes"
LATE_AFTER_DAYS = 7

TOPIC_THROUGHPUT = Table(
    "topic_throughput",
    {
        "topic_partition": "int",
        "window_start": "timestamp_ntz",
        "message_count": "bigint",
        "bad_count": "bigint",
        "payload_bytes": "bigint",
    },
    key=("topic_partition", "window_start"),
)
PUBLISH_SESSIONS = Table(
    "publish_sessions",
    {
        "topic_partition": "int",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "message_count": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
    },
    key=("topic_partition", "session_start"),
)
LATE_SALES = Table(
    "late_sales",
    {
        "appended_date": "date",
        "message_count": "bigint",
        "undated_count": "bigint",
        "future_count": "bigint",
        "late_count": "bigint",
        "max_delay_days": "int",
    },
    key=("appended_date",),
)
NEW_MEMBERS = Table(
    "new_members",
    {
        "table_name": "string",
        "member_id": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "message_count": "bigint",
    },
    key=("table_name", "member_id"),
)

_Update = Callable[[DataFrame, Snapshot], DataFrame]

# Metrics whose partial aggregates are merged with min or max; all others are summed.
_MIN_MAX_AGGREGATES = dict.fromkeys(
    ["session_start", "first_offset", "first_seen"], F.min
)
_MIN_MAX_AGGREGATES |= dict.fromkeys(
    ["session_end", "last_offset", "last_seen", "max_delay_days"], F.max
)


def _aggregate_metrics(df: DataFrame, *keys: str) -> DataFrame:
    aggregates = (
        _MIN_MAX_AGGREGATES.get(name, F.sum)(name).alias(name)
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*aggregates)


def _merge_with_stored_metrics(
    table: Table, figures: DataFrame, base: Snapshot
) -> DataFrame:
    """Merge the metrics in `figures` with the stored rows of `table`, returning one row per affected key."""
    figures = figures.select(*table.columns)
    stored = base.look_up(table, figures.select(*table.key)).select(*table.columns)
    return _aggregate_metrics(figures.union(stored), *table.key)


def _start_monitor(
    table: Table,
    stream: DataFrame,
    update_fn: _Update,
    settings: Settings,
    whole: bool = False,
) -> StreamJob:
    """Start applying `update_fn` to deduplicated messages. If `whole` is set, its result overwrites the table."""
    offsets_table = seen_offsets_table(table.name)

    def compute_changes(messages: DataFrame, base: Snapshot) -> dict[Table, DataFrame]:
        new_messages, offsets = deduplicate_deliveries(messages, base, offsets_table)
        return {table: update_fn(new_messages, base), offsets_table: offsets}

    return start_incremental_view(
        table.name,
        stream,
        compute_changes,
        settings,
        replacing=[table] if whole else [],
    )


def start_throughput_monitor(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `topic_throughput`: message, invalid message and byte counts per partition and hourly window."""
    metrics = decode_and_validate(settings.offset_stream(spark)).select(
        *MESSAGE_KEY,
        F.window("appended_at", "1 hour").start.alias("window_start"),
        F.lit(1).alias("message_count"),
        F.isnotnull("reason").cast("int").alias("bad_count"),
        F.zeroifnull(F.octet_length("payload")).alias("payload_bytes"),
    )
    return _start_monitor(
        TOPIC_THROUGHPUT,
        metrics,
        partial(_merge_with_stored_metrics, TOPIC_THROUGHPUT),
        settings,
    )


def _merge_sessions(messages: DataFrame, base: Snapshot) -> DataFrame:
    """Pre-aggregate messages into `SESSION_GAP` windows, merge with the stored sessions, and return all sessions."""
    windowed = messages.select(
        "topic_partition",
        F.window("appended_at", SESSION_GAP).alias("slot"),
        *(
            F.col("appended_at").alias(name)
            for name in ("session_start", "session_end")
        ),
        F.lit(1).alias("message_count"),
        *(F.col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
    )
    intervals = (
        _aggregate_metrics(windowed, "topic_partition", "slot")
        .drop("slot")
        .unionByName(base.read(PUBLISH_SESSIONS))
    )
    window_spec = Window.partitionBy("topic_partition").orderBy("session_start")
    prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "session", F.col("session_start") > prev_end + F.expr(f"INTERVAL {SESSION_GAP}")
    )
    return _aggregate_metrics(
        flagged.withColumn("session", F.count_if("session").over(window_spec)),
        "topic_partition",
        "session",
    )


def start_session_monitor(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `publish_sessions`: sessions per partition, separated by more than `SESSION_GAP` of inactivity.

    A late message can merge two sessions, so every batch overwrites the table. It has at most one row
    per partition and `SESSION_GAP` interval, regardless of message volume.
    """
    arrivals = settings.offset_stream(spark).select(*ARRIVAL_ORDER)
    return _start_monitor(
        PUBLISH_SESSIONS, arrivals, _merge_sessions, settings, whole=True
    )


def start_lateness_monitor(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `late_sales`: counts of undated, future-dated and late valid messages, and max delay, by arrival day."""
    appended_date = F.to_date("appended_at")
    delay = F.datediff(appended_date, F.nullif("full_date", default_date()))
    conditions = {
        "undated_count": delay.isNull(),
        "future_count": delay < 0,
        "late_count": delay > LATE_AFTER_DAYS,
    }
    metrics = filter_valid_sales(
        sales_from_messages(settings.offset_stream(spark), ["full_date"])
    ).select(
        *MESSAGE_KEY,
        appended_date.alias("appended_date"),
        F.lit(1).alias("message_count"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
        delay.alias("max_delay_days"),
    )
    return _start_monitor(
        LATE_SALES, metrics, partial(_merge_with_stored_metrics, LATE_SALES), settings
    )


def start_new_member_monitor(
    spark: SparkSession, settings: Settings, star: Tables
) -> StreamJob:
    """Maintain `new_members`: customers, sellers and products referenced by valid messages but missing from `star`."""
    id_cols = {dimension: dimension.key_column for dimension in MEMBER_ID_FIELDS}
    member_exprs = {
        table: (f"'{table.name}' AS table_name", f"{key} AS member_id")
        for table, key in id_cols.items()
    }
    existing_members = union_all(
        star.read(dimension).selectExpr(*exprs)
        for dimension, exprs in member_exprs.items()
    )
    structs_sql = ", ".join(
        f"struct({', '.join(exprs)})" for exprs in member_exprs.values()
    )

    def update_new_members(sales: DataFrame, base: Snapshot) -> DataFrame:
        metric_exprs = (
            "appended_at AS first_seen",
            "appended_at AS last_seen",
            "1 AS message_count",
        )
        metrics = _merge_with_stored_metrics(
            NEW_MEMBERS,
            sales.selectExpr(f"inline(array({structs_sql}))", *metric_exprs),
            base,
        )
        return metrics.join(existing_members, list(NEW_MEMBERS.key), "left_anti")

    sales = filter_valid_sales(
        sales_from_messages(settings.offset_stream(spark), id_cols.values())
    )
    return _start_monitor(
        NEW_MEMBERS,
        sales.select(*ARRIVAL_ORDER, *id_cols.values()),
        update_new_members,
        settings,
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's hourly message, byte and invalid message counts."""
    return drain_stored_topic(start_throughput_monitor, spark, data_dir).read(
        TOPIC_THROUGHPUT
    )


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect publishing runs by sessionizing messages on inactivity gaps."""
    return drain_stored_topic(start_session_monitor, spark, data_dir).read(
        PUBLISH_SESSIONS
    )


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between sale date and message arrival, to show when daily metrics stabilize."""
    return drain_stored_topic(start_lateness_monitor, spark, data_dir).read(LATE_SALES)


def stream_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, sellers and products in the stream that are missing from the stored dimensions."""
    start_job = partial(start_new_member_monitor, star=open_tables(spark, data_dir))
    return drain_stored_topic(start_job, spark, data_dir).read(NEW_MEMBERS)
