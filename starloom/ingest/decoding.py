"""Decode a topic's messages into a flat table and quarantine those that would fail a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.conform import decode_and_validate
from starloom.schema import MESSAGE_FIELDS, MESSAGE_KEY, SALE_MESSAGES
from starloom.sources.messages import decode
from starloom.sources.tables import read_table
from starloom.workspace import new_folder


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and decode each JSON object payload into string columns."""
    messages = read_table(spark, data_dir, SALE_MESSAGES).distinct()
    return (
        decode(messages)
        .filter("is_object")
        .selectExpr(*MESSAGE_KEY, "appended_at", *MESSAGE_FIELDS)
    )


def quarantine(deliveries: DataFrame, target: str) -> DataFrame:
    """Write deduplicated messages to `<target>/verdict=good` or `<target>/verdict=bad`; return the invalid ones.

    Both partitions are written in one pass. Raises RuntimeError unless the output contains every message exactly once.
    """
    messages = deliveries.groupBy(*MESSAGE_KEY, "appended_at", "payload").agg(
        F.count("*").alias("deliveries")
    )
    validated = decode_and_validate(messages).selectExpr(
        *MESSAGE_KEY,
        "appended_at",
        "reason",
        "payload",
        "deliveries",
        "IF(reason IS NULL, 'good', 'bad') AS verdict",
    )
    validated.write.partitionBy("verdict").parquet(target)
    written = deliveries.sparkSession.read.schema(validated.schema).parquet(target)

    delivered_keys = deliveries.selectExpr(
        *MESSAGE_KEY, "1 AS delivered", "0 AS written"
    )
    grouped_keys = delivered_keys.union(
        written.selectExpr(*MESSAGE_KEY, "0", "1")
    ).groupBy(*MESSAGE_KEY)
    if (
        not grouped_keys.agg(
            F.expr("max(delivered) = 1 AND sum(written) = 1 AS is_once")
        )
        .filter("NOT is_once")
        .isEmpty()
    ):
        raise RuntimeError(f"{target} does not hold every message exactly once")
    return written.filter("verdict = 'bad'").drop("verdict")


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every message that would fail a load, along with its rejection reason."""
    return quarantine(
        read_table(spark, data_dir, SALE_MESSAGES),
        target or new_folder(spark, "quarantine"),
    )
