"""Topic audits: redeliveries, offset gaps, schema drift, and cross-partition ordering races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import null_to_zero
from starloom.operators.ordered import with_window_columns
from starloom.plans.conform import filter_valid_sales, sales_from_messages
from starloom.schema import MESSAGE_FIELDS, SALE_MESSAGES
from starloom.sources.messages import decode
from starloom.sources.tables import read_table


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries, distinct messages and offset gaps in each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap is then a run of zeros within
    a bitmap, or the offsets missing between one bitmap's last offset and the next one's first.
    """
    bitmaps = (
        read_table(spark, data_dir, SALE_MESSAGES)
        .groupBy("topic_partition", F.shiftright("msg_offset", 6).alias("word"))
        .agg(
            F.count("*").alias("deliveries"),
            F.expr("bit_or(shiftleft(1L, CAST(msg_offset & 63 AS int))) AS bits"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    with_previous_offset = with_window_columns(
        bitmaps,
        ["topic_partition"],
        ["word"],
        previous={"offset_before": F.col("last_offset")},
    )
    internal_gaps = F.transform(
        F.regexp_extract_all(F.bin("bits"), F.lit("(0++)1"), 1),
        lambda zeros: F.length(zeros),
    )
    leading_gap = F.array(F.col("first_offset") - F.col("offset_before") - 1)
    return (
        with_previous_offset.withColumn(
            "gaps", F.filter(F.concat(leading_gap, internal_gaps), lambda gap: gap > 0)
        )
        .groupBy("topic_partition")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.bit_count("bits")).alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            F.expr(
                "sum(aggregate(gaps, 0L, (total, gap) -> total + gap)) AS missing_offsets"
            ),
            null_to_zero(F.max(F.array_max("gaps"))).alias("largest_gap"),
        )
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and when it occurred. A load stores missing fields as null and drops unexpected ones.

    Returns one row per field and `drift`, which is `absent` or `unknown`. Every redelivery is counted.
    """
    json_objects = decode(read_table(spark, data_dir, SALE_MESSAGES), ["id"]).filter(
        "is_object"
    )
    # Nearly all messages have the same field names, so group first and compare each distinct list only once.
    observed_schemas = json_objects.groupBy(
        F.json_object_keys("payload").alias("names")
    ).agg(
        F.count("*").alias("deliveries"),
        F.min("appended_at").alias("first"),
        F.max("appended_at").alias("last"),
    )
    expected_fields = F.lit(list(MESSAGE_FIELDS))
    drifted_fields = F.concat(
        F.array_except(expected_fields, "names"),
        F.array_except("names", expected_fields),
    )
    drift = F.when(
        F.array_contains(expected_fields, F.col("field_name")), "absent"
    ).otherwise("unknown")
    return (
        observed_schemas.withColumn("field_name", F.explode(drifted_fields))
        .groupBy("field_name", drift.alias("drift"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def partition_order_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose amounts depend on which partition is read last, because messages have no key."""
    amount_columns = ["sale_quantity", "sale_total_price"]
    sales = filter_valid_sales(
        sales_from_messages(
            read_table(spark, data_dir, SALE_MESSAGES), ["sale_id", *amount_columns]
        )
    )
    # The first aggregation leaves one candidate per sale and topic partition, which bounds the size of collect_set.
    return (
        sales.groupBy("sale_id", "topic_partition")
        .agg(F.max_by(F.struct(*amount_columns), "msg_offset").alias("candidate"))
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("partition_count"),
            F.size(F.collect_set("candidate")).cast("bigint").alias("outcome_count"),
            F.min("candidate.sale_total_price").alias("min_total"),
            F.max("candidate.sale_total_price").alias("max_total"),
        )
        .filter("outcome_count > 1")
    )
