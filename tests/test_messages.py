"""Tests for payload decoding and topic reads and writes. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.plans.conform import decode_and_validate
from starloom.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def validate_payloads(spark, payloads) -> dict:
    decoded = decode_and_validate(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string"),
        ["id"],
    )
    return {row.payload: row for row in decoded.collect()}


def published(spark, file_name: str, count: int):
    return spark.range(1, count + 1).selectExpr(
        f"'{file_name}' AS file_name", "id AS row_num", "'{}' AS payload"
    )


def test_fields_are_matched_by_exact_name_and_decoded_as_strings(spark):
    expected_ids = {
        "{}": None,
        '{"id": null}': None,
        '{"ID": "1", "extra": {"id": "2"}}': None,
        '{"id": ""}': "",
        '{"id": " \\u00e9\\n"}': " é\n",
        '{"id": 12345678901234567890123}': "12345678901234567890123",
        '{"id": true}': "true",
        '{"id": "1", "id": "2"}': "2",
        '{"id": "1", "id": null}': None,
        ' \n{"id": "1"} and more': "1",
        '{"id": "1"}{"id": "2"}': "1",
        '{"id": "1", "unparsed": "x"}': "1",
        '{"id": "1", "sale_total_price": "n/a"}': "1",
        '{"id": "1", "sale_total_price": "\\"Infinity\\""}': "1",
    }
    assert {
        payload: (row.id, row.reason)
        for payload, row in validate_payloads(spark, expected_ids).items()
    } == {payload: (value, None) for payload, value in expected_ids.items()}


def test_invalid_messages_get_expected_rejection_reason(spark):
    non_objects = [
        "",
        " ",
        "3",
        "null",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"id": "1"',
        '{"id": "1",}',
        "{'id': '1'}",
    ]
    non_objects += [
        '{id: "1"}',
        '{"id": NaN}',
        '{"id": 01}',
        '{"other": "a\nb"}',
        '{"other": "\\x"}',
        "x {}",
    ]
    non_objects += ['{"id": "a\nb"}', '{"id": "\\x"}', '{"id": "1", "other": [}']
    bad_totals = [
        '{"sale_total_price": "NaN"}',
        '{"sale_total_price": 1e12}',
        '{"sale_total_price": -1e999}',
    ]
    expected_reasons = {
        None: "null_payload",
        **dict.fromkeys(non_objects, "not_an_object"),
    }
    expected_reasons |= dict.fromkeys(bad_totals, "bad_total")
    assert {
        payload: row.reason
        for payload, row in validate_payloads(spark, expected_reasons).items()
    } == expected_reasons


def test_folder_topic_send_is_idempotent_per_delivery(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    assert [
        topic.send(published(spark, "a", 3), delivery_id)
        for delivery_id in ("first", "first", "second")
    ] == [3, 0, 3]
    assert topic.read().count() == 6


def test_numeric_overflow_is_distinguished_from_infinity_string_by_json_token(spark):
    expected = {
        r'{"sale_total_price":1e999,"product_name":"Bowl \"Infinity\""}': (
            "Infinity",
            "bad_total",
        ),
        r'{"sale_total_price":"\u0022Infinity\u0022"}': ('"Infinity"', None),
        r'{"sale_total_price":1e999,"sale_total_price" : "\"Infinity\""}': (
            '"Infinity"',
            None,
        ),
        r'{"sale_total_price":"\"Infinity\"","x":"\\","sale_total_price":-1e999} "': (
            "-Infinity",
            "bad_total",
        ),
    }
    assert {
        payload: (row.sale_total_price, row.reason)
        for payload, row in validate_payloads(spark, expected).items()
    } == expected


def test_partitioned_folder_topic_preserves_delivery_order_and_leaves_offsets_null(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path), partitions=2)
    topic.send(published(spark, "b", 5), "first")
    topic.send(published(spark, "a", 4), "second")

    received = (
        topic.read()
        .orderBy("appended_at", "topic_partition", "file_name", "row_num")
        .collect()
    )
    assert [
        f"{row.file_name}{row.row_num}" for row in received
    ] == "b1 b2 b3 b4 b5 a1 a2 a3 a4".split()
    assert all(
        row.topic_partition in (0, 1) and row.msg_offset is None for row in received
    )


def test_kafka_records_have_no_key_and_preserve_payload_and_metadata(spark):
    sent = [("é (1).csv", 7, '{"name": "🐈"}')]
    records = to_kafka_records(
        spark.createDataFrame(sent, "file_name string, row_num bigint, payload string")
    )
    assert records.columns == ["value", "headers"]

    kafka_metadata = {
        "partition": F.lit(1),
        "offset": F.lit(40),
        "timestamp": F.timestamp_seconds(F.lit(3600)),
    }
    external_records = records.withColumns(
        {"value": F.lit(None), "headers": F.lit(None)}
    )
    received = records.union(external_records).withColumns(
        {**kafka_metadata, "value": F.col("value").cast("binary")}
    )
    expected_metadata = (datetime(1970, 1, 1, 1), 1, 40)
    assert from_kafka_records(received).collect() == [
        (*expected_metadata, *sent[0]),
        (*expected_metadata, None, None, None),
    ]


def test_kafka_topic_reads_from_earliest_offset_in_bounded_batches(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/sales", "nightly")
    expected_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
    }
    assert (
        topic.read_options(500).items()
        >= (expected_options | {"maxOffsetsPerTrigger": "500"}).items()
    )
    assert int(topic.read_options()["maxOffsetsPerTrigger"]) > 0
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")
