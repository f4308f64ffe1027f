"""Test CSV reading and publishing against Python's csv module. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.ingest.landing import build_file_manifest
from starloom.ingest.publisher import (
    publish,
    publish_csv_messages,
    published_messages,
    to_messages,
)
from starloom.session import session_conf
from starloom.settings import Settings
from starloom.sources.csv_files import CsvSource
from starloom.sources.csv_records import CHUNK_LINES, to_chunks
from starloom.sources.topics import FolderTopic
from starloom.streaming.watch_folder import start_publisher
from tests.handmade import csv_text, write_files


def expected_messages(files: dict[str, str]) -> dict[tuple[str, int], dict]:
    """Return each record's named fields, keyed by file name and row number."""
    return {
        (name, row_num): {
            field: value for field, value in record.items() if field is not None
        }
        for name, content in files.items()
        if name.startswith("MOCK_DATA") and name.endswith(".csv") and "(" in name
        for row_num, record in enumerate(
            csv.DictReader(io.StringIO(content, newline="")), start=1
        )
    }


def assert_publishes(messages, files: dict[str, str]) -> None:
    rows, actual = messages.collect(), {}
    for row in rows:
        payload = json.loads(row.payload)
        assert payload.pop("stream_file_index") == row.stream_file_index
        assert payload.pop("stream_sale_id") == row.stream_sale_id
        actual[row.file_name, row.row_num] = payload
    assert len(rows) == len(actual)
    assert actual == expected_messages(files)


def generate_fuzzed_files(count: int, length: int) -> dict[str, str]:
    """Generate random file contents from text and CSV special characters, including stray and unclosed quotes."""
    rng = random.Random(length)
    fragments = ["a", "b", "é", " ", "\\", ",", ",", '"', '""', "\n", "\n", "\r\n"]
    return {
        f"MOCK_DATA ({index}).csv": "".join(rng.choices(fragments, k=length)) + '"\n'
        for index in range(count)
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_publishes_one_message_per_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = {
        row["file_name"]: row["content"]
        for row in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    }
    assert_publishes(publish_csv_messages(spark, data_dir), files)


def test_payload_preserves_characters_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    write_files(tmp_path, {"MOCK_DATA (3) 5%+é.csv": 'id,a,b,c\n 7 ,"🐈 ""я""",'})
    (row,) = to_messages(CsvSource(spark, str(tmp_path)).read()).collect()
    assert row[:4] == ("MOCK_DATA (3) 5%+é.csv", 1, 3, 3_000_007)
    assert row.payload.endswith('"id":" 7 ","a":"🐈 \\"я\\"","b":"","c":null}')


@pytest.mark.parametrize(
    "limits", [{}, {"SMALL_FILE_BYTES": 0, "CHUNK_LINES": 2}], ids=str
)
def test_parsing_fuzzed_input_matches_python_csv(spark, tmp_path, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(f"starloom.sources.csv_records.{name}", limit)
    files = generate_fuzzed_files(count=150, length=40)
    assert_publishes(
        to_messages(CsvSource(spark, write_files(tmp_path, files)).read()), files
    )


def test_parses_large_files_split_across_tasks(spark, tmp_path):
    long_value = "line\n" * (3 * CHUNK_LINES)
    files = generate_fuzzed_files(count=4, length=3_000)
    files["MOCK_DATA (long).csv"] = csv_text(
        [["id", "note"], ["1", long_value], ["2", "short"], ["3", long_value]]
    )
    files["MOCK_DATA (small).csv"] = "id\n1\n"
    source = CsvSource(spark, write_files(tmp_path, files), whole_file_bytes=100)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_publishes(to_messages(source.read()), files)


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
def test_bom_and_eof_handling_is_independent_of_file_size_threshold(
    spark, tmp_path, whole_file_bytes
):
    endings = ["", "\n", "\r\n", ',"cut off', ',"cut off\n', ',"cut\n\noff', ',"whole"']
    files = {
        f"MOCK_DATA ({index}).csv": f"id,note\n7,x\n8{ending}"
        for index, ending in enumerate(endings * 2)
    }
    files |= {
        f"{name}.csv": content[:-2]
        for name, content in generate_fuzzed_files(count=40, length=30).items()
    }
    bom_files = {
        name: "\ufeff" * (index % 2) + content
        for index, (name, content) in enumerate(files.items())
    }
    source = CsvSource(
        spark, write_files(tmp_path, bom_files), whole_file_bytes=whole_file_bytes
    )
    assert_publishes(to_messages(source.read()), files)


def test_long_file_is_distributed_across_partitions(spark, tmp_path):
    records = [
        [str(record_id), "a few words\n" * 5] for record_id in range(10 * CHUNK_LINES)
    ]
    files = {"MOCK_DATA (1).csv": csv_text([["id", "note"], *records])}
    source_df = CsvSource(spark, write_files(tmp_path, files)).read()
    assert (
        to_chunks(source_df).selectExpr("spark_partition_id()").distinct().count() > 1
    )
    assert_publishes(to_messages(source_df), files)


def test_publish_returns_message_count_and_raises_if_no_files_match(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"MOCK_DATA.csv": "id\n1\n2\n", "mock_data (1).csv": "id\n1\n"}
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(FileNotFoundError):
        publish(CsvSource(spark, input_dir), topic)
    assert publish(CsvSource(spark, input_dir, name_pattern=r".*\.csv"), topic) == 3


def test_manifest_orders_files_by_name(spark, tmp_path):
    files = {
        "MOCK_DATA (2).csv": "id,x\n1\n1,2,3\n",
        "MOCK_DATA (10).csv": "id\n",
        "notes.txt": "hello",
    }
    files["MOCK_DATA (3) 5%+.csv"] = ""
    assert sorted(
        build_file_manifest(CsvSource(spark, write_files(tmp_path, files))).collect()
    ) == [
        ("MOCK_DATA (10).csv", True, 1, 10, 0, 0, 0, 49),
        ("MOCK_DATA (2).csv", True, 2, 2, 2, 1, 1, 49),
        ("MOCK_DATA (3) 5%+.csv", True, 3, 3, 0, 0, 0, 50),
        ("notes.txt", False, *[None] * 6),
    ]


def test_watcher_publishes_each_file_once_regardless_of_age(spark, tmp_path):
    files = {f"MOCK_DATA ({index}).csv": f"id\n{index}\n" for index in range(2)}
    settings = Settings(
        csv_source=write_files(tmp_path / "in", files),
        topic=tmp_path / "topic",
        files_per_batch=1,
    )
    start_publisher(spark, replace(settings, max_batches=1)).wait()
    assert published_messages(spark, settings.topic).count() == 1

    old_files = {"MOCK_DATA (old).csv": "id\n9\n"}
    os.utime(
        Path(write_files(tmp_path / "in", old_files), *old_files), (86_400, 86_400)
    )
    start_publisher(spark, settings).wait()
    start_publisher(spark, settings).wait()
    assert_publishes(published_messages(spark, settings.topic), files | old_files)
