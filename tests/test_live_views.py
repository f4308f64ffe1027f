"""Streaming views must converge to the same result regardless of message batching, ordering and duplication."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.errors import PySparkException

from starloom.crosscheck import crosscheck_sql
from starloom.schema import ARRIVAL_ORDER
from starloom.settings import Settings, SettingsError
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import open_tables
from starloom.sources.topics import FolderTopic
from starloom.streaming import archive, monitors, revisions, views
from tests.comparison import assert_matches_sql
from tests.handmade import generate_edge_case_tables, append_to_topic, message

_MESSAGES = generate_edge_case_tables(seed=1)["sale_messages"]
_BY_ARRIVAL = sorted(_MESSAGES, key=lambda row: [row[name] for name in ARRIVAL_ORDER])
_HALF = len(_MESSAGES) // 2
# The first two deliveries arrive in order, the third fills their gaps with late messages and adds
# some duplicates, and the last contains only duplicates of invalid messages.
DELIVERIES = [
    _BY_ARRIVAL[:_HALF:2],
    _BY_ARRIVAL[_HALF::2],
    _BY_ARRIVAL[1:_HALF:2] + _BY_ARRIVAL[_HALF + 1 :: 2] + _MESSAGES[:50],
    [row for row in _MESSAGES if not row["payload"]],
]


def with_restarts(tmp_path, start, spark, _data_dir):
    """Run a streaming job after each delivery, resuming from its checkpoint, and return the final snapshot."""
    settings = Settings(topic=tmp_path / "topic", target=tmp_path / "view")
    for messages in DELIVERIES:
        append_to_topic(tmp_path / "topic", messages)
        start(spark, settings).wait()
    return settings.open_folder(spark).snapshot()


@pytest.mark.parametrize(
    "view",
    [
        monitors.stream_topic_throughput,
        monitors.stream_publish_sessions,
        monitors.stream_late_sales,
        monitors.stream_new_members,
        revisions.stream_daily_revenue,
        revisions.stream_price_changes,
        revisions.stream_sale_corrections,
    ],
)
def test_views_handle_late_and_duplicate_messages_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, thin_slices, view
):
    monkeypatch.setattr(
        f"{view.__module__}.drain_stored_topic", partial(with_restarts, tmp_path)
    )
    assert_matches_sql(view(spark, awkward_dir), crosscheck_sql(view), awkward_dir)
    assert open_tables(spark, str(tmp_path / "view")).commit_num == len(DELIVERIES)


def test_deduplication_uses_offset_bitmaps_without_python_udfs(spark, tmp_path, capsys):
    tables = TableFolder(spark, str(tmp_path))
    seen_offsets = views.seen_offsets_table("test")
    messages = spark.range(-64, 6400).selectExpr(
        "0 AS topic_partition", "id AS msg_offset"
    )
    tables.commit(
        {
            seen_offsets: views.deduplicate_deliveries(
                messages.filter("msg_offset % 1000 != 63"),
                tables.snapshot(),
                seen_offsets,
            )[1]
        }
    )
    assert tables.snapshot().count(seen_offsets) == 101
    new_messages, _ = views.deduplicate_deliveries(
        messages.union(messages), tables.snapshot(), seen_offsets
    )
    assert sorted(row.msg_offset for row in new_messages.collect()) == list(
        range(63, 6400, 1000)
    )
    new_messages.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_archive_stores_each_message_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    with_restarts(tmp_path, archive.start_archiver, spark, awkward_dir)
    archived = archive.read_archive(spark, str(tmp_path / "view"))
    assert_matches_sql(
        archived, crosscheck_sql(archive.stream_archive_topic), awkward_dir
    )


def test_messages_without_offsets_raise_instead_of_being_deduplicated(spark, tmp_path):
    append_to_topic(
        tmp_path / "topic",
        [message(offset, {}) | {"msg_offset": None} for offset in (1, 2)],
    )
    with pytest.raises(PySparkException, match="needs a topic with offsets"):
        archive.start_archiver(
            spark, Settings(topic=tmp_path / "topic", target=tmp_path / "archive")
        ).wait()


def test_archiver_recovers_from_failed_commit_without_duplicates(
    spark, tmp_path, monkeypatch
):
    settings = Settings(topic=tmp_path / "topic", target=tmp_path / "archive")
    append_to_topic(tmp_path / "topic", [message(1, {}), message(2, None)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableFolder, "commit", lambda *_: 1 / 0)
        archive.start_archiver(spark, settings).wait()
    append_to_topic(tmp_path / "topic", [message(2, None), message(3, {})])
    archive.start_archiver(spark, settings).wait()
    assert sorted(
        row.msg_offset for row in archive.read_archive(spark, settings.target).collect()
    ) == [1, 2, 3]


def test_views_requiring_offsets_reject_published_folder_topic_at_startup(
    spark, tmp_path
):
    FolderTopic(spark, f"{tmp_path}/topic").send(
        spark.sql("SELECT 'a' file_name, 1L row_num, '{}' payload"), "first"
    )
    settings = Settings(topic=tmp_path / "topic", target=tmp_path / "view")
    for start in (
        revisions.start_price_tracker,
        revisions.start_correction_tracker,
        monitors.start_lateness_monitor,
    ):
        with pytest.raises(SettingsError, match="needs a topic with offsets"):
            start(spark, settings)
    revisions.start_daily_revenue(spark, settings).wait()
    assert (
        settings.open_folder(spark).read(revisions.DAILY_REVENUE).first().sale_count
        == 1
    )


def test_archiver_splits_batch_into_files_by_payload_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "PAYLOAD_BYTES_PER_TASK", 500_000, raising=False)
    # The payloads are synthetic and highly compressible.
    append_to_topic(
        tmp_path / "topic",
        [message(offset, {"note": "x" * 1_000}) for offset in range(10_000)],
    )
    settings = Settings(topic=tmp_path / "topic", target=tmp_path / "view")
    archive.start_archiver(spark, settings).wait()
    archived = archive.read_archive(spark, settings.target).selectExpr(
        "input_file_name() AS file"
    )
    rows_per_file = [count for _, count in archived.groupBy("file").count().collect()]
    assert sum(rows_per_file) == 10_000 and max(rows_per_file) < 1_500
