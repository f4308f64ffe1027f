"""Tests for commits, snapshots, and compaction of keyed Parquet tables."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from starloom.schema import VERSION, Table
from starloom.session import session_conf
from starloom.sinks.table_folder import TableFolder
from starloom.sinks.target import MicroBatch, UnitOfWork

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
FIRST_NOTES = Table("first_notes", NOTES.columns, key=("id",), first_wins=True)


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, f"{NOTES.ddl}, {VERSION} bigint")


def content(source, table: Table = NOTES) -> list[tuple]:
    return sorted(source.read(table).collect())


def test_row_version_takes_precedence_over_commit_order(folder, notes):
    for df in (
        notes((1, "middle", 5), (2, "only", 1)),
        notes((1, None, 9)),
        notes((1, "oldest", 2)),
    ):
        folder.commit({NOTES: df, FIRST_NOTES: df})
    assert content(folder) == [(1, None), (2, "only")]
    assert content(folder, FIRST_NOTES) == [(1, "oldest"), (2, "only")]


def test_snapshot_is_isolated_from_later_commits_and_compaction(folder, notes):
    folder.commit({NOTES: notes((1, "old", 1))})
    snapshot = folder.snapshot()
    folder.commit({NOTES: notes((1, "new", 2))})
    folder.compact([NOTES])
    assert content(snapshot) == content(folder.snapshot(1)) == [(1, "old")]
    assert content(folder) == [(1, "new")]
    assert len(folder.snapshot().layers["notes"]) == 1


def test_null_key_in_one_table_aborts_entire_commit(folder, notes):
    folder.commit({NOTES: notes((1, "old", 1))})
    with pytest.raises(PySparkException, match="first_notes.id must not be null"):
        folder.commit(
            {NOTES: notes((1, "new", 2)), FIRST_NOTES: notes((None, "keyless", 2))}
        )
    assert content(folder) == [(1, "old")]
    assert not folder.snapshot().has_table(FIRST_NOTES)


def test_stale_transaction_fails_without_overwriting_concurrent_commit(folder, notes):
    with pytest.raises(FileExistsError), folder.transaction() as stale_transaction:
        stale_transaction.upsert({NOTES: notes((1, "slower", 1))})
        folder.commit({NOTES: notes((2, "faster", 1))})
    assert content(folder) == [(2, "faster")]


def test_applied_batches_are_tracked_per_stream(folder, notes):
    folder.commit({NOTES: notes()}, UnitOfWork(0, MicroBatch("first", 3)))
    folder.commit(
        {NOTES: notes((1, "a", 1), (1, "b", 2))}, UnitOfWork(2, MicroBatch("second", 0))
    )
    batches = [("first", 3), ("second", 0), ("first", 4), ("third", 0)]
    assert [folder.has_applied(MicroBatch(*batch)) for batch in batches] == [
        True,
        True,
        False,
        False,
    ]
    history_df = (
        folder.history()
        .orderBy("commit_num")
        .select("stream_id", "input_rows", "rows_written.notes")
    )
    assert history_df.collect() == [("first", 0, 0), ("second", 2, 1)]


def test_small_commits_keep_layer_count_bounded_without_rewriting_base_layer(
    folder, notes
):
    rng, written_rows = random.Random(1), [(key, "stored", 500) for key in range(400)]
    folder.commit({NOTES: notes(*written_rows)})
    (base_layer,) = folder.snapshot().layers["notes"]
    for version in rng.sample(range(1, 1000, 2), 12):
        rows = [
            (key, f"version {version}", version)
            for key in rng.sample(range(390, 410), 3)
        ]
        folder.commit({NOTES: notes(*rows)})
        written_rows += rows

    layers = folder.snapshot().layers["notes"]
    assert layers[0] == base_layer and len(layers) <= 5
    latest_by_key = {
        key: text for key, text, _ in sorted(written_rows, key=lambda row: row[2])
    }
    assert content(folder) == sorted(latest_by_key.items())

    obsolete_paths = {
        path.removeprefix(f"{folder.folder.location}/")
        for path in folder.obsolete_layers(keep_commits=2)
    }
    latest_commit = folder.snapshot().commit_num
    retained_layers = (
        layer
        for n in (latest_commit - 1, latest_commit)
        for layer in folder.snapshot(n).layers["notes"]
    )
    retained_paths = {path for layer in retained_layers for path in layer.paths}
    assert (
        obsolete_paths
        == {f"notes/{name}" for name in folder.folder.names("notes")} - retained_paths
    )


def test_compaction_rewrites_only_files_with_changed_keys(spark, folder, notes):
    expected = dict.fromkeys(range(400), "stored")
    with session_conf(spark, {"spark.sql.files.maxRecordsPerFile": "50"}):
        folder.commit(
            {NOTES: notes(*((key, text, 0) for key, text in expected.items()))}
        )
    original_files = set(folder.read(NOTES).inputFiles())
    for key, files_rewritten in ((7, 1), (1000, 1), (399, 2), (8, 2)):
        folder.commit({NOTES: notes((key, "changed", 1))})
        folder.compact([NOTES])
        expected[key] = "changed"
        assert (
            len(original_files - set(folder.read(NOTES).inputFiles()))
            == files_rewritten
        )
        assert content(folder) == sorted(expected.items()) and folder.snapshot().count(
            NOTES
        ) == len(expected)
    active_files = folder.read(NOTES).inputFiles()
    assert not any(
        obsolete in path
        for obsolete in folder.obsolete_layers(keep_commits=1)
        for path in active_files
    )

    folder.compact([NOTES], whole=True)
    assert original_files.isdisjoint(folder.read(NOTES).inputFiles()) and content(
        folder
    ) == sorted(expected.items())


def test_drop_repeats_keeps_only_inserts_and_effective_updates(folder, notes):
    base_rows = [(1, None, 5), (2, "stored", 5), (3, "stored", 5)]
    for rows in (
        base_rows,
        [*base_rows, (4, "new", 1)],
        [(1, None, 5), (2, None, 6), (3, "older", 4), (4, "newer", 2)],
    ):
        folder.commit({NOTES: notes(*rows), FIRST_NOTES: notes(*rows)})
    before = folder.snapshot()
    folder.drop_repeats([NOTES, FIRST_NOTES])
    after = folder.snapshot()
    for table, expected in (
        (NOTES, [(2, None, 6), (4, "newer", 2)]),
        (FIRST_NOTES, [(3, "older", 4), (4, "new", 1)]),
    ):
        base_layer, delta_layer = after.layers[table.name]
        assert (
            base_layer == before.layers[table.name][0]
            and sorted(after.scan(table, [delta_layer]).collect()) == expected
        )
        assert content(after, table) == content(before, table)
