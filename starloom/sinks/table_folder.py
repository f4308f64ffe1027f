"""Keyed Parquet tables in one folder, with atomic multi-table commits.

Plain Parquet supports neither upserts nor transactions, and a load needs both. A commit therefore writes
new Parquet folders, called layers, and then creates a small JSON commit file that lists the layers of
every table. Readers use the latest commit file, so they never see a partial commit::

    _commits/7.json
    fact_sales/3-<id>/part-*.parquet
    fact_sales/7-<id>/part-*.parquet

Written files are never modified or deleted. The commit file is published by a rename, so on storage
without atomic renames, allow only one writer per folder.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import Folder
from starloom.operators.balance import skew_aware_join
from starloom.operators.ranges import build_range_filter
from starloom.operators.upsert import net_changes, upsert, deduplicate_by_key
from starloom.schema import VERSION, Table
from starloom.session import (
    CODE_SIZE_LIMIT,
    observe_row_count,
    session_conf,
    run_concurrently,
)
from starloom.sinks.target import HISTORY_SCHEMA, MicroBatch, UnitOfWork

# A table with at most this many layers is cheap enough to read, so commits do not compact it.
_COMPACTION_LAYER_THRESHOLD = 4
# Avoid shuffling or rewriting the oldest layer only if it has at least this many times the rows of the newer ones.
_JOIN_RATIO = 8

_COMMITS_DIR = "_commits"


class Layer(NamedTuple):
    """A set of Parquet folders or individual files that together contain one row per key."""

    paths: list[str]
    rows: int


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables in a folder as of one commit.

    `rows_written` holds the number of distinct input keys per table for that commit.
    """

    spark: SparkSession
    location: str
    commit_num: int = 0
    layers: Mapping[str, list[Layer]] = field(default_factory=dict)
    applied_batches: Mapping[str, int] = field(default_factory=dict)
    rows_written: Mapping[str, int] = field(default_factory=dict)

    def has_table(self, table: Table) -> bool:
        return table.name in self.layers

    def read(self, table: Table, with_version: bool = False) -> DataFrame:
        """Return a table's current rows, one per key, or an empty DataFrame if it was never written."""
        df = self.merge(table, self.layers.get(table.name, []))
        return df.selectExpr(*table.columns, *([VERSION] if with_version else []))

    def count(self, table: Table) -> int:
        """Return a table's row count. A single-layer table is counted from metadata, without a scan."""
        layers = self.layers.get(table.name, [])
        return _row_count(layers) if len(layers) <= 1 else self.read(table).count()

    def look_up(
        self,
        table: Table,
        keys_df: DataFrame,
        ranged_by: str | None = None,
        has_hot_keys: bool = True,
    ) -> DataFrame:
        """Return the current rows, with versions, that match `keys_df`, which has some or all key columns.

        The semi join runs before layers are merged, so only matching rows are sorted. `ranged_by` names an
        integer column used for data skipping: stored rows far from all of its lookup values are not read.
        Duplicates in `keys_df` do not affect the result, so deduplicating is worth a shuffle only if `has_hot_keys`.
        """
        layers = self.layers.get(table.name, [])
        stored_df = self.scan(table)
        if ranged_by and layers:
            stored_df = stored_df.filter(build_range_filter(keys_df, ranged_by))
        df = skew_aware_join(
            stored_df,
            keys_df.distinct() if has_hot_keys else keys_df,
            keys_df.columns,
            "left_semi",
        )
        return _deduplicate_by_key(table, df) if len(layers) > 1 else df

    def written_since(self, since: Snapshot, table: Table) -> DataFrame:
        """Return one row, with its version, for each key written after an earlier snapshot of the same folder.

        The result may include older rows that compaction has copied into new files.
        """
        layers = self._layers_since(since, table)
        if len(layers) > 1:
            # Keys are unique within a layer, so map-side deduplication would only add an unnecessary sort.
            return _deduplicate_by_key(
                table, self.scan(table, layers).repartition(*table.key)
            )
        return self.merge(table, layers)

    def keys_since(self, since: Snapshot, table: Table) -> DataFrame:
        """Return the keys of `written_since` without deduplication: a key appears once per layer containing it."""
        return self.scan(table, self._layers_since(since, table)).select(*table.key)

    def merge(self, table: Table, layers: Sequence[Layer]) -> DataFrame:
        """Merge the given layers of a table into one row per key, including the version column."""
        if len(layers) <= 1:
            return self.scan(table, layers)
        oldest, *newer = layers
        if oldest.rows < _JOIN_RATIO * _row_count(newer):
            return _deduplicate_by_key(table, self.scan(table, layers))
        return upsert(
            self.scan(table, [oldest]),
            self.scan(table, newer),
            table.key,
            VERSION,
            table.first_wins,
        )

    def scan(self, table: Table, layers: Sequence[Layer] | None = None) -> DataFrame:
        """Scan the given layers of a table (all by default), including superseded rows."""
        if layers is None:
            layers = self.layers.get(table.name, [])
        if not layers:
            columns = {**table.columns, VERSION: table.version_type}
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        reader = self.spark.read.schema(f"{table.ddl}, {VERSION} {table.version_type}")
        return reader.parquet(
            *(f"{self.location}/{path}" for layer in layers for path in layer.paths)
        )

    def _layers_since(self, since: Snapshot, table: Table) -> list[Layer]:
        """Return layers whose files cover everything written after the given snapshot.

        Compaction changes no rows but may copy an entire table into new files. If this commit had no input
        rows, the previous commit's new layers cover the same changes, and are used if they are smaller.
        """
        pruned_layers = (
            Layer(
                [
                    path
                    for path in layer.paths
                    if _parse_commit_num(path) > since.commit_num
                ],
                layer.rows,
            )
            for layer in self.layers.get(table.name, [])
        )
        layers = [layer for layer in pruned_layers if layer.paths]
        if self.rows_written or not layers:
            return layers
        previous = TableFolder(self.spark, self.location).snapshot(self.commit_num - 1)
        return min(layers, previous._layers_since(since, table), key=_row_count)


class Transaction:
    """Writes staged on top of the snapshot `base`, invisible to readers until committed.

    Tables passed in one call are written concurrently. Rows without a version column get the pending
    commit number, so they supersede all stored rows. A null in a required column fails the write.
    """

    def __init__(self, base: Snapshot, work: UnitOfWork) -> None:
        self.base = base
        self.work = work
        self.commit_num = base.commit_num + 1
        self.layers = dict(base.layers)
        self.rows_written: dict[str, int] = {}

    def create(self, tables: Collection[Table]) -> None:
        """Create each table as an empty table if it does not exist."""
        for table in tables:
            self.layers.setdefault(table.name, [])

    def upsert(self, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert rows into their tables, resolving duplicate keys by version."""
        with session_conf(self.base.spark, CODE_SIZE_LIMIT):
            run_concurrently(
                self.base.spark,
                [partial(self._upsert, table, df) for table, df in changes.items()],
            )

    def replace(self, contents: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table with the given rows, which must be unique by key."""
        run_concurrently(
            self.base.spark,
            [partial(self._replace, table, df) for table, df in contents.items()],
        )

    def consolidate(self, tables: Collection[Table], whole: bool = False) -> None:
        """Compact each table into one layer. Files with no changed rows are reused unless `whole` is set."""
        layers = {table: self.layers.get(table.name, []) for table in tables}
        input_counts = {
            table: sum(len(layer.paths) if whole else 1 for layer in layers[table])
            for table in tables
        }
        to_compact = [table for table in tables if input_counts[table] > 1]
        merged = run_concurrently(
            self.base.spark,
            [partial(self._merge, table, layers[table], whole) for table in to_compact],
        )
        self.layers.update(zip((table.name for table in to_compact), merged))

    def drop_repeats(self, tables: Collection[Table]) -> None:
        """Reduce each table's newer layers to a single layer of net changes against its oldest layer."""
        multi_layer_tables = [
            table for table in tables if len(self.layers.get(table.name, [])) > 1
        ]
        run_concurrently(
            self.base.spark,
            [partial(self._drop_repeats, table) for table in multi_layer_tables],
        )

    def as_commit(self) -> dict:
        """Build the contents of the commit file."""
        batch = self.work.batch
        return {
            **self.work.as_history(self.commit_num, self.rows_written),
            "applied_batches": {
                **self.base.applied_batches,
                **({batch.stream_id: batch.batch_id} if batch else {}),
            },
            "layers": self.layers,
        }

    def _as_stored(self, table: Table, df: DataFrame) -> DataFrame:
        column_exprs = {name: name for name in table.columns} | {
            name: f"coalesce({name}, raise_error('{table.name}.{name} must not be null'))"
            for name in table.required
        }
        cast_exprs = (
            f"CAST({column_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        version_expr = (
            VERSION if VERSION in df.columns else f"{self.commit_num}L AS {VERSION}"
        )
        return df.selectExpr(*cast_exprs, version_expr)

    def _upsert(self, table: Table, df: DataFrame) -> None:
        retained, to_compact = _split_layers_for_compaction(
            self.layers.get(table.name, [])
        )
        merged = self._merge(table, to_compact) if to_compact else []
        self._add(
            table,
            _deduplicate_by_key(table, self._as_stored(table, df)),
            retained + merged,
        )

    def _merge(
        self, table: Table, layers: list[Layer], whole: bool = False
    ) -> list[Layer]:
        """Merge layers into one. Rewritten rows are range-partitioned by key so later changes touch few files."""
        (oldest, *newer), retained = layers, Layer([], 0)
        if not whole and oldest.rows >= _JOIN_RATIO * _row_count(newer):
            retained, oldest = self._split_files(
                table, oldest, self.base.scan(table, newer).select(*table.key)
            )
        (written,) = self._write(
            table,
            _deduplicate_by_key(
                table, self.base.scan(table, [oldest, *newer]), by_range=True
            ),
        )
        return [Layer(retained.paths + written.paths, retained.rows + written.rows)]

    def _split_files(
        self, table: Table, layer: Layer, keys_df: DataFrame
    ) -> tuple[Layer, Layer]:
        """Split a layer into the files with no matching keys and those with some. Only key columns are read."""
        path_col = F.expr("substring_index(_metadata.file_path, '/', -3) AS path")
        matched_df = (
            self.base.scan(table, [layer])
            .select(*table.key, path_col)
            .join(keys_df, list(table.key), "left_semi")
        )
        touched_files = {
            path for (path,) in matched_df.select("path").distinct().collect()
        }
        touched_folders = set(map(_parse_data_folder, touched_files)) & set(layer.paths)
        root = Folder(self.base.spark, self.base.location)
        files = {
            f"{folder}/{name}"
            for folder in touched_folders
            for name in root.names(folder)
            if name.endswith(".parquet")
        }
        touched_rows = (
            self.base.scan(table, [Layer(list(touched_files), 0)]).count()
            if touched_files
            else 0
        )
        retained_paths = sorted(
            (files | set(layer.paths)) - touched_folders - touched_files
        )
        return Layer(retained_paths, layer.rows - touched_rows), Layer(
            sorted(touched_files), touched_rows
        )

    def _drop_repeats(self, table: Table) -> None:
        oldest, *newer = self.layers[table.name]
        stored_df = self.base.scan(table, [oldest])
        changes_df = self.base.scan(table, newer)
        net_changes_df = net_changes(
            stored_df, changes_df, table.key, VERSION, table.first_wins
        )
        self.layers[table.name] = [oldest, *self._write(table, net_changes_df)]

    def _replace(self, table: Table, df: DataFrame) -> None:
        self._add(table, self._as_stored(table, df), [])

    def _add(self, table: Table, df: DataFrame, existing_layers: list[Layer]) -> None:
        new_layers = self._write(table, df)
        self.layers[table.name] = existing_layers + new_layers
        self.rows_written[table.name] = self.rows_written.get(
            table.name, 0
        ) + _row_count(new_layers)

    def _write(self, table: Table, df: DataFrame) -> list[Layer]:
        """Write `df` to a new folder and return it as a single layer, or an empty list if it has no rows."""
        path = f"{table.name}/{self.commit_num}-{uuid.uuid4().hex}"
        df, get_row_count = observe_row_count(df)
        df.write.parquet(f"{self.base.location}/{path}")
        return [Layer([path], get_row_count())] if get_row_count() else []


class TableFolder:
    """The transactional tables stored under `location`."""

    stores_nul = True

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether the folder has at least one commit."""
        return self._has_commit(1)

    def snapshot(self, commit_num: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of the given commit (the latest by default)."""
        if commit_num is None:
            commit_num = self._newest_commit()
        if commit_num == 0:
            return Snapshot(self.spark, self.folder.location)
        commit = json.loads(self.folder.read_text(_commit_file(commit_num)))
        layers = {
            name: [_as_layer(*layer) for layer in entries]
            for name, entries in commit["layers"].items()
        }
        batches = commit["applied_batches"]
        rows_written = commit["rows_written"]
        return Snapshot(
            self.spark, self.folder.location, commit_num, layers, batches, rows_written
        )

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    def history(self) -> DataFrame:
        """Return one row per commit with its batch, timestamp, duration, and input and output row counts."""
        self.folder.create(_COMMITS_DIR)
        reader = self.spark.read.schema(HISTORY_SCHEMA).option(
            "pathGlobFilter", "*.json"
        )
        return reader.json(self.folder / _COMMITS_DIR).withColumn(
            "committed_at", F.timestamp_seconds("committed_at")
        )

    def has_applied(self, batch: MicroBatch) -> bool:
        return (
            self.snapshot().applied_batches.get(batch.stream_id, -1) >= batch.batch_id
        )

    @contextmanager
    def transaction(self, work: UnitOfWork | None = None) -> Iterator[Transaction]:
        """Commit all writes in the `with` block on exit, or none if it raises.

        Raises FileExistsError if a concurrent writer commits first.
        """
        transaction = Transaction(self.snapshot(), work or UnitOfWork())
        yield transaction
        if transaction.rows_written or transaction.layers != transaction.base.layers:
            self.folder.publish_text(
                _commit_file(transaction.commit_num),
                json.dumps(transaction.as_commit()),
            )

    def create(self, tables: Collection[Table]) -> None:
        """Create each table as an empty table if it does not exist."""
        with self.transaction() as transaction:
            transaction.create(tables)

    def commit(
        self, changes: Mapping[Table, DataFrame], work: UnitOfWork | None = None
    ) -> Mapping[str, int]:
        """Atomically upsert rows into multiple tables and return the distinct key count per table."""
        with self.transaction(work) as transaction:
            transaction.upsert(changes)
        return transaction.rows_written

    def compact(self, tables: Collection[Table], whole: bool = False) -> None:
        """Compact each table into one layer so that reads are plain scans.

        Rewrites the newer layers and the files that share keys with them. With `whole`, rewrites the entire
        table into one folder.
        """
        with self.transaction() as transaction:
            transaction.consolidate(tables, whole)

    def drop_repeats(self, tables: Collection[Table]) -> None:
        """Drop no-op updates so that compaction can reuse the files holding the original rows.

        This scans the tables once. It is worthwhile after a replay, which upserts every key but changes few or none.
        """
        with self.transaction() as transaction:
            transaction.drop_repeats(tables)

    def obsolete_layers(self, keep_commits: int = 10) -> list[str]:
        """List the layer folders that the latest `keep_commits` commits do not reference.

        They were superseded by compaction or orphaned by failed commits, and are safe to delete once no
        reader holds an older snapshot.
        """
        oldest_retained = self.snapshot(
            max(self._newest_commit() - keep_commits + 1, 0)
        )
        layers = (
            layer for layers in oldest_retained.layers.values() for layer in layers
        )
        referenced = {
            _parse_data_folder(path) for layer in layers for path in layer.paths
        }
        return [
            self.folder / f"{table}/{name}"
            for table in oldest_retained.layers
            for name in self.folder.names(table)
            if f"{table}/{name}" not in referenced
            and _parse_commit_num(f"{table}/{name}") <= oldest_retained.commit_num
        ]

    def _has_commit(self, commit_num: int) -> bool:
        return self.folder.exists(_commit_file(commit_num))

    def _newest_commit(self) -> int:
        """Find the latest commit number. Numbers are contiguous, so a binary search avoids listing all commits."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda num: not self._has_commit(num),
        )


def _commit_file(commit_num: int) -> str:
    return f"{_COMMITS_DIR}/{commit_num}.json"


def _as_layer(paths: str | list[str], row_count: int) -> Layer:
    """Build a layer from a commit file entry, where a single folder may be a string instead of a list."""
    return Layer([paths] if isinstance(paths, str) else paths, row_count)


def _parse_data_folder(path: str) -> str:
    return "/".join(path.split("/")[:2])


def _parse_commit_num(path: str) -> int:
    return int(path.split("/")[1].partition("-")[0])


def _deduplicate_by_key(
    table: Table, df: DataFrame, by_range: bool = False
) -> DataFrame:
    df = df.repartitionByRange(*table.key) if by_range else df
    return deduplicate_by_key(df, table.key, VERSION, table.first_wins)


def _row_count(layers: Sequence[Layer]) -> int:
    return sum(layer.rows for layer in layers)


def _split_layers_for_compaction(
    layers: list[Layer],
) -> tuple[list[Layer], list[Layer]]:
    """Split layers into the older ones to retain and the newer ones to compact.

    Compaction starts at the oldest layer that is no larger than all later layers combined. A small batch
    therefore never rewrites a large table, and the layer count grows logarithmically with table size.
    """
    if len(layers) > _COMPACTION_LAYER_THRESHOLD:
        for index, layer in enumerate(layers):
            if layer.rows <= _row_count(layers[index + 1 :]):
                return layers[:index], layers[index:]
    return layers, []
