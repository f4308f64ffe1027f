"""Set-based upserts, deduplication by key and change detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], version: Column | str, keep_first: bool = False
) -> DataFrame:
    """Return the entire latest row by `version` for each key (the earliest if `keep_first`), including its nulls.

    Spark plans the filter as a per-key limit that each task applies before the shuffle, so a hot key
    shuffles only one row per task. `max_by` would do the same, but takes three times as long on whole rows.
    """
    version_window = Window.partitionBy(*key).orderBy(
        F.asc(version) if keep_first else F.desc(version)
    )
    return (
        df.withColumn("place", F.row_number().over(version_window))
        .filter("place = 1")
        .drop("place")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version: str,
    keep_first: bool = False,
) -> DataFrame:
    """Return the result of merging `changes` into `target`, which must have one row per key.

    Only target rows whose key appears in `changes` take part in deduplication. As long as Spark can
    broadcast the changed keys, the rest of `target` passes through without a shuffle.
    """
    changed_keys = changes.select(*key)
    candidates = target.join(changed_keys, list(key), "left_semi").unionByName(changes)
    unmatched = target.join(changed_keys, list(key), "left_anti")
    return unmatched.unionByName(
        deduplicate_by_key(candidates, key, version, keep_first)
    )


def net_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version: str,
    keep_first: bool = False,
) -> DataFrame:
    """Return the rows of `changes` that an upsert would insert or update in `target`, one per key.

    A change is dropped if it is superseded or equals the target row in every column. Both checks share one shuffle.
    """
    combined = target.withColumn("is_stored", F.lit(True)).unionByName(
        changes.withColumn("is_stored", F.lit(False))
    )
    version_window = Window.partitionBy(*key).orderBy(
        F.asc(version) if keep_first else F.desc(version)
    )
    row = F.struct(*target.columns)
    # The top-ranked row's window frame contains all rows of the same version, which are the only ones it can equal.
    target_row = F.max(F.when(F.col("is_stored"), row)).over(version_window)
    deduplicated = deduplicate_by_key(
        combined.withColumn("is_held", row.eqNullSafe(target_row)),
        key,
        version,
        keep_first,
    )
    return deduplicated.filter("NOT is_held").select(*target.columns)


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on `key`, nesting each side's other columns in the structs `old` and `new` (null for an unmatched side).

    Comparing the two structs treats null as equal to null, and NaN as equal to NaN.
    """

    def nest_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *key,
            F.struct(*(column for column in df.columns if column not in key)).alias(
                alias
            ),
        )

    return nest_attributes(old, "old").join(nest_attributes(new, "new"), list(key), how)
