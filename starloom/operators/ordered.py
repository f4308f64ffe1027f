"""Skew-resistant running totals, lag/lead values and row numbers.

A window partitioned by key sorts all rows of a key in one task. `with_window_columns` splits hot
keys into slices, evaluates the window per slice, and carries values across slice boundaries using
a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join
from starloom.workspace import materialize

SLICE_ROWS = 5_000
MAX_CUTS = 2**15

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_ROW_BITS = 33


def with_window_columns(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add columns computed over a window partitioned by `key` and sorted by `order_by` ascending.

    Each mapping goes from an output column name to an expression. `running` gives its cumulative sum,
    including the current row, and requires non-null values. `previous` and `following` give its lag and
    lead, which are null for a key's first and last row respectively. `order_by` must be unique within
    a key. `df` is read up to four times, so materialize it first if it is expensive to compute.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    sliced = _slice_hot_keys(df, key, order_by, slice_rows or SLICE_ROWS)
    window = Window.partitionBy(*key, *([] if sliced is None else ["slice"])).orderBy(
        *order_by
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Wrap lag/lead values in a struct to distinguish a null value from a missing row.
    before = {name: F.struct(value.alias("value")) for name, value in previous.items()}
    after = {name: F.struct(value.alias("value")) for name, value in following.items()}
    running_sums = {
        name: F.sum(value).over(cumulative_window) for name, value in running.items()
    }
    lag_lead_columns = {
        name: F.lag(value).over(window) for name, value in before.items()
    }
    lag_lead_columns |= {
        name: F.lead(value).over(window) for name, value in after.items()
    }

    if sliced is None:
        windowed = df.withColumns(running_sums | lag_lead_columns)
    else:
        # A hot key has one more slice than boundaries, so there are fewer than 2 * MAX_CUTS rows to broadcast.
        carryover = F.broadcast(
            _compute_slice_carryover(sliced, key, order_by, running, before, after)
        )
        windowed = (
            skew_aware_join(
                sliced.withColumns(running_sums | lag_lead_columns),
                carryover,
                [*key, "slice"],
                "left",
            )
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"carried.{name}", F.lit(0))
                    for name in running_sums
                }
            )
            .withColumns(
                {name: F.coalesce(name, f"carried.{name}") for name in lag_lead_columns}
            )
        )
    return windowed.select(
        *df.columns,
        *running_sums,
        *(F.col(f"{name}.value").alias(name) for name in lag_lead_columns),
    )


def _slice_hot_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> DataFrame | None:
    """Add a `slice` number that increases within each hot key and is null for others. Return None if no key is hot.

    One row in `slice_rows` is sampled as a slice boundary, up to MAX_CUTS in total, and a key is hot if it
    is sampled at least twice. Sampling only affects partitioning; any boundaries give the same result.
    """
    slice_rows = max(slice_rows, df.count() // MAX_CUTS)
    sort_key = F.struct(*key, *order_by)
    sort_keys = df.select(
        sort_key.alias("spot"),
        F.xxhash64(*key).alias("key_hash"),
        F.xxhash64(sort_key).alias("draw"),
    )
    sampled = (
        sort_keys.filter(F.pmod("draw", F.lit(slice_rows)) == 0)
        .orderBy("draw")
        .limit(MAX_CUTS)
    )
    hot_keys = (
        sampled.groupBy("key_hash")
        .agg(F.collect_list("spot").alias("cuts"))
        .filter(F.size("cuts") > 1)
    )
    all_boundaries = F.flatten(F.collect_list("cuts"))
    summary = hot_keys.agg(
        F.collect_list("key_hash"),
        F.to_json(all_boundaries, _MICROSECOND_TIMESTAMP_OPTIONS),
        F.size(all_boundaries),
    )
    hot_key_hashes, boundaries_json, boundary_count = summary.first()
    if not hot_key_hashes:
        return None

    sort_key_type = sort_keys.schema["spot"].dataType.simpleString()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json),
            f"array<{sort_key_type}>",
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) < F.col("spot"), index + step
        ).otherwise(index)

    # Binary search for the number of boundaries that sort before the row.
    slice_index = F.aggregate(
        F.lit([2**power for power in reversed(range(boundary_count.bit_length()))]),
        F.lit(0),
        advance_search,
    )
    is_hot_key = F.expr(
        f"xxhash64({', '.join(key)}) IN ({', '.join(map(str, hot_key_hashes))})"
    )
    with_sort_key = df.withColumn(
        "spot", F.when(is_hot_key, sort_key.cast(sort_key_type))
    )
    return with_sort_key.select(
        *df.columns, F.when(F.isnotnull("spot"), slice_index).alias("slice")
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    before: Mapping[str, Column],
    after: Mapping[str, Column],
) -> DataFrame:
    """Return a `carried` struct per slice, with the sums of earlier slices and lag/lead values from adjacent ones."""
    summaries = (
        sliced.filter(F.col("slice").isNotNull())
        .groupBy(*key, "slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(
                F.max_by(value, F.struct(*order_by)).alias(name)
                for name, value in before.items()
            ),
            *(
                F.min_by(value, F.struct(*order_by)).alias(name)
                for name, value in after.items()
            ),
        )
    )
    slice_window = Window.partitionBy(*key).orderBy("slice")
    carryover = F.struct(
        *(
            F.sum(name)
            .over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in running
        ),
        *(F.lag(name).over(slice_window).alias(name) for name in before),
        *(F.lead(name).over(slice_window).alias(name) for name in after),
    )
    return summaries.select(*key, "slice", carryover.alias("carried"))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number `name`, sorted by a unique `order_by`. Return the result and its row count.

    Rows are range-partitioned and numbered within each partition, so only one count per partition is
    collected. The partitions are materialized first, because Spark picks their bounds from a random sample.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id()),
        "numbered",
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return (
        partitioned.withColumn(name, partition_offset + F.col(name) % 2**_ROW_BITS + 1),
        offsets[-1],
    )
