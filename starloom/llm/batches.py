"""Utilities for processing Arrow batches within a task, in slices bounded by data size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from starloom.llm.tables import (
    BATCH_BYTES,
    columns_except,
    prefer_small_batches,
    quoted,
)

Item = TypeVar("Item")
ColumnFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def split_batch(
    batch: pa.RecordBatch, column: str | int, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices with at most `limit` bytes or elements in `column`, plus one row."""
    values = batch.column(column)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    for start, stop in find_run_bounds(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // limit
    ):
        yield batch.slice(start, stop - start)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, yielding each as soon as its total weight reaches `limit`."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def derive_columns(
    df: DataFrame, source: Column, schema: str, fn_factory: Callable[[], ColumnFunction]
) -> DataFrame:
    """Add the columns in `schema`, computed from `source`, replacing existing columns with the same names.

    Each non-empty task calls `fn_factory` once and applies the returned function to every slice.
    """
    prefer_small_batches(df.sparkSession)
    derived_schema = StructType.fromDDL(schema)
    other_cols = columns_except(df, derived_schema.names)
    output_cols = [*other_cols, *derived_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or fn_factory()
            for chunk in split_batch(batch, 0):
                yield pa.record_batch(
                    [*chunk.columns[1:], *compute(chunk.column(0))], names=output_cols
                )

    input_df = df.select(source, *map(quoted, other_cols)).toDF(
        *(f"input_{i}" for i in range(len(other_cols) + 1))
    )
    return input_df.mapInArrow(
        append_columns,
        StructType([*(df.schema[name] for name in other_cols), *derived_schema]),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        list(zip([0, *boundaries], [*boundaries, len(values)])) if len(values) else []
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths.to_numpy()
    )
