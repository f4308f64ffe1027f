"""Range predicates over a set of integers, for data skipping with Parquet min/max statistics."""

from __future__ import annotations

import heapq
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16

# Values are bucketed on a logarithmic scale, so at most 128 times this many buckets are collected.
_GROUPS_PER_DOUBLING = 512


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate covering all values of an integer column with up to MAX_RANGES ranges, split at the widest gaps."""
    bucket_id = F.signum(column) * F.floor(
        F.log2(F.abs(F.col(column).cast("double")) + 1) * _GROUPS_PER_DOUBLING
    )
    buckets = (
        df.filter(F.isnotnull(column))
        .groupBy(bucket_id)
        .agg(F.min(column), F.max(column))
    )
    bounds = sorted((low, high) for _, low, high in buckets.collect())
    if not bounds:
        return F.lit(False)
    split_indices = heapq.nlargest(
        MAX_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    ranges = (
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_indices), len(bounds)])
    )
    return F.expr(
        " OR ".join(f"{column} BETWEEN {low}L AND {high}L" for low, high in ranges)
    )
