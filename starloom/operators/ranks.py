"""Exact ranks and medians within groups of any size.

Both use a cumulative sum of the row counts per distinct value, so no single task has to sort or
hold a large group or a large set of tied rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join
from starloom.operators.ordered import with_window_columns
from starloom.workspace import materialize


def _count_values(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_by, "value").agg(F.count("*").alias("ties"))


def _rank_bounds(value_counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the first and last 1-based row position of each value within its group, in ascending order."""
    cumulative_counts = with_window_columns(
        value_counts, group_by, ["value"], running={"last_place": F.col("ties")}
    )
    return cumulative_counts.selectExpr(
        *group_by, "value", "last_place - ties + 1 AS first_place", "last_place"
    )


def rank_within_group(
    df: DataFrame, group_by: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller `value`, which must not be null."""
    with_value = materialize(df.withColumn("value", value), "ranked")
    ranked = skew_aware_join(
        with_value,
        _rank_bounds(_count_values(with_value, group_by), group_by),
        [*group_by, "value"],
    )
    return ranked.select(*df.columns, F.col("first_place").alias(output_column))


def exact_median(
    df: DataFrame, group_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Return the exact median of `column` per group, as a double. Groups with only null values are omitted."""
    values = df.filter(F.isnotnull(column)).select(
        *group_by, F.col(column).alias("value")
    )
    value_counts = materialize(_count_values(values, group_by), "tally")
    median_positions = value_counts.groupBy(*group_by).agg(
        ((F.sum("ties") + 1) / 2).alias("middle")
    )
    return (
        skew_aware_join(
            _rank_bounds(value_counts, group_by), median_positions, group_by
        )
        .filter("first_place <= ceil(middle) AND last_place >= floor(middle)")
        .groupBy(*group_by)
        .agg(
            ((F.min("value") + F.max("value")).cast("double") / 2).alias(output_column)
        )
    )
