"""Partitioning and join helpers that balance tasks when the input is under-partitioned or skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate number of rows per side in each pair of blocks joined by `many_to_many`.
BLOCK_ROWS = 1_000


def estimate_partition_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a partition count that uses all cores and limits each task's share of `amount` to about `per_task`.

    The count is never below the session's shuffle partitions, because a join would then reshuffle its inputs.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(amount / per_task),
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to the per-key values in `lookup` with a null-safe condition, so that Spark can split skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and the next operator does not rely on the join's partitioning. A plain join with an aggregate on
    the same key fails the first condition, so all rows of a hot key go to one task. A null-safe join
    is partitioned differently from any aggregate, and meets both conditions.
    """
    value_columns = [name for name in lookup.columns if name not in key]
    renamed = lookup.selectExpr(
        *(f"{name} AS attached_{name}" for name in key), *value_columns
    )
    join_condition = F.expr(" AND ".join(f"{name} <=> attached_{name}" for name in key))
    return df.join(renamed, join_condition, how).drop(
        *(f"attached_{name}" for name in key)
    )


def many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a salted inner join on keys that may have many rows on both sides. Each side is read twice.

    AQE detects skew from a join's input bytes, so a small key with a large fan-out stays in one task.
    To avoid that, each key's rows are split into blocks on both sides, and the block pair is added to the join key.
    The pairs are spread over `num_partitions` partitions, which defaults to the larger of the default
    parallelism and the session's shuffle partitions.
    """
    spark = left.sparkSession
    tagged_keys = left.selectExpr(*key, "true AS is_left").union(
        right.selectExpr(*key, "false")
    )
    block_counts = tagged_keys.groupBy(*key).agg(
        F.expr(f"ceil(count_if(is_left) / {BLOCK_ROWS}) AS left_blocks"),
        F.expr(f"ceil(count_if(NOT is_left) / {BLOCK_ROWS}) AS right_blocks"),
    )
    block_counts = block_counts.filter("left_blocks * right_blocks > 0")
    salted_key = [*key, "left_block", "right_block"]
    num_partitions = num_partitions or max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({', '.join(df.columns)}), {side}_blocks) AS {side}_block"
        )
        replicate_expr = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        return (
            skew_aware_join(df, block_counts, key)
            .selectExpr(*df.columns, salt_expr, replicate_expr)
            .repartition(num_partitions, *salted_key)
        )

    return (
        salt_and_repartition(left, "left", "right")
        .join(salt_and_repartition(right, "right", "left"), salted_key)
        .drop("left_block", "right_block")
    )
