"""Helpers for validating, deduplicating and normalizing embeddings, and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import flatten_lists


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, and that all its components are finite."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def deduplicate_by_vec_id(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate on `vec_id`, keeping the greatest row by `embedding` (set to null if invalid) and `extra_columns`."""
    vector = F.when(
        is_valid_vector(F.col("embedding")) & F.isnotnull("vec_id"), F.col("embedding")
    ).alias("embedding")
    by_id = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(F.struct(vector, *extra_columns)).alias("row")).select(
        "vec_id", "row.*"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = np.ldexp(matrix.astype(np.float64), -np.frexp(max_abs)[1])
    return scaled / np.where(
        max_abs > 0, np.linalg.norm(scaled, axis=1, keepdims=True), 1
    )
