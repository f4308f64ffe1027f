"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import embedding_dedup
from starloom.llm.embedding_dedup import embedding_duplicates, plan_passes
from tests.llm.made_up import reference_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_with_duplicates(rng: np.random.Generator) -> np.ndarray:
    random_vectors = rng.normal(size=(300, 16))
    angles = 0.15 * np.arange(30)
    cluster = random_vectors[0] + 0.13 * rng.normal(size=(300, 16))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    near_duplicates = random_vectors[:100] + 0.18 * rng.normal(size=(100, 16))
    return np.vstack(
        [
            random_vectors,
            cluster,
            chain,
            near_duplicates,
            cluster[:20],
            7 * random_vectors[:20],
            *[cluster[:1]] * 50,
        ]
    ).astype("f4")


@pytest.mark.parametrize(
    ("window", "block"), [(64, embedding_dedup.BLOCK_ROWS), (3, 40)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, window, block
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(window)
    vectors = make_vectors_with_duplicates(rng).astype(np.float64)
    ids = rng.permutation(len(vectors)) - 100
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels == labels[:, None]
    )
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (vec_id, n_matches - 1, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, n_matches in zip(ids.tolist(), adjacency.sum(axis=1))
    ]

    embeddings_df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert sorted(
        map(
            tuple,
            embedding_duplicates(
                embeddings_df, window=window, miss_rate=1e-6
            ).collect(),
        )
    ) == sorted(expected)


def test_dense_cluster_is_compared_only_once_across_passes(spark, monkeypatch):
    cluster_size, block_size = 1000, 50
    comparison_count = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup._compare_blocks

    def compare_and_count(rows, threshold):
        block_ids = rows["own"].to_numpy()
        comparison_count.add(
            int(
                np.sum(block_ids == rows["earlier"].to_numpy())
                * np.sum(block_ids == rows["later"].to_numpy())
            )
        )
        return original_compare(rows, threshold)

    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_size)
    monkeypatch.setattr(embedding_dedup, "_compare_blocks", compare_and_count)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(cluster_size, 64))
    random_vectors = rng.normal(size=(2 * cluster_size, 64))
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(np.vstack([cluster, random_vectors]).tolist())
    ]
    actual = (
        embedding_duplicates(spark.createDataFrame(rows, SCHEMA), window=8)
        .orderBy("vec_id")
        .collect()
    )

    expected = [
        (cluster_size - 1, 0) if vec_id < cluster_size else (0, vec_id)
        for vec_id, _, _ in rows
    ]
    assert [(row.n_links, row.component_id) for row in actual] == expected
    _, n_passes = plan_passes(len(rows), 0.98, window=8, miss_rate=1e-4)
    assert (
        cluster_size**2 / 2
        < comparison_count.value
        < cluster_size**2 + n_passes * len(rows) * 2 * block_size
    )


def test_invalid_and_incomparable_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1.0], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"node": F.lit("mine"), "kept": F.lit("mine")}
    )
    actual = {
        row.vec_id: tuple(row)[1:]
        for row in embedding_duplicates(embeddings_df).collect()
    }
    assert actual == {vec_id: (0, vec_id, True) for vec_id, _, _ in rows} | {
        1: (1, 1, True),
        2: (1, 1, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pass_count_grows_sublinearly_with_row_count():
    plans = [
        plan_passes(n_vectors, 0.98, window=64, miss_rate=1e-4)
        for n_vectors in (1, 10**4, 10**10)
    ]
    assert plans == [(0, 1), (8, 11), (28, 54)]
