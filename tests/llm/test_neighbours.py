"""Tests for the sharded HNSW index against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours
from starloom.llm.hnsw import NO_NODE, HnswGraph
from starloom.llm.jobs import nearest_embeddings
from starloom.llm.neighbours import VectorIndex
from starloom.llm.tables import read

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(
    rows: list, ids: np.ndarray, vectors: np.ndarray, k: int = 20
) -> float:
    """Validate result ranks, scores and ordering for query IDs divisible by 20, and return recall@k."""
    hits = []
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
    for query_id in ids[ids % 20 == 0]:
        scores = (vectors * vectors[index_by_id[query_id]]).cumsum(axis=1)[:, -1]
        exact_top_k = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        actual = sorted(tuple(row)[1:] for row in rows if row.query_id == query_id)
        ranked_ids = sorted(
            {vec_id for _, vec_id, _ in actual} - {query_id},
            key=lambda vec_id: (-scores[index_by_id[vec_id]], vec_id),
        )
        assert actual == [
            (rank, vec_id, scores[index_by_id[vec_id]])
            for rank, vec_id in zip(range(1, k + 1), ranked_ids, strict=True)
        ]
        hits += [vec_id in ranked_ids for vec_id in exact_top_k]
    return float(np.mean(hits))


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "tight clusters", "one crowd"]
)
def test_hnsw_search_finds_largest_inner_products(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2400, 64))
    if shape == "tight clusters":
        vectors = vectors[rng.integers(12, size=2400)] + 0.1 * vectors
    if shape == "one crowd":
        vectors[::3] = vectors[1] + 0.1 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (2400, 1))
    graph = HnswGraph.build(vectors, degree=16, beam=64, seed=0)
    assert graph.neighbours.ndim == 1 and len(set(np.diff(graph.offsets))) > 1
    assert (graph.neighbours[graph.offsets[:-1]] != NO_NODE).all()
    exact_top_k = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    exact_top_k, graph.search(vectors[:200], 96)
                )
            ]
        )
        >= 0.9
    )


def test_merges_shards_and_query_blocks_breaking_ties_by_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    ids = rng.permutation(1200) - 100
    vectors = rng.normal(size=(1200, 8)).astype("f4").astype("f8")
    vectors[::3] = 2 * vectors[1]
    embeddings_df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist())), SCHEMA
    )
    index = VectorIndex.build(embeddings_df, shard_rows=250)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.nodes.selectExpr(
        "count(DISTINCT shard)", "sum(size(vec_ids))"
    ).first() == (5, 1200)
    assert (
        check_and_compute_recall(index.exact_search(queries_df).collect(), ids, vectors)
        == 1
    )
    assert index.recall(queries_df) == pytest.approx(
        check_and_compute_recall(index.search(queries_df).collect(), ids, vectors)
    )
    assert index.recall(queries_df) >= 0.99


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [1.0, 0.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).withColumn("shard", F.lit("mine"))
    actual = sorted(
        map(tuple, VectorIndex.build(embeddings_df).search(embeddings_df).collect())
    )
    assert actual == [
        (0, 1, 2, 1),
        (0, 2, 1, -2),
        (1, 1, 0, -2),
        (1, 2, 2, -2),
        (2, 1, 0, 1),
        (2, 2, 1, -2),
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert (
        VectorIndex.build(empty_df).search(single_row_df).collect()
        == VectorIndex.build(single_row_df).search(empty_df).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    ids, vectors = map(
        np.array,
        zip(
            *read(spark, large_sample_dir, "embeddings")
            .select("vec_id", "embedding")
            .collect()
        ),
    )
    result_df = nearest_embeddings(spark, large_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert check_and_compute_recall(result_df.collect(), ids, vectors) >= 0.95
