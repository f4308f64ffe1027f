"""Approximate maximum inner product search, with one HNSW graph per shard.

Rows are hash-partitioned by id into bounded-size shards, so a cluster of similar vectors is spread evenly across them.
Each query block is searched against every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.hnsw import NO_NODE, HnswGraph
from starloom.llm.tables import stage
from starloom.llm.vectors import to_matrix, deduplicate_by_vec_id

QUERY_BLOCK = 4096

_QUERY_BATCH_SIZE = 256

# Takes a shard's rows and vectors, and returns a function that maps query vectors to candidate nodes.
_CandidateFinder = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """An index table with one row per distinct vector per shard: `shard`, `node`, `vec_ids`, `embedding`, `neighbours`.

    The table is plain Parquet, and can be saved and reloaded with `VectorIndex(table, degree)`.
    """

    nodes: DataFrame
    degree: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 16,
        beam: int = 64,
        shard_rows: int = 5000,
        seed: int = 0,
    ) -> VectorIndex:
        """Index `vec_id` and `embedding` in shards of about `shard_rows` rows. Other columns are ignored.

        Rows are skipped if their id is null or their vector is null, zero, or has a null or non-finite component. For
        duplicate ids, the greatest vector is kept. Vectors of different dimensions get separate graphs.
        """
        if degree < 2 or beam < 2 * degree:
            raise ValueError(
                "degree must be at least 2, and beam at least twice the degree"
            )
        rows = _stage_valid_vectors(embeddings)
        num_shards = rows.count() // shard_rows + 1

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            vectors, first_indices, node_ids, counts = np.unique(
                to_matrix(shard["embedding"]), True, True, True, axis=0
            )
            graph = HnswGraph.build(vectors, degree, beam, seed)
            columns = {
                "shard": shard["shard"].take(first_indices),
                "node": np.arange(len(first_indices), dtype=np.int32),
                "vec_ids": list_array(
                    shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
                    lengths_to_offsets(counts),
                ),
                "embedding": shard["embedding"].take(first_indices),
                "neighbours": list_array(graph.neighbours, graph.offsets),
            }
            return pa.table(columns)

        vector_type = rows.schema["embedding"].dataType.simpleString()
        schema = f"shard long, node int, vec_ids array<long>, embedding {vector_type}, neighbours array<int>"
        sharded = rows.withColumns(
            {
                "shard": F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)),
                "width": F.size("embedding"),
            }
        )
        nodes = _repartition_and_group(
            sharded, num_shards, "shard", "width"
        ).applyInArrow(build_shard_graph, schema)
        return cls(stage(nodes, "vector-index"), degree)

    def search(self, queries: DataFrame, k: int = 20, beam: int = 96) -> DataFrame:
        """Return the approximate top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

        `queries` has `vec_id` and `embedding`, validated like the indexed rows. Each query searches vectors of the same
        dimension, excluding its own id. The score is the double-precision inner product of the original vectors, with
        ties broken by the smaller id. A wider `beam` improves recall. Either table may be empty.
        """

        def make_hnsw_search(shard: pa.Table, vectors: np.ndarray) -> Callable:
            graph = HnswGraph(vectors, *flatten_lists(shard["neighbours"]), degree)
            return lambda query_vectors: graph.search(query_vectors, max(beam, k + 1))

        degree = self.degree
        return self._merge_shards(queries, k, make_hnsw_search)

    def exact_search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the exact results that `search` approximates, by comparing each query with every row."""

        def make_brute_force_search(shard: pa.Table, vectors: np.ndarray) -> Callable:
            # Fetch more than k candidates, since rescoring may reorder nearly equal inner products.
            id_order = np.argsort(pc.list_element(shard["vec_ids"], 0).to_numpy())
            return lambda query_vectors: id_order[
                np.argsort(-(query_vectors @ vectors[id_order].T), kind="stable")[
                    :, : 4 * (k + 1)
                ]
            ]

        return self._merge_shards(queries, k, make_brute_force_search)

    def recall(self, queries: DataFrame, k: int = 20, beam: int = 96) -> float | None:
        """Return the fraction of exact results that `search` finds, or None if there are no exact results."""
        approximate = self.search(queries, k, beam).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined = self.exact_search(queries, k).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]

    def _merge_shards(
        self, queries: DataFrame, k: int, finder: _CandidateFinder
    ) -> DataFrame:
        queries = _stage_valid_vectors(queries)
        num_blocks = queries.count() // QUERY_BLOCK + 1
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        index_rows = self.nodes.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        query_rows = queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
            f"explode(sequence(0L, {num_shards - 1})) AS shard",
        )
        combined = index_rows.unionByName(
            query_rows, allowMissingColumns=True
        ).withColumn("width", F.size("embedding"))
        shard_results = _repartition_and_group(
            combined, num_shards * num_blocks, "shard", "block", "width"
        ).applyInArrow(
            lambda rows: _top_k_in_shard(rows, k, finder),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _stage_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return stage(
        deduplicate_by_vec_id(embeddings).filter("embedding IS NOT NULL"), "vectors"
    )


def _repartition_and_group(df: DataFrame, groups: int, *key: str) -> GroupedData:
    """Group rows with about one partition per group. Groups are small in bytes, so Spark would otherwise coalesce them."""
    return df.repartition(
        max(groups, df.sparkSession.sparkContext.defaultParallelism), *key
    ).groupBy(*key)


def _top_k_in_shard(rows: pa.Table, k: int, finder: _CandidateFinder) -> pa.Table:
    """Compute exact scores for the candidate nodes from `finder`, and keep the top `k` rows per query."""
    shard = rows.filter(pc.is_valid(rows["node"])).sort_by("node")
    queries = rows.filter(pc.is_null(rows["node"]))
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(shard):
        return results[0]
    vectors, (vec_ids, vec_id_offsets) = to_matrix(shard["embedding"]).astype(
        np.float64
    ), flatten_lists(shard["vec_ids"])
    find_candidates = finder(shard, vectors)
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_vectors, query_ids = (
            to_matrix(batch["embedding"]).astype(np.float64),
            batch["vec_id"].to_numpy(),
        )
        candidates = find_candidates(query_vectors)
        query_indices, nodes = (
            np.nonzero(candidates != NO_NODE)[0],
            candidates[candidates != NO_NODE],
        )
        # Sum in a fixed order so identical vectors get identical scores in every shard.
        scores = sum(
            query_vectors[query_indices, dim] * vectors[nodes, dim]
            for dim in range(query_vectors.shape[1])
        )
        # Among duplicate vectors, only the k + 1 smallest ids can reach the top k.
        counts = np.minimum(np.diff(vec_id_offsets)[nodes], k + 1)
        ids = vec_ids[concat_ranges(vec_id_offsets[nodes], counts)]
        query_indices, scores = np.repeat(query_indices, counts), np.repeat(
            scores, counts
        )
        order = np.lexsort((ids, -scores, query_indices))
        order = order[ids[order] != query_ids[query_indices[order]]]
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_indices[top_k]],
                    "vec_id": ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
