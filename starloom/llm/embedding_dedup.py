"""Near-duplicate embedding detection using multi-pass locality-sensitive hashing (LSH).

Each pass hashes a vector to the signs of 63 random projections, sorts all vectors by hash, and compares each with its
neighbours in a sliding window (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Vectors
with the same hash prefix form a bucket. Buckets that exceed the window get an all-pairs comparison.

The sorted vectors are split into blocks, and a task compares two blocks at a time. A pair found in several passes is
counted only in the first, which a task can determine from the two vectors' positions. This deduplicates pairs across
passes without materializing them: tasks return only edge counts and a spanning forest.

A large group of near duplicates (a hot group, stored in the `crowd` column) would fill a bucket in every pass. Hot
groups are therefore detected first and compared internally once; the passes compare members only with non-members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import list_array, split_batch
from starloom.llm.graph import compute_components, label_components
from starloom.llm.tables import stage
from starloom.llm.vectors import to_matrix, deduplicate_by_vec_id, normalize_rows
from starloom.operators.balance import skew_aware_join
from starloom.operators.ordered import add_row_numbers
from starloom.operators.upsert import union_all

BLOCK_ROWS = 512

_HASH_BITS = 63
_SLICE_COMPONENTS = 2**17
_BUCKET = ["pass", "label", "width", "leading"]


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 64,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the smallest ID in its component) and `kept` (whether
    that ID is its own).

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`s, in double
    precision, is at least `threshold`. Every link is verified. Enough passes are run that a pair at the threshold is
    missed with probability at most `miss_rate`. Closer pairs are missed less often, and identical vectors never.

    A row has no links if its ID or label is null, or its vector is null, zero, or has a null or non-finite component.
    Vectors of different dimensions are not compared. Rows with the same ID are deduplicated, keeping the greatest
    valid vector. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and window must be positive"
        )
    deduped = stage(deduplicate_by_vec_id(embeddings, "label"), "vectors")
    valid = deduped.filter("embedding IS NOT NULL AND label IS NOT NULL")
    vectors = valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    vectors = stage(vectors, "distinct-vectors")

    max_label_size = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    prefix_bits, n_passes = plan_passes(max_label_size, threshold, window, miss_rate)
    hashed = stage(_compute_lsh_hashes(vectors, n_passes, seed), "hashes")
    hot_groups = stage(
        _assign_hot_groups(_explode_passes(hashed, prefix_bits)), "crowds"
    )
    hashed = stage(hashed.join(hot_groups, "node", "left"), "hashes")
    position_dfs = [_positions_in_passes(_explode_passes(hashed, prefix_bits), window)]
    if not hot_groups.isEmpty():
        position_dfs.append(_positions_in_hot_groups(hot_groups))
    edges = stage(
        union_all(
            _find_similarity_edges(vectors, df, threshold) for df in position_dfs
        ),
        "vector-links",
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = compute_components(
        edges.filter("node != lowest").select("node", "lowest")
    )
    nodes = vectors.join(link_counts, "node", "left").join(components, "node", "left")
    result = skew_aware_join(deduped, nodes, ["label", "embedding"], "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def plan_passes(
    n_vectors: int, threshold: float, window: int, miss_rate: float
) -> tuple[int, int]:
    """Return the hash prefix length in bits and the number of passes needed to meet `miss_rate`.

    The prefix length is chosen so that a bucket holds about `window` unrelated vectors.
    """
    prefix_bits = max(math.ceil(math.log2(n_vectors / window)), 0)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if prefix_bits
        else 1
    )


def _compute_lsh_hashes(vectors: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Return each `node` with its `label`, vector dimension (`width`) and `hashes`, one per pass."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_batch(batch, "embedding", _SLICE_COMPONENTS)
        ):
            for dim in pc.unique(chunk["width"]).to_pylist():
                rows = chunk.filter(pc.equal(chunk["width"], dim))
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (dim, n_passes * _HASH_BITS)
                )
                signs = (
                    normalize_rows(to_matrix(rows["embedding"])) @ hyperplanes > 0
                ).reshape(-1, _HASH_BITS)
                hashes = list_array(
                    signs @ (1 << np.arange(_HASH_BITS)),
                    n_passes * np.arange(len(rows) + 1),
                )
                yield rows.drop_columns("embedding").append_column("hashes", hashes)

    input_df = vectors.select(
        "node", "label", F.size("embedding").alias("width"), "embedding"
    )
    schema = (
        input_df.drop("embedding")
        .selectExpr("*", "CAST(NULL AS array<long>) AS hashes")
        .schema
    )
    return input_df.mapInArrow(hash_batches, schema)


def _explode_passes(hashed: DataFrame, prefix_bits: int) -> DataFrame:
    """Explode to one row per node and `pass`, with the full hash (`bits`) and its prefix (`leading`)."""
    projections = hashed.selectExpr(
        "* EXCEPT (hashes)", "posexplode(hashes) AS (pass, bits)"
    )
    return projections.withColumn(
        "leading", F.shiftright("bits", _HASH_BITS - prefix_bits)
    )


def _assign_hot_groups(projections: DataFrame) -> DataFrame:
    """Assign a hot group (`crowd`) to each `node` in a bucket larger than a block. This only affects work partitioning.

    A node's weight is the total size of its oversized buckets, so the highest-weight nodes are central among their
    near duplicates. Each node is assigned to the highest-weight node with which it shares an oversized bucket.
    """
    hot_buckets = (
        projections.groupBy(*_BUCKET).count().filter(F.col("count") > BLOCK_ROWS)
    )
    members = stage(
        skew_aware_join(projections.drop("bits"), hot_buckets, _BUCKET), "crowded"
    )
    weights = members.groupBy("node").agg(F.sum("count").alias("weight"))
    centres = (
        members.join(weights, "node")
        .groupBy(*_BUCKET)
        .agg(F.max(F.struct("weight", "node")).alias("centre"))
    )
    return (
        skew_aware_join(members, centres, _BUCKET)
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("crowd"))
    )


def _positions_in_passes(projections: DataFrame, window: int) -> DataFrame:
    """Compute per-pass sort positions for `_find_similarity_edges`. Hot groups are contiguous within a bucket."""
    ranked, _ = add_row_numbers(
        projections, [*_BUCKET, "crowd", "bits", "node"], "place"
    )
    group_bounds = _position_bounds(ranked, [*_BUCKET, "crowd"])
    bucket_bounds = group_bounds.groupBy(*_BUCKET).agg(
        F.min("low").alias("start"), F.max("high").alias("end")
    )
    oversized = skew_aware_join(
        group_bounds, bucket_bounds.filter(f"end - start > {window}"), _BUCKET
    )
    return skew_aware_join(ranked, oversized, [*_BUCKET, "crowd"], "left").selectExpr(
        "node",
        "coalesce(crowd, node) AS side",
        "pass",
        "place",
        f"greatest(least(place - {window}, start), 0) AS first",
        f"greatest(place + {window}, end) AS last",
        "IF(crowd IS NULL, place, least(place, low)) AS skip_from",
        "IF(crowd IS NULL, place, greatest(place, high)) AS skip_to",
    )


def _positions_in_hot_groups(hot_groups: DataFrame) -> DataFrame:
    """Compute sort positions that make `_find_similarity_edges` compare all pairs within each hot group."""
    ranked, _ = add_row_numbers(hot_groups, ["crowd", "node"], "place")
    return skew_aware_join(
        ranked, _position_bounds(ranked, ["crowd"]), ["crowd"]
    ).selectExpr(
        "node",
        "node AS side",
        "0 AS pass",
        "place",
        "low AS first",
        "high AS last",
        "place AS skip_from",
        "place AS skip_to",
    )


def _position_bounds(ranked: DataFrame, key: list[str]) -> DataFrame:
    return ranked.groupBy(*key).agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )


def _find_similarity_edges(
    vectors: DataFrame, positions: DataFrame, threshold: float
) -> DataFrame:
    """Group vectors into the block pairs that contain candidate matches, and compare each block pair.

    In each `pass`, a `node` has a sort position (`place`). Its candidates are the nodes with a different `side` at
    positions `first` to `last`. It has none from `skip_from` to `skip_to`, and is not shuffled to the blocks between.
    """
    pass_range = F.struct("pass", "place", "first", "last", "skip_from", "skip_to")
    sorted_ranges = F.sort_array(F.collect_list(pass_range))
    node_ranges = positions.groupBy("node").agg(
        F.min("side").alias("side"), sorted_ranges.alias("visits")
    )
    blocks_before = f"sequence(first DIV {BLOCK_ROWS}, skip_from DIV {BLOCK_ROWS})"
    blocks_after = f"sequence(skip_to DIV {BLOCK_ROWS}, last DIV {BLOCK_ROWS})"
    exploded = vectors.join(node_ranges, "node").selectExpr("*", "inline(visits)")
    blocks = exploded.selectExpr(
        *("node", "side", "copies", "label", "embedding", "pass"),
        "slice(visits.place, 1, pass + 1) AS places",
        "slice(visits.last, 1, pass + 1) AS lasts",
        f"place DIV {BLOCK_ROWS} AS own",
        f"explode(array_union({blocks_before}, {blocks_after})) AS other",
    )
    block_pairs = blocks.selectExpr(
        "* EXCEPT (other)",
        "size(embedding) AS width",
        "least(own, other) AS earlier",
        "greatest(own, other) AS later",
    ).groupBy("pass", "label", "width", "earlier", "later")
    return block_pairs.applyInArrow(
        lambda pair: _compare_blocks(pair, threshold),
        "node long, links long, lowest long",
    )


def _compare_blocks(rows: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node` with its count of `links` first found in this pass and its local root (`lowest`)."""
    normed = normalize_rows(to_matrix(rows["embedding"]))
    pos = to_matrix(rows["places"])
    ends = to_matrix(rows["lasts"])
    earlier, later = (
        np.flatnonzero(pc.equal(rows["own"], rows[block]))
        for block in ("earlier", "later")
    )
    matches = np.nonzero(normed[earlier] @ normed[later].T >= threshold)
    left = earlier[matches[0]]
    right = later[matches[1]]
    current_pass = rows["pass"][0].as_py()

    def is_in_window(src: np.ndarray, dst: np.ndarray, pass_idx: int) -> np.ndarray:
        return (pos[src, pass_idx] < pos[dst, pass_idx]) & (
            pos[dst, pass_idx] <= ends[src, pass_idx]
        )

    group_ids = rows["side"].to_numpy()
    is_new = is_in_window(left, right, current_pass) & (
        group_ids[left] != group_ids[right]
    )
    left, right = left[is_new], right[is_new]
    for pass_idx in range(current_pass):
        is_new = ~(
            is_in_window(left, right, pass_idx) | is_in_window(right, left, pass_idx)
        )
        left, right = left[is_new], right[is_new]

    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([left, right]),
        copies[np.concatenate([right, left])],
    )
    roots = nodes[label_components(len(rows), left, right)]
    return pa.table({"node": nodes, "links": link_counts, "lowest": roots}).filter(
        link_counts > 0
    )
