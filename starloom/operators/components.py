"""Connected components of nodes that are linked by shared tokens.

Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of edges never grows, a long chain converges in roughly
O(log n) iterations, and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join
from starloom.workspace import materialize


def connected_components(node_tokens: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's smallest node. That node itself is omitted.

    `node_tokens` has the columns `node` and `token`, and is read twice. Nodes that share a non-null token are connected.
    """
    node_tokens = node_tokens.filter("token IS NOT NULL")
    # Linking a token's nodes to the smallest one connects them with n - 1 edges instead of all pairs.
    min_nodes = node_tokens.groupBy("token").agg(F.min("node").alias("low"))
    edges = (
        skew_aware_join(node_tokens, min_nodes, ["token"])
        .filter("node != low")
        .selectExpr("node AS high", "low")
        .distinct()
    )
    return components_of_edges(edges)


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` from an edge list, with each edge from a node `high` to a smaller node `low`."""
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high AS node", "low AS component")


def _lowest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's lowest neighbour, if it has a lower one."""
    joined = skew_aware_join(edges, _lowest_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its lower neighbours, to the lowest of them."""
    joined = skew_aware_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star's root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()
