"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import batch_by_weight
from starloom.operators.components import components_of_edges

EDGES_PER_TASK = 500_000


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `size` - 1 with the smallest node in their component, given the edges `left`-`right`."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def compute_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest connected node), omitting the component roots themselves.

    `links` is a materialized edge table with two long columns. Each task first contracts its edges to star graphs, so
    the distributed algorithm needs few iterations, and often none.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batches in batch_by_weight(batches, len, EDGES_PER_TASK):
            endpoints = np.stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                ]
            )
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            roots = nodes[label_components(len(nodes), *local_ids.reshape(2, -1))]
            yield pa.record_batch(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

    coalesced = links.coalesce(links.count() // EDGES_PER_TASK + 1)
    return components_of_edges(
        coalesced.mapInArrow(contract_to_stars, "high long, low long")
    )
