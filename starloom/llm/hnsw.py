"""Hierarchical navigable small world (HNSW) graph for inner-product search within one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical Navigable Small
World Graphs", 2018. Searches are vectorized across queries, and nodes are inserted in batches.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.batches import lengths_to_offsets, concat_ranges

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


class HnswGraph:
    """HNSW graph with adjacency lists stored in the flat array `neighbours`; node i's lists start at `offsets[i]`.

    Each node has 2 * `degree` slots for the bottom layer, then `degree` for each higher layer it belongs to. Unused
    slots hold NO_NODE.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        offsets: np.ndarray,
        degree: int,
    ) -> None:
        self.neighbours = neighbours
        self.offsets = offsets
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._degree = degree
        self._levels = np.diff(offsets) // degree - 2

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int, seed: int) -> HnswGraph:
        """Build a graph from `vectors`, inserting nodes by descending level and in random order within a level."""
        levels = np.random.default_rng(seed).exponential(
            1 / np.log(degree), len(vectors)
        )
        offsets = lengths_to_offsets((levels.astype(np.int64) + 2) * degree)
        graph = cls(vectors, np.full(offsets[-1], NO_NODE, np.int32), offsets, degree)
        order, n_inserted = np.argsort(-levels), 1
        while n_inserted < len(order):
            batch = order[n_inserted : n_inserted + min(n_inserted, _INSERT_BATCH_SIZE)]
            graph._insert(batch, order[0], beam)
            n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, sorted by descending score and padded with NO_NODE."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = np.full((len(queries), 1), self._levels.argmax())
        for layer in range(self._levels.max(), -1, -1):
            nearest, _ = self._search_layer(
                queries, nearest, layer, min(self._degree, beam) if layer else beam
            )
        return nearest

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self._degree if layer else 0
        return self.offsets[nodes][..., None] + np.arange(
            first_slot, (layer + 2) * self._degree
        )

    def _search_layer(
        self, queries: np.ndarray, starts: np.ndarray, layer: int, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search from `starts` until the top `beam` nodes of each query have all been expanded."""
        nodes = np.full((len(queries), beam), NO_NODE)
        nodes[:, : starts.shape[1]] = starts[:, :beam]
        # The extra column is a sentinel, indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(self._vectors) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        pending = nodes != NO_NODE
        scores = self._scores(queries, nodes, pending)
        while len(active := np.flatnonzero(pending.any(axis=1))):
            candidates, is_new = [], []
            for _ in range(_EXPANDED_PER_STEP):
                best = pending[active].argmax(axis=1)
                neighbours = self.neighbours[self._slots(nodes[active, best], layer)]
                pending[active, best] = False
                is_new.append(~visited[active[:, None], neighbours])
                visited[active[:, None], neighbours] = True
                candidates.append(np.where(is_new[-1], neighbours, NO_NODE))
            candidates = np.hstack(candidates)
            is_new = np.hstack(is_new)
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates, is_new)]
            )
            order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            scores[active] = np.take_along_axis(merged_scores, order, axis=1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), order, axis=1
            )
            pending[active] = np.take_along_axis(
                np.hstack([pending[active], is_new]), order, axis=1
            )
        return nodes, scores

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        products = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(mask, products, np.float32(-np.inf))

    def _insert(self, batch: np.ndarray, entry_point: int, beam: int) -> None:
        nearest = np.full((len(batch), 1), entry_point)
        for layer in range(self._levels[entry_point], -1, -1):
            in_layer = self._levels[batch] >= layer
            layer_beam = beam if in_layer.any() else min(self._degree, beam)
            nearest, scores = self._search_layer(
                self._vectors[batch], nearest, layer, layer_beam
            )
            if len(new_nodes := batch[in_layer]):
                # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
                is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
                batch_scores = np.where(
                    is_earlier,
                    self._vectors[new_nodes] @ self._vectors[new_nodes].T,
                    -np.inf,
                )
                candidates = np.hstack(
                    [nearest[in_layer], np.where(is_earlier, new_nodes, NO_NODE)]
                )
                slots = self._slots(new_nodes, layer)
                selected = self._select(
                    candidates,
                    np.hstack([scores[in_layer], batch_scores]),
                    slots.shape[1],
                    beam,
                )
                self.neighbours[slots] = selected
                self._link_back(new_nodes, selected, layer)

    def _link_back(
        self, new_nodes: np.ndarray, selected: np.ndarray, layer: int
    ) -> None:
        """Add reverse edges from the selected neighbours to the new nodes, pruning adjacency lists with `_select`."""
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        targets, starts, counts = np.unique(
            selected[rows, columns][order], return_index=True, return_counts=True
        )
        sources = new_nodes[rows[order]]
        widths = 2 ** np.ceil(np.log2(counts)).astype(np.int64)
        for width in np.unique(widths):
            mask = widths == width
            incoming = np.full((mask.sum(), width), NO_NODE)
            incoming[np.arange(width) < counts[mask, None]] = sources[
                concat_ranges(starts[mask], counts[mask])
            ]
            slots = self._slots(targets[mask], layer)
            candidates = np.hstack([self.neighbours[slots], incoming])
            scores = self._scores(
                self._vectors[targets[mask]], candidates, candidates != NO_NODE
            )
            self.neighbours[slots] = self._select(
                candidates, scores, slots.shape[1], candidates.shape[1]
            )

    def _select(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        count: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected neighbour.

        This heuristic from the paper preserves edges between clusters. The best pruned candidates fill any free slots.
        """
        order = np.argsort(-scores, axis=1, kind="stable")[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self._vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )
