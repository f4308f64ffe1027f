"""T-occurrence search over the inverted index of one shard of sets.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches",
2008). A set similar to the query appears in at least T of the query's posting lists. Excluding the L longest lists,
it must still appear in T - L of the short ones, which are merged with a heap. Only candidates that reach this count
are looked up in the long lists.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# The paper's coefficient for merge cost versus probe cost, in L = T / (MU * log(longest list) + 1).
_MU = 0.0085
_PARITY_BITS = 2048


def required_overlap(size: int, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum intersection size for sets of these sizes to reach a Jaccard similarity of `percent`."""
    return -(-percent * (size + other_sizes) // (100 + percent))


def _parities(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash bucket, set if the bucket holds an odd number of tokens."""
    return np.packbits(
        np.bincount(tokens % _PARITY_BITS, minlength=_PARITY_BITS) & 1
    ).view(np.uint64)


class InvertedIndex:
    """Index of sets numbered from 0, built from their full `sizes` and the tokens they may share with other sets."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> None:
        self._sizes = sizes.astype(np.int64)
        self._percent = percent
        self._listed = np.array([len(tokens) for tokens in sets])
        self._parities = np.stack([_parities(tokens) for tokens in sets])
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # Encode each posting as list ID * number of sets + set ID, so that one sorted array holds all posting lists.
        self._entries = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self._listed)
        )
        self._starts = np.searchsorted(
            self._entries, np.arange(len(self._tokens) + 1) * len(sets)
        )
        self._members = memoryview(self._entries % len(sets))

    def similar(
        self, tokens: np.ndarray, size: int, is_eligible: np.ndarray, groups: np.ndarray
    ) -> dict[int, float]:
        """Return Jaccard similarity by set ID for eligible sets that match the query, at most one per group."""
        min_overlap = required_overlap(size, self._sizes, self._percent)
        candidates = np.flatnonzero(
            is_eligible & (np.minimum(self._listed, len(tokens)) >= min_overlap)
        )
        # Each differing parity bit implies at least one token in the symmetric difference of the two sets.
        hamming = np.bitwise_count(self._parities[candidates] ^ _parities(tokens)).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            self._listed[candidates] + len(tokens) - hamming
            >= 2 * min_overlap[candidates]
        ]
        if not len(candidates):
            return {}
        min_count = int(min_overlap[candidates].min())
        list_ids = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        list_ids = list_ids[self._tokens[list_ids] == tokens]
        if len(list_ids) < min_count:
            return {}

        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        n_long = min(
            int(min_count / (_MU * math.log2(lengths.max()) + 1)), min_count - 1
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
        )
        candidate_flags = bytearray(len(min_overlap))
        is_candidate = np.frombuffer(candidate_flags, bool)
        is_candidate[candidates] = True
        matches = {}
        for set_id, count in self._merge_skip(
            short_lists, min_count - n_long, candidate_flags
        ):
            if (overlap := count + self._probe(long_lists, set_id)) >= min_overlap[
                set_id
            ]:
                matches[set_id] = overlap / (size + self._sizes[set_id] - overlap)
                is_candidate[groups == groups[set_id]] = False
        return matches

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count the given posting lists that contain `set_id`, using one binary search per list."""
        entries = list_ids * len(self._sizes) + set_id
        return np.count_nonzero(
            self._entries.take(np.searchsorted(self._entries, entries), mode="clip")
            == entries
        )

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, is_candidate: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) for each candidate that appears in at least `min_count` of the posting lists.

        The caller may clear flags in `is_candidate` during iteration.
        """
        postings = self._members
        pending = list(
            zip(self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist())
        )
        heap: list[tuple[int, int, int]] = []
        target = is_candidate.find(1)
        while target >= 0:
            while heap and heap[0][0] < target:
                pending.append(heapq.heappop(heap)[1:])
            for cursor, end in pending:
                if (cursor := bisect_left(postings, target, cursor, end)) < end:
                    heapq.heappush(heap, (postings[cursor], cursor, end))
            if len(heap) < min_count:
                return
            # Skip ahead: no set ID below the `min_count`-th smallest list head can appear in enough lists.
            smallest = heap[0][0]
            pending = [heapq.heappop(heap)[1:] for _ in range(min_count - 1)]
            target = heap[0][0]
            if target == smallest and is_candidate[target]:
                while heap and heap[0][0] == target:
                    pending.append(heapq.heappop(heap)[1:])
                yield target, len(pending)
                target += 1
            target = is_candidate.find(1, target)
