"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

The lattice has a node at every byte boundary and an edge for every piece that matches the bytes between two nodes. The
Viterbi forward pass computes the best path score to each node. These scores are an exact heuristic for a backward A*
search, which therefore yields complete paths in score order (Soong and Huang, 1991; Kudo, 2018).

Pieces never cross word boundaries, so the forward pass runs once per distinct word, vectorized across words. The n
best paths through a text differ from the best path only in the n - 1 words whose second-best path has the smallest
loss, so A* searches only those words.
"""

from __future__ import annotations

from bisect import insort_left
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import (
    flatten_binary,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
)
from starloom.llm.words import SPACE, distinct_chunks

# Bytes of word data per forward pass. A pass needs about 100 times this much memory.
_PASS_BYTES = 2**17
# Each fallback byte of an out-of-vocabulary character scores this far below the worst normal piece.
_FALLBACK_PENALTY = 10.0
# Scores are quantized to this step so that sums are exact and ties do not depend on summation order.
_SCORE_STEP = 2.0**-20


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return quantized log probabilities. Unigram scores are used directly; BPE ranks are converted by Zipf's law."""
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return (scores / _SCORE_STEP).round() * _SCORE_STEP


class Vocabulary:
    """A model's pieces as UTF-8 bytes, indexed by a trie. The word boundary marker is stored as a plain space."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        pieces = [
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        self.ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        is_lossless = processor.normalize("A  ﬁ\n") == "▁A▁▁ﬁ\n" and all(
            processor.is_byte(self.byte_ids.tolist())
        )
        if not is_lossless or any(b" " in piece.lstrip(b" ") for piece in self.ids):
            raise ValueError(
                "the model must have byte fallback, split at white space, and not normalize text"
            )

        self.scores = np.array(processor.get_score(ids))
        self.scores[is_normal] = _log_probabilities(self.scores[is_normal])
        self.scores[self.byte_ids] = self.scores.min() - _FALLBACK_PENALTY
        surfaces = {piece_id: piece for piece, piece_id in self.ids.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.longest = max(map(len, self.ids))

        # Each trie state is a prefix of some piece, keyed by its parent state and its last byte.
        prefixes = dict.fromkeys(
            piece[:length] for piece in self.ids for length in range(1, len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [256 * states.get(prefix[:-1], -1) + prefix[-1] for prefix in prefixes]
        )
        self._piece_of_state = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def edges(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return edge starts, ends and piece ids for the words delimited by `bounds`, plus a byte fallback mask."""
        is_char_start = data & 0xC0 != 0x80
        starts = np.flatnonzero(is_char_start).astype(np.int32)
        char_widths = np.diff(starts, append=len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        width_by_byte = np.repeat(char_widths.astype(np.uint8), char_widths)
        has_piece = np.zeros(len(data), bool)
        edge_batches = []
        states = np.full(len(starts), -1)
        for length in range(1, self.longest + 1):
            states = self._steps.get_indexer(256 * states + data[starts + (length - 1)])
            starts = starts[states >= 0]
            states = states[states >= 0]
            piece_ids = self._piece_of_state[states]
            match_starts = starts[piece_ids >= 0]
            edge_batches.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            has_piece[match_starts[width_by_byte[match_starts] == length]] = True
            can_extend = ~is_boundary[starts + length]
            starts = starts[can_extend]
            states = states[can_extend]
        needs_fallback = ~np.repeat(has_piece[is_char_start], char_widths)
        fallback_starts = np.flatnonzero(needs_fallback).astype(np.int32)
        edge_batches.append(
            (fallback_starts, fallback_starts + 1, self.byte_ids[data[fallback_starts]])
        )
        return (
            *(np.concatenate(column) for column in zip(*edge_batches)),
            needs_fallback,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Control ids are skipped; a null list or element yields null."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            list_array(self._surfaces.take(ids.flatten()), lengths_to_offsets(lengths)),
            b"",
        )
        stripped = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), stripped, None)


class AlternativePath(NamedTuple):
    """A path stored as its score loss against the best path and the piece ids of each word that differs."""

    loss: float
    words: dict[int, list[int]]


def _forward_pass(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's best piece ids and second-best path loss, and each byte's Viterbi score and fallback flag."""
    data, bounds = flatten_binary(words)
    starts, ends, piece_ids, needs_fallback = vocabulary.edges(data, bounds)
    lengths = np.diff(bounds)
    depth = concat_ranges(np.zeros_like(lengths), lengths).astype(
        np.min_scalar_type(lengths.max(initial=0))
    )
    order = np.argsort(depth[ends - 1], kind="stable")
    starts = np.where(depth[starts] > 0, starts, 0)[order]
    ends = ends[order]
    piece_ids = piece_ids[order]

    forward = np.full(len(data) + 1, -np.inf)
    path_scores = vocabulary.scores[piece_ids]
    forward[0] = 0
    for start, stop in find_run_bounds(depth[ends - 1]):
        path_scores[start:stop] += forward[starts[start:stop]]
        np.maximum.at(forward, ends[start:stop], path_scores[start:stop])

    # A node's incoming edges are ordered by length, so ties go to the longest piece.
    losses = np.subtract(forward[ends], path_scores, out=path_scores)
    best_edge = np.zeros(len(forward), np.int64)
    optimal_edges = np.flatnonzero(losses == 0)
    np.maximum.at(best_edge, ends[optimal_edges], optimal_edges)
    losses[best_edge[1:]] = np.inf
    second_edge_loss = np.full(len(forward), np.inf)
    np.minimum.at(second_edge_loss, ends, losses)

    on_path = np.zeros(len(forward), bool)
    nodes = bounds[1:]
    backpointers = starts[best_edge[1:]]
    while len(nodes):
        on_path[nodes] = True
        nodes = backpointers[nodes - 1]
        nodes = nodes[nodes > 0]
    path = np.flatnonzero(on_path)
    offsets = np.searchsorted(path, bounds, side="right")
    second_losses = np.minimum.reduceat(second_edge_loss[path], offsets[:-1])
    return (
        list_array(piece_ids[best_edge[path]], offsets),
        second_losses,
        forward[1:],
        needs_fallback,
    )


class WordLattices:
    """Forward pass results for a batch of words. Node i follows byte i - 1; all words start at node 0 with score 0."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, bounds = flatten_binary(words)
        batches = [
            words[start:stop]
            for start, stop in find_run_bounds(bounds[:-1] // _PASS_BYTES)
        ] or [words]
        best_pieces, *other_outputs = zip(
            *(_forward_pass(vocabulary, batch) for batch in batches)
        )
        self.second_losses, forward, needs_fallback = map(np.concatenate, other_outputs)
        forward = np.insert(forward, 0, 0)
        self.best_pieces = pa.concat_arrays(best_pieces)
        self.best_scores = forward[bounds[1:]]
        self._vocabulary = vocabulary
        self._data = data.tobytes()
        self._bounds, self._forward, self._needs_fallback = map(
            memoryview, (bounds, forward, needs_fallback)
        )
        self._scores = memoryview(vocabulary.scores)

    def search(self, word_ids: list[int], n_best: int) -> list[AlternativePath]:
        """Return the `n_best` best paths through a sequence of words, best first, using backward A* search.

        Each hypothesis is a path suffix. The heuristic is exact, so its loss equals that of its best completion, and
        the agenda can be pruned to the number of paths still needed. Ties go to the most recently added hypothesis.
        """
        agenda = [(0.0, len(word_ids), 0, None)]
        paths = []
        edge_cache = {}
        while agenda and len(paths) < n_best:
            loss, word_idx, node, suffix = agenda.pop(0)
            if not node and not word_idx:
                paths.append((loss, _suffix_to_word_pieces(suffix, len(word_ids))))
                continue
            if not node:
                word_idx, node = word_idx - 1, self._bounds[word_ids[word_idx - 1] + 1]
            if node not in edge_cache:
                edge_cache[node] = self._edges_into(
                    node, self._bounds[word_ids[word_idx]]
                )
            for delta, start, piece_id in edge_cache[node]:
                insort_left(
                    agenda,
                    (loss + delta, word_idx, start, (word_idx, piece_id, suffix)),
                    key=itemgetter(0),
                )
            del agenda[n_best - len(paths) :]
        best = paths[0][1]
        return [
            AlternativePath(
                loss, {i: ids for i, ids in enumerate(path) if ids != best[i]}
            )
            for loss, path in paths
        ]

    def _edges_into(self, node: int, word_start: int) -> list[tuple[float, int, int]]:
        """Return the loss, start node and piece id of each incoming edge of `node`, shortest first."""
        vocabulary = self._vocabulary
        forward = self._forward
        edges = []
        for start in range(
            node - 1, max(word_start, node - vocabulary.longest) - 1, -1
        ):
            piece_id = vocabulary.ids.get(self._data[start:node])
            if start == node - 1 and self._needs_fallback[start]:
                piece_id = int(vocabulary.byte_ids[self._data[start]])
            if piece_id is not None:
                start_node = start if start > word_start else 0
                edges.append(
                    (
                        forward[node] - (forward[start_node] + self._scores[piece_id]),
                        start_node,
                        piece_id,
                    )
                )
        return edges


def _suffix_to_word_pieces(suffix: tuple | None, word_count: int) -> list[list[int]]:
    word_pieces = [[] for _ in range(word_count)]
    while suffix:
        word_idx, piece_id, suffix = suffix
        word_pieces[word_idx].append(piece_id)
    return word_pieces


def segment(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> tuple[pa.ListArray, list[list[dict]]]:
    """Return each text's best piece ids and its `n_best` best segmentations, as a `score` and `edits` to those ids."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, bounds = flatten_binary(prefixed)
    words, word_ids, offsets = distinct_chunks(
        data, bounds, (data == SPACE) & (np.roll(data, 1) != SPACE)
    )
    lattices = WordLattices(vocabulary, words)
    ids, id_offsets = flatten_lists(lattices.best_pieces.take(word_ids))
    scores = lattices.best_scores[word_ids]
    second_losses = lattices.second_losses[word_ids]

    segmentations = []
    id_bounds = memoryview(id_offsets)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        candidates = (
            np.sort(np.argsort(second_losses[start:stop], kind="stable")[: n_best - 1])
            + start
        )
        best_score = float(scores[start:stop].sum())
        spans = [
            (id_bounds[i] - id_bounds[start], id_bounds[i + 1] - id_bounds[start])
            for i in candidates.tolist()
        ]
        segmentations.append(
            [
                {
                    "score": best_score - loss,
                    "edits": [
                        (*spans[i], piece_ids) for i, piece_ids in changed.items()
                    ],
                }
                for loss, changed in lattices.search(
                    word_ids[candidates].tolist(), n_best
                )
            ]
        )
    return list_array(ids, id_offsets[offsets]), segmentations
