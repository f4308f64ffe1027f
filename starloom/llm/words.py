"""Vectorized word splitting and fingerprinting of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.batches import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

SPACE = 0x20


class Words(NamedTuple):
    """Words in a text batch. Word i is `data[starts[i]:ends[i]]`; text t has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, text_offsets = flatten_binary(texts)
    in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of fingerprints into a single fingerprint."""
    return mix64(
        left.astype(np.uint64, copy=False) * _GAMMA
        + right.astype(np.uint64, copy=False)
    )


def word_fingerprints(words: Words) -> np.ndarray:
    """Compute a 64-bit fingerprint over all bytes of each word."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_view[np.repeat(words.starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        combine_fingerprints(remaining, blocks), lengths_to_offsets(block_counts)[:-1]
    )


def window_fingerprints(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Compute the fingerprint of every full sliding window of `length` words."""
    if length == 1:
        return fingerprints
    halves = window_fingerprints(fingerprints, (length + 1) // 2)
    shift = length // 2
    return combine_fingerprints(halves[:-shift], halves[shift:])


def distinct_chunks(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged in `split_mask` and dictionary-encode the chunks to avoid repeated work.

    Returns the distinct chunks, the dictionary index of each chunk in text order, and the offsets of the texts in
    that index array.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, chunk_offsets).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )
