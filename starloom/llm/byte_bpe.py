"""Batch encoding with a byte-level BPE tokenizer, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.batches import (
    binary_array,
    flatten_binary,
    list_array,
    flatten_lists,
    lengths_to_offsets,
)
from starloom.llm.words import SPACE, distinct_chunks

REMEMBERED_WORDS = 1_500_000

_WORDS_PER_CALL = 256
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError if the tokenizer's output for a word may depend on the surrounding text."""
    config = json.loads(tokenizer_json)
    pre_tok = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
        and not pre_tok["add_prefix_space"]
    )
    spans_words = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if (
        not is_plain
        or spans_words
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that does not normalize, truncate, pad or strip text"
        )


def _may_end_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that could be the final byte of a whitespace character."""
    mask = data <= SPACE
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    mask[non_ascii_idx] = _IS_MULTIBYTE_SPACE_BYTE[data[non_ascii_idx - 1]]
    return mask


class WordwiseEncoder:
    """Caching encoder that produces the same token IDs as encoding whole texts without adding special tokens.

    A byte-level BPE tokenizer always splits before a space that follows a non-whitespace character. Texts are split
    into words at those positions, and the token IDs of up to REMEMBERED_WORDS words are cached across calls.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their offsets. Nulls are treated as empty."""
        data, bounds = flatten_binary(texts)
        words, word_idx, offsets = distinct_chunks(
            data, bounds, (data == SPACE) & ~np.roll(_may_end_whitespace(data), 1)
        )
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1, np.int32)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        ids_by_word = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if len(ids_by_word) <= REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids_by_word,
            )
        ids, word_offsets = flatten_lists(ids_by_word.take(cache_idx[word_idx]))
        return ids, word_offsets[offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words that the tokenizer will split again are encoded as one string."""
        data, bounds = flatten_binary(words)
        inner_bounds = bounds[1:-1]
        is_split = np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        is_split[1:-1] |= (data[inner_bounds] != SPACE) | _may_end_whitespace(data)[
            inner_bounds - 1
        ]
        is_split[-1] = True
        texts = binary_array(data, bounds[is_split]).cast(pa.string()).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *(np.array(text_ids, np.uint32) for text_ids in encoded),
            ]
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )
