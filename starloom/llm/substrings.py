"""Cross-document substring deduplication using prefix doubling.

A window can be a duplicate only if both of its halves are, so only the first level scans the text. Each later level
pairs a document's remaining windows into windows of twice the length, fingerprints each from the fingerprints of its
halves (Karp, Miller and Rosenberg, 1972), and keeps those that are still duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    binary_array,
    flatten_binary,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    split_batch,
)
from starloom.llm.occurrences import LATER, SharedOccurrences, build_occurrences
from starloom.llm.tables import deduplicate_by_doc_id, columns_except, quoted
from starloom.llm.words import (
    combine_fingerprints,
    split_words,
    window_fingerprints,
    word_fingerprints,
)

_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans", "longest_repeat")


def repeated_windows(
    documents: DataFrame, window: int
) -> Iterator[tuple[int, SharedOccurrences]]:
    """Yield each level's window length and the windows shared by at least two documents, until none remain.

    Lengths are in words: half of `window` (rounded up), then `window`, then doubling at each level. Each occurrence is
    tagged with its word offset. Document ids must be unique. Levels are computed lazily.
    """
    length = (window + 1) // 2
    level = SharedOccurrences.among_texts(
        documents, partial(_window_occurrences, length=length)
    )
    while level.count:
        yield length, level
        next_length = window if length < window else 2 * length
        level = level.refine(partial(_extend_windows, shift=next_length - length))
        length = next_length


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, measure_longest: bool = False
) -> DataFrame:
    """Remove from each `text` every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalization. Removing a word also
    removes its trailing whitespace. Windows are matched against the original input, so the earliest copy is preserved,
    as are passages repeated only within one document. Adds or overwrites these columns:

    - `n_words` and `n_removed`: the input word count and the number of words removed.
    - `removed_spans`: `start` and exclusive `end` of each removed passage, as word offsets.
    - `longest_repeat` (only with `measure_longest`): the window length of the last level, starting at `window`, at
      which the document shared a window with any other, or 0. Its longest shared passage is less than twice that
      length. Without `measure_longest`, doubling stops at `window`.

    A null text stays null and has no words. Rows with a null id are left unchanged and never count as an earlier copy.
    For duplicate ids, only the row with the greatest text is kept. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    documents = deduplicate_by_doc_id(documents)
    empty_df = documents.sparkSession.range(0).selectExpr("id AS doc_id")
    spans = empty_df.withColumn("bounds", F.lit(None).cast("array<int>"))
    matches_by_level = [empty_df.withColumn("length", F.lit(0))]
    for length, level in repeated_windows(documents, window):
        if length >= window:
            matches_by_level.append(level.holders().withColumn("length", F.lit(length)))
        if length == window:
            spans = level.by_document(
                partial(_covered_spans, window=window), "doc_id long, bounds array<int>"
            )
            if not measure_longest:
                break

    passthrough_columns = columns_except(documents, ["doc_id", "text", *_ADDED_COLUMNS])
    matches = spans.withColumn("longest", F.lit(0))
    if measure_longest:
        max_lengths = (
            reduce(DataFrame.union, matches_by_level)
            .groupBy("doc_id")
            .agg(F.max("length").alias("longest"))
        )
        matches = max_lengths.join(spans, "doc_id", "left")
    passthrough_struct = F.struct("doc_id", *map(quoted, passthrough_columns)).alias(
        "rest"
    )
    annotated = documents.select("doc_id", "text", passthrough_struct).join(
        matches, "doc_id", "left"
    )
    annotated = annotated.selectExpr(
        "text", "0L AS n_words", "bounds", "longest", "rest"
    )
    starts_sql = "filter(bounds, (bound, at) -> at % 2 = 0)"
    spans_sql = f"transform({starts_sql}, (start, at) -> named_struct('start', start, 'end', bounds[2 * at + 1]))"
    return (
        annotated.mapInArrow(_remove_spans, annotated.schema.toNullable())
        .withColumn("removed_spans", F.expr(f"coalesce({spans_sql}, array())"))
        .selectExpr(
            "rest.*",
            "text",
            "n_words",
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "removed_spans",
            *(
                ["CAST(coalesce(longest, 0) AS long) AS longest_repeat"]
                if measure_longest
                else []
            ),
        )
    )


def _window_occurrences(
    doc_ids: np.ndarray, texts: pa.Array, length: int
) -> np.ndarray:
    words = split_words(texts)
    counts = np.maximum(words.counts - length + 1, 0)
    fingerprints = window_fingerprints(word_fingerprints(words), length)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    return build_occurrences(
        fingerprints,
        np.repeat(doc_ids, counts),
        concat_ranges(np.zeros_like(counts), counts),
    )


def _sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows sorted by document and position, and their sort keys (document index in the high 32 bits)."""
    sort_keys = (np.unique(windows["doc_id"], return_inverse=True)[1] << 32) + windows[
        "tag"
    ]
    order = np.argsort(sort_keys)
    return windows[order], sort_keys[order]


def _extend_windows(windows: np.ndarray, shift: int) -> np.ndarray:
    """Extend windows by `shift` words, keeping only those with both halves in `windows`."""
    windows, positions = _sort_by_position(windows)
    right_indices = np.minimum(
        np.searchsorted(positions, positions + shift), len(positions) - 1
    )
    has_right_half = positions[right_indices] == positions + shift
    left = windows[has_right_half]
    right = windows["fingerprint"][right_indices[has_right_half]]
    return build_occurrences(
        combine_fingerprints(left["fingerprint"], right), left["doc_id"], left["tag"]
    )


def _covered_spans(windows: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge windows seen in an earlier document into spans, as alternating start and end offsets per document."""
    windows, positions = _sort_by_position(windows[windows["status"] == LATER])
    is_span_start = np.ones(len(positions), bool)
    is_span_start[1:] = np.diff(positions) > window
    bounds = np.column_stack(
        [
            windows["tag"][is_span_start],
            windows["tag"][np.roll(is_span_start, -1)] + window,
        ]
    )
    doc_ids, counts = np.unique(windows["doc_id"][is_span_start], return_counts=True)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "bounds": list_array(bounds.ravel(), lengths_to_offsets(2 * counts)),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the first two columns with the text minus the spans in `bounds`, and the original word count."""
    for batch in batches:
        for chunk in split_batch(batch, "text"):
            words, (_, text_offsets) = split_words(chunk["text"]), flatten_binary(
                chunk["text"]
            )
            bounds, offsets = flatten_lists(chunk["bounds"])
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            word_starts = np.append(words.starts, len(words.data))
            byte_bounds = np.minimum(
                word_starts[words.offsets[row_indices] + bounds],
                text_offsets[row_indices + 1],
            )
            run_lengths = np.diff(byte_bounds, prepend=0, append=len(words.data))
            retained_bytes = words.data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            texts = binary_array(
                retained_bytes,
                text_offsets - lengths_to_offsets(run_lengths[1::2])[offsets // 2],
            ).view(pa.string())
            texts = texts.take(
                pa.array(
                    np.arange(len(chunk)), mask=chunk["text"].is_null().to_numpy(False)
                )
            )
            yield pa.record_batch(
                [texts, words.counts, *chunk.columns[2:]], names=chunk.schema.names
            )
