"""Score document quality with a weighted k-nearest-neighbours vote over labelled examples.

Each text is a bag of hashed terms: words, word shapes and shape bigrams. The shapes distinguish menus, all-caps text
and repeated words from prose in any language. Latent semantic analysis (Deerwester et al., 1990), fitted on the
labelled texts, reduces the TF-IDF weighted terms to a low-dimensional vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    derive_columns,
    list_array,
    flatten_lists,
    lengths_to_offsets,
)
from starloom.llm.tables import deduplicate_by_doc_id, stage
from starloom.llm.vectors import normalize_rows
from starloom.llm.words import (
    combine_fingerprints,
    mix64,
    split_words,
    word_fingerprints,
)
from starloom.operators.balance import repartition_if_needed

_TERMS_PER_KIND = 512
_NUM_TERM_KINDS = 3
_TERMS = _NUM_TERM_KINDS * _TERMS_PER_KIND
_BLOCK_ROWS = 256
_POWER_ITERATIONS = 8
# Cosine similarities within this tolerance count as ties, to absorb rounding error.
_TIE_TOLERANCE = 1e-6

# Maps each byte to its shape: letters and digits map to their character class, and symbols map to themselves.
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[0x80:] = ord("a")
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """IDF term weights, LSA components, and the unit vector and label of each training example."""

    term_weights: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 48,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_examples` documents are sampled by id hash. This bounds the data collected to the driver and the size
    of the broadcast model (under 4 MB by default). Null ids and other label values are ignored. For duplicate ids, the
    labels are averaged and the lexicographically greatest text is used.
    """
    mean_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_df = mean_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    # Downsample first so that few rows are shuffled for the global limit, regardless of the number of tasks.
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    modulus = max(matched_df.count() // (2 * max_examples), 1)
    sample_df = stage(
        matched_df.filter(id_hash % modulus == 0)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples),
        "examples",
    )
    texts = deduplicate_by_doc_id(
        documents.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    )
    counts_df = derive_columns(
        texts,
        F.col("text"),
        "terms array<short>, counts array<float>",
        lambda: _sparse_counts,
    )
    table = counts_df.drop("text").toArrow().sort_by("doc_id")

    counts, (terms, offsets) = np.zeros(
        (len(table), _TERMS), np.float32
    ), flatten_lists(table["terms"])
    counts[np.repeat(np.arange(len(table)), np.diff(offsets)), terms] = flatten_lists(
        table["counts"]
    )[0]
    idf = (
        1 + np.log((1 + len(table)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tf_idf = _apply_tf_idf(counts, idf)
    components = _top_singular_vectors(tf_idf, min(dimensions, len(table)), seed)
    examples = normalize_rows(tf_idf @ components)
    return QualityModel(
        idf, components.astype(np.float64), examples, table["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    sharpness: float = 8,
    threshold: float = 0.3,
) -> DataFrame:
    """Add `score`, the weighted mean label of the nearest examples, and `predicted`, 1 if `score` >= `threshold`.

    Votes are weighted by cosine similarity ** `sharpness`, so a few close examples of a rare kind outweigh distant ones.

    The score depends only on a row's full `text`, so duplicates get the same score. Examples tied with the last of the
    `neighbours` also vote. A null or blank text scores 0. Any other text with no similar examples gets the mean label,
    or 0.5 if the model has no examples. The new columns overwrite any with the same names, other columns pass through,
    and empty input yields empty output.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = QualityModel(*model_bc.value)
        return [
            np.concatenate(
                [
                    _knn_scores(local_model, block, neighbours, sharpness)
                    for block in _blocks(texts)
                ]
            )
        ]

    scored_df = derive_columns(
        repartition_if_needed(documents),
        F.col("text"),
        "score double",
        lambda: score_batch,
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _top_singular_vectors(
    matrix: np.ndarray, n_components: int, seed: int
) -> np.ndarray:
    """Return an orthonormal basis of the top right singular vectors using subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], n_components), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis


def _knn_scores(
    model: QualityModel, counts: np.ndarray, neighbours: int, sharpness: float
) -> np.ndarray:
    """Score a block of texts using their exact cosine similarity to every example."""
    has_words = counts.any(axis=1)
    if not len(model.labels):
        return 0.5 * has_words
    similarities = (
        normalize_rows(_apply_tf_idf(counts, model.term_weights) @ model.directions)
        @ model.examples.T
    )
    kth = max(len(model.labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
    )
    rows, cols = np.nonzero(similarities >= cutoffs[:, None])
    weights = similarities[rows, cols] ** sharpness
    total, positive = (
        np.bincount(rows, votes, len(counts))
        for votes in (weights, weights * model.labels[cols])
    )
    return np.divide(
        positive, total, out=model.labels.mean() * has_words, where=total > 0
    ).round(9)


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        _term_counts(texts.slice(start, _BLOCK_ROWS))
        for start in range(0, len(texts), _BLOCK_ROWS)
    )


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed terms in each text: words, word shapes and shape bigrams."""
    words = split_words(texts)
    fingerprints = word_fingerprints(words)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    has_previous = np.diff(text_idx, prepend=-1) == 0
    is_repeat = has_previous & (fingerprints == np.roll(fingerprints, 1))
    shape_codes = (
        _CHAR_SHAPE_TABLE[words.data[words.starts]] << 8
        | _CHAR_SHAPE_TABLE[words.data[words.ends - 1]]
    ) << 1 | is_repeat
    word_shapes = combine_fingerprints(
        shape_codes, np.frexp(words.ends - words.starts)[1]
    )
    shape_bigrams = mix64(shape_codes << 17 | np.roll(shape_codes, 1) * has_previous)
    hashes_by_kind = fingerprints, word_shapes, shape_bigrams
    flat_indices = (
        text_idx * _TERMS_PER_KIND + (hashes % _TERMS_PER_KIND).astype(np.int64)
        for hashes in hashes_by_kind
    )
    counts = [
        np.bincount(idx, minlength=len(texts) * _TERMS_PER_KIND).reshape(len(texts), -1)
        for idx in flat_indices
    ]
    return np.hstack(counts, dtype=np.float32)


def _sparse_counts(texts: pa.Array) -> list[pa.Array]:
    terms, counts = [], []
    for block in _blocks(texts):
        offsets = lengths_to_offsets(np.count_nonzero(block, axis=1))
        terms.append(list_array(np.nonzero(block)[1].astype(np.int16), offsets))
        counts.append(list_array(block[block > 0], offsets))
    return [pa.concat_arrays(terms), pa.concat_arrays(counts)]


def _apply_tf_idf(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Apply square-root TF scaling, IDF weighting and L2 row normalization, all in place."""
    np.sqrt(counts, out=counts)
    counts *= term_weights
    counts /= np.sqrt(np.maximum(np.vecdot(counts, counts), 1))[:, None]
    return counts
