"""Encode texts as SentencePiece ids with their n-best segmentations, and decode ids back to text.

A segmentation's score is the sum of its pieces' log probabilities. A unigram model stores these directly. A BPE model
only ranks its pieces, so their probabilities are taken as proportional to 1 / rank; the best path usually, but not
always, matches the result of applying the BPE merges in order.

Every segmentation decodes to exactly the original text, both here and in the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import derive_columns
from starloom.llm.piece_lattice import Vocabulary, segment
from starloom.operators.balance import repartition_if_needed

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_SEGMENTATIONS_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = """
    piece_ids array<int>,
    segmentations array<struct<score double, edits array<struct<start int, end int, piece_ids array<int>>>>>,
    decodes_exactly boolean
"""


def encode_pieces(documents: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Add the best segmentation of each full `text` as `piece_ids`, and the top `n_best` as `segmentations`.

    Segmentations are ordered best first. Each has a `score` and `edits` that replace `piece_ids[start:end]`; the first
    has no edits. Storing n of them therefore takes little more space than one, and `apply_edits` reconstructs the full
    ids. Ties are broken deterministically. A text with fewer than `n_best` segmentations returns all of them.
    `decodes_exactly` indicates whether decoding reproduced the text.

    A null or empty text has no ids and one segmentation with score 0. Every row is encoded, including duplicates. The
    new columns overwrite any with the same names, other columns pass through, and empty input yields empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def encode(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
        ids, segmentations = segment(vocabulary, texts, n_best)
        decodes_exactly = pc.equal(
            vocabulary.decode(ids), texts.fill_null("").cast(pa.binary())
        )
        return [ids, pa.array(segmentations, _SEGMENTATIONS_TYPE), decodes_exactly]

    return _derive_with_vocabulary(
        repartition_if_needed(documents),
        F.make_valid_utf8("text"),
        _ENCODED_SCHEMA,
        model_file,
        encode,
    )


def apply_edits(piece_ids: Column, edits: Column) -> Column:
    """Apply a segmentation's `edits` to `piece_ids` and return its full id sequence."""

    def splice(ids: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(ids, 1, edit.start),
            edit.piece_ids,
            F.slice(ids, edit.end + 1, F.size(ids)),
        )

    return F.aggregate(F.reverse(edits), piece_ids, splice)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `piece_ids` into `text`, overwriting any existing column of that name.

    Null ids yield null text, control ids are skipped, and invalid UTF-8 bytes become U+FFFD. An id outside the
    model's vocabulary raises an error.
    """
    decoded_df = _derive_with_vocabulary(
        df,
        F.col("piece_ids"),
        "text binary",
        model_file,
        lambda v, ids: [v.decode(ids)],
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _derive_with_vocabulary(
    df: DataFrame, source: Column, schema: str, model_file: str, compute: Callable
) -> DataFrame:
    """Derive columns using a vocabulary built once and broadcast. Its size depends only on the model (about 3 MB)."""
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(Vocabulary(Path(model_file).read_bytes()))
    )
    return derive_columns(
        df,
        source,
        schema,
        lambda: partial(compute, cloudpickle.loads(vocabulary_bc.value)),
    )
