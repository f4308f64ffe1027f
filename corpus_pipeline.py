"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables. All stages but the
last preserve the input columns. See each stage's operator for how it handles null or empty text, duplicate rows and
empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.jobs import (
    PIECE_FILE,
    balance_sources,
    corpus_quality_model,
    tokenizer_file,
)
from starloom.llm.pieces import encode_pieces
from starloom.llm.pii.redaction import redact_personal_data
from starloom.llm.quality import score_quality
from starloom.llm.tables import read, stage


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus a `row` struct that protects the original row from name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are classified as low quality by their labelled nearest neighbours."""
    scored = score_quality(
        _with_row_struct(docs, "text"), corpus_quality_model(spark, sf_dir)
    )
    return scored.filter("predicted = 1").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group and all rows with a null id."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changes. No rows are dropped."""
    redacted = redact_personal_data(_with_row_struct(docs, "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("IF(text <=> row.text, row.n_chars, length(text))")
        )
    return redacted.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source towards its target share, then shuffle. Repeated rows keep their `doc_id`."""
    return balance_sources(_with_row_struct(docs, "doc_id", "text", "source")).select(
        "row.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids and best alternative segmentations. No rows are dropped."""
    return encode_pieces(docs, tokenizer_file(PIECE_FILE)).drop("text")


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
