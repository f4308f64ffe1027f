"""Jobs that run each operator over a full corpus table with production settings.

`data_dir` contains Parquet tables named `<table>.parquet`: `documents`, `labels`, `embeddings` and `conversations`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chat import build_participant_examples
from starloom.llm.embedding_dedup import embedding_duplicates
from starloom.llm.jaccard import jaccard_groups
from starloom.llm.mixing import mix_sources, source_rates
from starloom.llm.neighbours import VectorIndex
from starloom.llm.pieces import encode_pieces
from starloom.llm.pii.candidates import KINDS
from starloom.llm.pii.redaction import find_personal_data
from starloom.llm.quality import QualityModel, fit_quality, score_quality
from starloom.llm.substrings import remove_repeated_passages
from starloom.llm.tables import read
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.workspace import new_folder

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of validated spans, plus all spans as `kind:start:end`."""

    def format_spans(column_name: str) -> Column:
        return F.expr(
            f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    with_spans = find_personal_data(_read_texts(spark, data_dir))
    return with_spans.withColumn(
        "validated", F.expr("filter(pii_spans, span -> span.validated)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(validated, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        F.sha2(format_spans("validated"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, holding out 20% for evaluation."""
    return fit_quality(
        _read_texts(spark, data_dir),
        read(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, its quality score, and whether the score passes the threshold."""
    scored = score_quality(
        _read_texts(spark, data_dir),
        corpus_quality_model(spark, data_dir),
        threshold=0.3,
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches (cosine >= 0.98), its group, and whether it is the representative."""
    return embedding_duplicates(read(spark, data_dir, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example with a loss mask for each participant in each conversation."""
    return build_participant_examples(read(spark, data_dir, "conversations"))


def balance_sources(documents: DataFrame) -> DataFrame:
    """Resample and shuffle so each source's share is proportional to the square root of its size.

    The expected total character count is unchanged.
    """
    return mix_sources(
        documents, source_rates(documents, temperature=2.0, size=F.length("text"))
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus in random order, upsampled or downsampled so that no source dominates."""
    return balance_sources(read(spark, data_dir, "documents"))


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids, its top four segmentations, and whether the ids decode back to its text."""
    return encode_pieces(
        _read_texts(spark, data_dir), tokenizer_file(PIECE_FILE, tokenizer_dir)
    ).drop("text")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts, a digest of the remaining words, and its longest repeat.

    A word is removed if it falls in a 50-word window that also occurs in an earlier document.
    """
    cleaned = remove_repeated_passages(
        _read_texts(spark, data_dir), window=50, measure_longest=True
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id connected to it by Jaccard similarity >= 0.8."""
    return jaccard_groups(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset, length and checksum."""
    output_dir = new_folder(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir),
        tokenizer_file(BPE_FILE, tokenizer_dir),
        output_dir,
        end_id=0,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
