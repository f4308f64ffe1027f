"""End-to-end tests for the corpus pipeline stages. The injected email address is synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.jobs import PIECE_FILE, tokenizer_file
from starloom.llm.pieces import decode_pieces
from starloom.llm.tables import read, stage

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "predicted",
    "component_id",
    "pii_spans",
    "copy",
    "shuffle_key",
    "rate",
]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = read(spark, sample_dir, "documents")
    labels_df = read(spark, sample_dir, "labels")
    high_quality_df = sample_df.join(
        labels_df.filter("quality = 1"), "doc_id", "left_semi"
    )
    high_quality_df = high_quality_df.filter(
        "n_chars > 2000 AND text NOT RLIKE '[0-9]'"
    )
    first, second, third = (
        row.text for row in high_quality_df.orderBy("doc_id").take(3)
    )
    texts = [
        first,
        first,
        f"{first} more",
        f"{second} kim@example.org",
        third * 50,
        "BUY!! NOW!! " * 99,
        "",
        None,
    ]
    rows = [
        (doc_id, text, None, None if doc_id else "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents_df = spark.createDataFrame(
        [*rows, rows[4]], sample_df.schema
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))

    input_dtypes = documents_df.dtypes
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stage(transform(spark, documents_df, sample_dir), name)
        stage_outputs.append(sorted(documents_df.collect()))
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert [row.doc_id for row in filtered] == [0, 1, 2, 3, 4, 4]
    assert [row.doc_id for row in deduplicated] == [0, 3, 4]
    assert [(row.text, row.n_chars) for row in redacted] == [
        (t, len(t)) for t in (first, f"{second} [EMAIL]", third * 50)
    ]
    assert mixed and set(mixed) <= set(redacted)
    decoded_df = decode_pieces(documents_df, tokenizer_file(PIECE_FILE)).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, decoded_df.collect())) == [
        (row.doc_id, row.text) for row in mixed
    ]
    assert all(row[name] == "mine" for row in encoded for name in CONFLICTING_COLUMNS)


def test_pipeline_filters_deduplicates_and_redacts_sample_corpus(spark, sample_dir):
    result_df = decode_pieces(
        corpus_pipeline.run(spark, sample_dir), tokenizer_file(PIECE_FILE)
    )
    labelled_df = result_df.join(read(spark, sample_dir, "labels"), "doc_id", "left")
    rows = labelled_df.select("doc_id", "text", "quality").collect()
    assert len(rows) > 600 and not any("@" in row.text for row in rows)
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert sum(row.quality == 0 for row in rows) <= 0.01 * len(rows)


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        read(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
