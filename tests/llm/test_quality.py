"""Test the k-nearest-neighbour quality classifier on held-out documents and synthetic rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.jobs import corpus_quality_model, quality_scores
from starloom.llm.quality import fit_quality, score_quality
from starloom.llm.tables import read
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_words

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic prose at even indices and deliberately corrupted text at odd indices."""
    rng = random.Random(1)
    return [
        ("!! " if index % 2 else " ").join(random_words(rng, 60)) for index in range(80)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    return fit_quality(make_documents(spark, enumerate(texts)), labels)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_classifies_held_out_documents_accurately(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = quality_scores(spark, data_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.join(read(spark, data_dir, "labels"), "doc_id", "left").collect()
    assert len(rows) == read(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    read(spark, sample_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read(spark, sample_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    models = corpus_quality_model(spark, sample_dir), corpus_quality_model(
        spark, str(tmp_path)
    )
    assert all(np.array_equal(*field_pair) for field_pair in zip(*models))


def test_score_is_weighted_average_of_nearest_neighbour_labels(spark, texts, model):
    similarities = model.examples @ model.examples.T
    for row in score_quality(
        make_documents(spark, enumerate(texts)), model, neighbours=50, sharpness=2
    ).collect():
        nearest = np.argsort(-similarities[row.doc_id])[:50]
        expected = np.average(
            model.labels[nearest], weights=similarities[row.doc_id, nearest] ** 2
        )
        assert row.score == pytest.approx(expected, abs=1e-5)


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(
    spark, texts, model
):
    mostly_corrupted = texts[0] + f" {texts[1]}" * 10_000
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, texts[0], texts[0], mostly_corrupted]
    ]
    documents = make_documents(spark, rows).withColumns(
        {"Score": F.lit("mine"), "a.b": F.lit("mine")}
    )
    scored = score_quality(documents, model)
    assert scored.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    results = scored.collect()
    scores = {row.text: row.score for row in results}
    assert len(results) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in results
    )
    assert [scores[text] for text in (None, "", " ", mostly_corrupted, texts[0])] == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_fit_ignores_invalid_labels_and_respects_max_examples(spark, texts):
    documents = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (99, None)]
    )
    labels = spark.createDataFrame(
        [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (500, 1), (3, 0), (99, 0)],
        LABEL_SCHEMA,
    )
    assert fit_quality(documents, labels).labels.tolist() == [0.5, 0, 0]
    assert len(fit_quality(documents, labels, max_examples=2).examples) == 2


def test_handles_empty_inputs(spark):
    model = fit_quality(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert [
        row.score
        for row in score_quality(
            make_documents(spark, [(1, "a"), (2, "")]), model
        ).collect()
    ] == [0.5, 0]
