"""Tests that Poisson resampling reaches the target source proportions, with copy counts matching the inverse CDF."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing
from starloom.llm.jobs import mixed_corpus
from starloom.llm.mixing import mix_sources, source_rates
from tests.llm.made_up import uses_python_workers

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' WHEN id < 21000 THEN NULL END"
    return spark.range(21_000).selectExpr(
        "id AS doc_id",
        "repeat('x', IF(id < 16000, 1, 4)) AS text",
        f"{source_expr} source",
    )


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def collect_source_rates(documents_df, *args, **kwargs) -> dict:
    return {
        row.source: row.rate
        for row in source_rates(documents_df, *args, **kwargs).collect()
    }


def test_rates_reflect_weights_temperature_epochs_and_sizes(documents):
    weights = {"web": 2, None: 1, "absent": 5}
    assert collect_source_rates(documents, weights, epochs=2) == pytest.approx(
        {"web": 1.75, "books": 0, None: 14}
    )
    assert collect_source_rates(documents, temperature=2) == pytest.approx(
        {"web": 0.75, "books": 1.5, None: 3}
    )
    assert collect_source_rates(documents, size=F.length("text")) == pytest.approx(
        {"web": 0.9, "books": 0.9, None: 1.8}
    )
    with pytest.raises(ValueError, match="negative"):
        source_rates(documents, {"web": -1})


@pytest.mark.parametrize("broadcast", [0, mixing.BROADCAST_PROBABILITIES])
def test_full_output_and_prefix_match_target_proportions(
    documents, monkeypatch, broadcast
):
    monkeypatch.setattr(mixing, "BROADCAST_PROBABILITIES", broadcast)
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    rows = mix_sources(documents, source_rates(documents, weights)).collect()
    assert len(rows) == pytest.approx(21_000, rel=0.03)
    for subset in (rows, rows[:3000]):
        proportions = {
            source: n_rows / len(subset)
            for source, n_rows in Counter(row.source for row in subset).items()
        }
        assert proportions == pytest.approx(weights, abs=0.03)
    assert (
        rows
        == mix_sources(
            documents.repartition(7), source_rates(documents, weights)
        ).collect()
    )


@pytest.mark.parametrize(("rate", "size"), [(0.01, 2000), (2.5, 2000), (2500.0, 10)])
def test_copy_counts_match_poisson_inverse_cdf(spark, documents, rate, size):
    subset_df = documents.filter(F.col("doc_id") < size)
    rates_df = spark.createDataFrame([("web", rate)], ["source", "rate"])
    hashes = subset_df.select(
        "doc_id", F.xxhash64(F.lit(5), "doc_id", "text")
    ).collect()
    expected_counts = {
        doc_id: poisson_quantile(rate, row_hash % 2**64 / 2**64)
        for doc_id, row_hash in hashes
    }
    copies = mix_sources(subset_df, rates_df, seed=5).select("doc_id", "copy").collect()
    assert sorted(map(tuple, copies)) == [
        (doc_id, copy)
        for doc_id in range(size)
        for copy in range(expected_counts[doc_id])
    ]


def test_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 1_000_000, "a"),
        (3, "same", "b"),
        (3, "same", "b"),
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["rate", "row", "COPY"], F.lit("mine"))
    )
    mixed_df = mix_sources(
        documents_df, source_rates(documents_df, temperature=1, epochs=12)
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "rate",
        "row",
        "copy",
        "shuffle_key",
    ]
    actual = mixed_df.collect()
    assert {tuple(row)[:5] for row in actual} == {
        (*row, "mine", "mine") for row in rows
    }
    assert set(Counter(row["copy"] for row in actual if row.doc_id == 3).values()) == {
        2
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty_df, source_rates(empty_df)).collect() == []


def test_mixes_sample_corpus_without_python_workers(spark, sample_dir):
    mixed_df = mixed_corpus(spark, sample_dir)
    assert mixed_df.count() == pytest.approx(1000, rel=0.1) and not uses_python_workers(
        mixed_df
    )
