"""Tests for the shingle similarity join and its inverted index search against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import graph, jaccard
from starloom.llm.divide_skip import InvertedIndex
from starloom.llm.jaccard import drop_near_duplicates, jaccard_groups, similar_pairs
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents,
    replace_random_words,
    random_words,
    split_on_whitespace,
)


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def shingle_sets(texts: dict[int, str | None], length: int) -> dict[int, frozenset]:
    doc_shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - length + 1, 1) if words else 0)
        doc_shingles[doc_id] = frozenset(
            tuple(words[start : start + length]) for start in starts
        )
    return doc_shingles


def brute_force_groups(
    texts: dict[int, str | None], length: int, percent: int
) -> dict[int, tuple[int, int]]:
    doc_shingles = shingle_sets(texts, length)
    roots = reference_components(
        doc_shingles,
        (
            pair
            for pair in combinations(doc_shingles, 2)
            if is_similar(*map(doc_shingles.get, pair), percent)
        ),
    )
    return {
        doc_id: (len(doc_shingles[doc_id]), roots[doc_id]) for doc_id in doc_shingles
    }


def make_corpus_with_duplicates(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    base_words = random_words(rng, 150)
    footer = random_words(rng, 40)
    chain = [random_words(rng, 120)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    word_lists = [
        replace_random_words(rng, base_words, rng.randrange(6)) for _ in range(120)
    ] + chain
    word_lists += [random_words(rng, rng.randrange(12)) + footer for _ in range(60)]
    word_lists += [
        random_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(40)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["ÉA b", "Éa  B", "éa b", "a b c", "a b b c"]
    )
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


@pytest.mark.parametrize("percent", [10, 50, 80, 100])
def test_inverted_index_search_matches_brute_force(percent):
    rng = random.Random(percent)
    token_sets = [set(rng.sample(range(14), rng.randrange(1, 14))) for _ in range(150)]
    token_arrays = [np.array(sorted(tokens)) * 1024 for tokens in token_sets]
    index = InvertedIndex(
        token_arrays[:100],
        np.array([len(tokens) for tokens in token_sets[:100]]),
        percent,
    )
    for query, tokens in zip(token_sets, token_arrays):
        expected = [
            set_id
            for set_id in range(100)
            if is_similar(query, token_sets[set_id], percent)
        ]
        assert (
            list(index.similar(tokens, len(query), np.ones(100, bool), np.arange(100)))
            == expected
        )


@pytest.mark.parametrize(
    ("length", "percent", "shard"),
    [(5, 80, jaccard.SHARD_SHINGLES), (5, 80, 1500), (2, 60, 1)],
)
def test_groups_match_brute_force_for_any_shard_size(
    spark, monkeypatch, length, percent, shard
):
    monkeypatch.setattr(jaccard, "SHARD_SHINGLES", shard)
    texts = make_corpus_with_duplicates(shard)
    rows = jaccard_groups(
        make_documents(spark, texts.items()), length, percent
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in rows
    } == brute_force_groups(texts, length, percent)


def test_similar_pairs_include_all_links_between_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "SHARD_SHINGLES", 5000)
    texts = make_corpus_with_duplicates(seed=7)
    doc_shingles = shingle_sets(texts, 5)
    canonical_ids = {
        doc_shingles[doc_id]: doc_id for doc_id in sorted(doc_shingles, reverse=True)
    }
    expected = [
        (doc_id, canonical_ids[shingles], 1.0)
        for doc_id, shingles in doc_shingles.items()
        if shingles and canonical_ids[shingles] != doc_id
    ]
    for left, right in combinations(
        sorted(canonical_ids, key=canonical_ids.get, reverse=True), 2
    ):
        if is_similar(left, right, 80):
            expected.append(
                (
                    canonical_ids[left],
                    canonical_ids[right],
                    len(left & right) / len(left | right),
                )
            )
    assert sorted(
        map(tuple, similar_pairs(make_documents(spark, texts.items())).collect())
    ) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(random.Random(1), 104)
    second = random_words(random.Random(2), 104)
    rows = enumerate(
        " ".join(words) for words in (first, first[:84], second, second[:83])
    )
    groups = jaccard_groups(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in groups] == [
        (100, 0),
        (80, 0),
        (100, 2),
        (79, 3),
    ]


@pytest.fixture
def written(monkeypatch) -> Counter:
    """Count rows written per staging table name, and shrink shards so a few thousand documents span many of them."""
    row_counts = Counter()
    original_stage = jaccard.stage

    def stage_and_count(df, purpose):
        df = original_stage(df, purpose)
        row_counts[purpose] += df.count()
        return df

    monkeypatch.setattr(jaccard, "stage", stage_and_count)
    monkeypatch.setattr(jaccard, "SHARD_SHINGLES", 10_000)
    return row_counts


def test_templated_documents_just_below_threshold_need_no_shard_probes(spark, written):
    template = " ".join(random_words(random.Random(5), 104))
    texts = (
        template + "".join(f" {doc_id}-{i}" for i in range(13 + doc_id % 12))
        for doc_id in range(3000)
    )
    assert drop_near_duplicates(make_documents(spark, enumerate(texts))).count() == 3000
    assert (written["shards"], written["visitors"]) == (3000, 0)


def test_duplicate_group_spanning_many_shards_needs_few_probes_per_document(
    spark, written
):
    rng = random.Random(3)
    base_words = random_words(rng, 200)
    documents_df = make_documents(
        spark,
        [
            (doc_id, " ".join(replace_random_words(rng, base_words, 1)))
            for doc_id in range(3000)
        ],
    )
    assert [row.doc_id for row in drop_near_duplicates(documents_df).collect()] == [0]
    assert written["visitors"] < 5 * 3000 and written["links"] < 3000


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    long_text = " ".join(random_words(random.Random(1), 300_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, "a"),
        (2, "z " + long_text),
        (None, long_text),
        (3, None),
        (4, None),
    ]
    documents_df = make_documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("Component_Id", "node")}
    )
    groups = (
        jaccard_groups(documents_df)
        .select("doc_id", "component_id", "node")
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in groups] == [
        (None, None, "mine"),
        *(
            (doc_id, component_id, "mine")
            for doc_id, component_id in enumerate([1, 1, 3, 4], 1)
        ),
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        row.doc_id
        for row in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, 1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(make_documents(spark, [])).collect() == []


def test_components_match_reference_when_edges_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 50)
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    actual = dict(
        graph.compute_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in reference_components(range(300), edges).items()
        if node != root
    }
