"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import occurrences
from starloom.llm.jobs import repeated_passage_report
from starloom.llm.substrings import remove_repeated_passages, repeated_windows
from starloom.llm.tables import read
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
    split_on_whitespace,
)


def doc_ids_by_window(
    texts: dict[int, str | None], length: int
) -> dict[tuple, set[int]]:
    window_index = defaultdict(set)
    for doc_id, text in texts.items():
        words = split_on_whitespace(text)
        for start in range(len(words) - length + 1):
            window_index[tuple(words[start : start + length])].add(doc_id)
    return window_index


def expected_deduplicated_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    window_index = doc_ids_by_window(texts, window)
    deduplicated = {}
    for doc_id, text in texts.items():
        words, duplicate_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if min(window_index[tuple(words[start : start + window])]) < doc_id:
                duplicate_positions.update(range(start, start + window))
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def make_corpus_with_repeats(window: int) -> dict[int, str | None]:
    rng = random.Random(window)
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, 5 * window)
    ]
    word_lists = [
        random_words(rng, rng.randrange(30))
        + rng.choice(passages)
        + random_words(rng, rng.randrange(3))
        for _ in range(40)
    ]
    word_lists += [
        replace_random_words(rng, passages[-1] + passages[1], 2) for _ in range(10)
    ]
    word_lists += [
        random_words(rng, 2 * window) * 3,
        ["again"] * 4 * window,
        ["again"] * window,
        [w.upper() for w in passages[-1]],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-50, 2**40), len(texts)), texts))


@pytest.mark.parametrize("window", [1, 7, 50])
def test_removes_only_windows_seen_in_earlier_documents(spark, window):
    texts = make_corpus_with_repeats(window)
    rows = remove_repeated_passages(
        make_documents(spark, texts.items()), window
    ).collect()
    assert {
        row.doc_id: split_on_whitespace(row.text) for row in rows
    } == expected_deduplicated_words(texts, window)
    for row in rows:
        words = split_on_whitespace(texts[row.doc_id])
        removed_positions = {
            pos for start, end in row.removed_spans for pos in range(start, end)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert split_on_whitespace(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]


def test_window_length_doubles_until_no_repeats_remain(spark):
    texts = make_corpus_with_repeats(8)
    levels = list(repeated_windows(make_documents(spark, texts.items()), 8))
    assert [length for length, _ in levels] == [4, 8, 16, 32]
    for length, level in levels:
        expected_ids = set().union(
            *(ids for ids in doc_ids_by_window(texts, length).values() if len(ids) > 1)
        )
        assert {row.doc_id for row in level.holders().collect()} == expected_ids


def test_multi_pass_bucket_shuffle_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(occurrences, "FAN_OUT", 3)
    monkeypatch.setattr(occurrences, "BUCKET_OCCURRENCES", 60)
    texts = make_corpus_with_repeats(7)
    rows = remove_repeated_passages(make_documents(spark, texts.items()), 7).collect()
    assert {
        row.doc_id: split_on_whitespace(row.text) for row in rows
    } == expected_deduplicated_words(texts, 7)


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    long_text = " ".join(random_words(random.Random(1), 600_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, "a"),
        (2, "z " + long_text),
        (None, long_text),
        (3, "x" * 2_000_000),
    ]
    documents = make_documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("N_WORDS", "bounds", "rest")}
    )
    cleaned = remove_repeated_passages(documents)
    actual = cleaned.select(
        "doc_id", F.length("text"), "n_words", "n_removed", "bounds", "rest"
    ).orderBy("doc_id")
    assert [tuple(row) for row in actual.collect()] == [
        (None, len(long_text), 600_000, 0, "mine", "mine"),
        (1, len(long_text), 600_000, 0, "mine", "mine"),
        (2, 2, 600_001, 600_000, "mine", "mine"),
        (3, 2_000_000, 1, 0, "mine", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(
            make_documents(spark, []), measure_longest=True
        ).collect()
        == []
    )


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    texts = dict(
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = expected_deduplicated_words(texts, 50)
    rows = repeated_passage_report(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.kept_sha256
            == hashlib.sha256(" ".join(expected[row.doc_id]).encode()).hexdigest()
        )
        assert (
            row.n_words
            == len(split_on_whitespace(texts[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.longest_repeat >= 50 or not row.n_removed
