"""Test n-best segmentation against brute-force enumeration, and decoding against the SentencePiece library."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.jobs import PIECE_FILE, piece_segmentations, tokenizer_file
from starloom.llm.piece_lattice import Vocabulary, segment
from starloom.llm.pieces import apply_edits, decode_pieces, encode_pieces
from starloom.llm.tables import read
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_words


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file(PIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def all_segmentations(
    processor: SentencePieceProcessor, normalized: str
) -> Iterator[tuple[int, ...]]:
    if not normalized:
        yield ()
    for length in range(1, len(normalized) + 1):
        head = [processor.piece_to_id(normalized[:length])]
        if head == [processor.unk_id()] and length == 1:
            head = processor.piece_to_id(
                [f"<0x{byte:02X}>" for byte in normalized[0].encode()]
            )
        if head != [processor.unk_id()]:
            yield from (
                (*head, *tail)
                for tail in all_segmentations(processor, normalized[length:])
            )


@pytest.mark.parametrize("count", [1, 2, 4, 30])
def test_n_best_search_matches_brute_force(library, model_file, count):
    rng = random.Random(count)
    vocabulary = Vocabulary(Path(model_file).read_bytes())
    fragments = [" ", " ", " a", " in", "the", "er", "é", "\n", "🦦", "梦", "==", "1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(150)]
    best_ids, segmentations = segment(vocabulary, pa.array(texts), count)
    for text, ids, n_best in zip(texts, best_ids.to_pylist(), segmentations):
        path_scores = {
            path: vocabulary.scores[list(path)].sum()
            for path in all_segmentations(library, library.normalize(text))
        }
        paths = [list(ids) for _ in n_best]
        for path, segmentation in zip(paths, n_best):
            for start, end, pieces in reversed(segmentation["edits"]):
                path[start:end] = pieces
        assert paths[0] == ids and len(set(map(tuple, paths))) == len(paths)
        scores = [segmentation["score"] for segmentation in n_best]
        assert (
            scores
            == [path_scores[tuple(path)] for path in paths]
            == sorted(path_scores.values(), reverse=True)[:count]
        )


def test_segmentations_of_edge_case_and_long_texts_round_trip(
    spark, library, model_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        " ".join(random_words(random.Random(1), 50_000)),
        "ab" * 10_000,
    ]
    documents = make_documents(spark, enumerate(texts)).withColumns(
        {"Piece_Ids": F.lit("mine"), "edits": F.lit("mine")}
    )
    encoded = encode_pieces(documents, model_file, n_best=3)
    assert encoded.columns == [
        "doc_id",
        "text",
        "edits",
        "piece_ids",
        "segmentations",
        "decodes_exactly",
    ]
    exploded = encoded.withColumn("one", F.explode("segmentations"))
    edited = exploded.select(
        "doc_id",
        "decodes_exactly",
        apply_edits(exploded.piece_ids, exploded.one.edits).alias("piece_ids"),
    )
    rows = decode_pieces(edited, model_file).collect()
    # Null and empty texts have one segmentation each; the two whitespace-only texts have only two each.
    assert Counter(row.doc_id for row in rows) == dict(
        enumerate([1, 1, 2, 2] + [3] * (len(texts) - 4))
    )
    for row in rows:
        assert row.decodes_exactly and row.text == library.decode(row.piece_ids) == (
            texts[row.doc_id] or ""
        )


def test_segmentation_of_common_words_matches_sentencepiece(library, model_file):
    text = "The loader writes all records of the day into one table, and then checks the result."
    best_ids, _ = segment(
        Vocabulary(Path(model_file).read_bytes()), pa.array([text]), 1
    )
    assert best_ids.to_pylist() == [library.encode(text)]


def test_decodes_externally_encoded_ids(spark, library, model_file):
    id_lists = [
        library.encode("Hello  wörld\n", add_bos=True, add_eos=True),
        None,
        [],
        [library.piece_to_id("<0xE2>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "piece_ids array<int>")
    assert [row.text for row in decode_pieces(df, model_file).collect()] == [
        "Hello  wörld\n",
        None,
        "",
        "\ufffd",
    ]


def test_empty_input_returns_no_rows(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_sample_corpus_round_trips(spark, sample_dir, library):
    texts = dict(
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert {
        row.doc_id: library.decode(row.piece_ids)
        for row in piece_segmentations(spark, sample_dir).collect()
    } == texts
