"""Test that token files contain exactly the tokenizer's IDs, in corpus order."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import byte_bpe, stream_vbyte
from starloom.llm.jobs import BPE_FILE, token_file_index, tokenizer_file
from starloom.llm.tables import read
from starloom.llm.token_files import (
    parse_token_file,
    read_token_files,
    write_token_files,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, random_words


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stream_vbyte_layout_matches_spec():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tobytes() == bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0])


@pytest.mark.parametrize("count", [0, 1, 4, 1003])
def test_stream_vbyte_round_trips(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 32, count)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values), count).tolist()
        == values.tolist()
    )


@pytest.mark.parametrize("remembered", [0, 10_000])
def test_wordwise_encoding_matches_full_text_encoding(monkeypatch, ids_of, remembered):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", remembered)
    rng = random.Random(1)
    encoder = byte_bpe.WordwiseEncoder(
        Path(tokenizer_file(BPE_FILE)).read_text("utf-8")
    )
    fragments = [
        *"     \n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000ab1.'sàé梦",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)
        ] + EDGE_CASE_TEXTS
        for batch in (texts, texts[:5], [None]):
            ids, offsets = encoder.encode(pa.array(batch, pa.string()))
            assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
                ids_of(text) for text in batch
            ]


def test_token_files_store_all_rows_in_order_and_rank_ids_by_frequency(
    spark, tmp_path, ids_of
):
    long_text = " ".join(random_words(random.Random(2), 100_000))
    rows = [
        (None, "unnamed"),
        (-7, long_text),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents = make_documents(spark, reversed(rows)).withColumns(
        {"start": F.lit("mine"), "tie": F.lit(1)}
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        documents, tokenizer_file(BPE_FILE), str(output_dir), end_id=50256
    )

    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in stored] == [
        (key, [*ids_of(text), 50256]) for key, text in rows
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    rank_counts = Counter(
        rank
        for path in output_dir.glob("*.svb")
        for rank in parse_token_file(path.read_bytes())[2].tolist()
    )
    assert [rank_counts[rank] for rank in range(len(rank_counts))] == sorted(
        rank_counts.values(), reverse=True
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents, tokenizer_file(BPE_FILE), str(output_dir))


def test_rejects_incomplete_output_and_empty_input_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        make_documents(spark, []), tokenizer_file(BPE_FILE), str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            make_documents(spark, []),
            tokenizer_file("word_bpe_49k.json"),
            str(tmp_path),
        )


def test_sample_corpus_index_matches_reference(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_index(spark, sample_dir).collect())) == expected
