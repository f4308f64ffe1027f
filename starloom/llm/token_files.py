"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so most take one byte in Stream
VByte. A folder contains `ranking.u32`, which maps ranks to token ids, and `tokens-<start>.svb` files, whose names sort
in corpus order. The ranking is written last and acts as the success marker. Token file layout (little-endian):

    header     "SVB1", then as int64: global token offset, document count, token count
    documents  per document: doc_id int64, token count uint32, doc_id null flag uint8
    control    one byte per four tokens
    data       one to four bytes per token
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.files import Folder
from starloom.llm import stream_vbyte
from starloom.llm.batches import (
    binary_array,
    flatten_binary,
    batch_by_weight,
    list_array,
    lengths_to_offsets,
    find_run_bounds,
    split_batch,
)
from starloom.llm.byte_bpe import WordwiseEncoder, require_byte_level
from starloom.llm.tables import prefer_small_batches, stage, total_text_bytes

# More text per task improves the hit rate of the encoder's word cache.
TASK_TEXT_BYTES = 128 * 2**20
# Files are encoded and decoded in memory, so roll over to a new file after this many tokens.
FILE_IDS = 4_000_000

_RANKING_FILE = "ranking.u32"
_MAGIC = b"SVB1"
_HEADER_DTYPE = np.dtype(
    [("magic", "S4"), ("start", "<i8"), ("documents", "<i8"), ("ids", "<i8")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("unnamed", "?")])


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Every row is written. A null or empty text produces only `end_id`. Null ids sort first, and duplicate ids are
    ordered by text hash. Other columns are ignored. Empty input produces a folder with no token files.
    `folder` must be a path or URI accessible to both Spark and PyArrow on every executor. File writes are atomic,
    and task retries are idempotent.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = Folder(spark, folder).uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    require_byte_level(tokenizer_json)
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size)

    encoded = stage(
        _encode_in_order(documents, tokenizer_json, end_id, id_dtype), "token-ids"
    )
    rank_to_id = _ids_by_frequency(encoded, vocab_size, id_dtype)
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    partition_sizes = sorted(encoded.groupBy("part").agg(F.sum("n_tokens")).collect())
    partition_offsets = dict(
        zip(
            (part for part, _ in partition_sizes),
            accumulate((size for _, size in partition_sizes), initial=0),
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch, "ids"))
        for chunk in map(
            pa.concat_batches,
            batch_by_weight(
                chunks, lambda rows: rows["n_tokens"].sum().as_py(), FILE_IDS
            ),
        ):
            starts = chunk["offset"].to_numpy() + [
                partition_offsets[part] for part in chunk["part"].to_pylist()
            ]
            for run_start, run_end in find_run_bounds(
                starts - lengths_to_offsets(chunk["n_tokens"].to_numpy())[:-1]
            ):
                rows, filename = (
                    chunk.slice(run_start, run_end - run_start),
                    f"tokens-{starts[run_start]:020d}.svb",
                )
                ranks = id_to_rank[flatten_binary(rows["ids"])[0].view(id_dtype)]
                _write_atomically(
                    folder_uri,
                    filename,
                    _serialize_token_file(rows, starts[run_start], ranks),
                )
                yield pa.record_batch({"name": [filename]})

    encoded.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    _write_atomically(folder_uri, _RANKING_FILE, rank_to_id.astype("<u4").tobytes())


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`, including the end id.

    With `packed`, `token_ids` is a single binary value of little-endian 32-bit integers instead of an array.
    """
    if not Folder(spark, folder).exists(_RANKING_FILE):
        raise FileNotFoundError(f"{folder} holds no complete token files")
    rank_to_id = np.frombuffer(Folder(spark, folder).read_bytes(_RANKING_FILE), "<u4")

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            start, doc_table, ranks = parse_token_file(content.as_py())
            ids = rank_to_id[ranks]
            offsets = lengths_to_offsets(doc_table["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    doc_table["doc_id"].copy(), mask=doc_table["unnamed"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": (
                    binary_array(ids, 4 * offsets)
                    if packed
                    else list_array(ids.view("<i4"), offsets)
                ),
            }
            yield from split_batch(pa.record_batch(columns), "token_ids")

    prefer_small_batches(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.svb")
        .load(folder)
        .select("content")
    )
    ids_type = "binary" if packed else "array<int>"
    return files.mapInArrow(
        parse_partition, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


def parse_token_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Parse a token file into its global token offset, document table and token ranks. Does not require Spark."""
    magic, start, document_count, token_count = np.frombuffer(
        content, _HEADER_DTYPE, 1
    )[0].item()
    if magic != _MAGIC:
        raise ValueError("not a token file")
    doc_table = np.frombuffer(
        content, _DOCUMENT_DTYPE, document_count, _HEADER_DTYPE.itemsize
    )
    payload = np.frombuffer(
        content, np.uint8, offset=_HEADER_DTYPE.itemsize + doc_table.nbytes
    )
    return (
        start,
        doc_table,
        stream_vbyte.decode(*np.split(payload, [(token_count + 3) // 4]), token_count),
    )


def _encode_in_order(
    documents: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each document into `ids`, with its range partition (`part`) and token `offset` within that partition."""
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, token_count = None, 0
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, "text")
        ):
            encoder = encoder or WordwiseEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "part": np.full(len(chunk), TaskContext.get().partitionId()),
                "offset": token_count + offsets[:-1],
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, id_dtype.itemsize * offsets),
            }
            token_count += len(ids)
            yield pa.record_batch(columns)

    texts = documents.selectExpr(
        "CAST(doc_id AS long)", "make_valid_utf8(text) AS text", "xxhash64(text) AS tie"
    )
    tasks_per_core = (
        total_text_bytes(documents) // (TASK_TEXT_BYTES * sc.defaultParallelism) + 1
    )
    partitioned_texts = texts.repartitionByRange(
        tasks_per_core * sc.defaultParallelism, "doc_id", "tie"
    )
    sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "tie").drop("tie")
    return sorted_texts.mapInArrow(
        encode_partition,
        "part long, offset long, doc_id long, n_tokens long, ids binary",
    )


def _ids_by_frequency(
    encoded: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all vocabulary ids sorted by descending corpus frequency, breaking ties by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, "ids")
        ):
            counts += np.bincount(
                flatten_binary(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_tokens, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.argsort(-counts, kind="stable")


def _serialize_token_file(
    batch: pa.RecordBatch, start: int, ranks: np.ndarray
) -> bytes:
    header = np.array((_MAGIC, start, len(batch), len(ranks)), _HEADER_DTYPE)
    doc_table = np.zeros(len(batch), _DOCUMENT_DTYPE)
    doc_table["doc_id"], doc_table["n_tokens"] = (
        batch["doc_id"].fill_null(0),
        batch["n_tokens"],
    )
    doc_table["unnamed"] = batch["doc_id"].is_null()
    return b"".join(
        section.tobytes()
        for section in (header, doc_table, *stream_vbyte.encode(ranks))
    )


def _write_atomically(folder_uri: str, filename: str, content: bytes) -> None:
    """Write to a uniquely named hidden temporary file, then rename it to `filename`."""
    if folder_uri.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        path = folder_uri.removeprefix("file:")
    else:
        filesystem, path = fs.FileSystem.from_uri(
            folder_uri.replace("s3a://", "s3://", 1)
        )
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{filename}")
