"""Find fingerprints shared by multiple documents, shuffling about ten bytes per occurrence.

A corpus has as many windows as words, so one Spark row per window would be several times larger than the text.
Occurrences are instead serialized into packets: one binary value per input slice and hash bucket. The bucket count
scales with the input, which keeps each bucket small enough for one task.

Hot fingerprints do not cause bucket skew. Within a slice, occurrences outside the lowest-id document containing a
fingerprint are already known to be duplicates, so they are partitioned by document instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import batch_by_weight, find_run_bounds, split_batch
from starloom.llm.tables import BATCH_BYTES, stage, total_text_bytes
from starloom.llm.words import mix64
from starloom.operators.balance import repartition_if_needed

BUCKET_OCCURRENCES = 700_000
# Maximum number of packets per slice. Larger bucket counts require multiple shuffles.
FAN_OUT = 8192

# Occurrence status so far: in no other document, shared only with larger ids, or shared with a smaller id.
ALONE, FIRST, LATER = 0, 1, 2

_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("doc_id", "<i8"), ("tag", "<i4"), ("status", "u1")]
)
_PACKET_SCHEMA = "bucket long, size long, payload binary"
_PACKETS_PER_BUCKET = 64


def build_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Build records of `fingerprint`, `doc_id`, `status` and `tag`, a caller-defined integer that is passed through."""
    records = np.zeros(len(fingerprints), _RECORD_DTYPE)
    records["fingerprint"], records["doc_id"], records["tag"] = (
        fingerprints,
        doc_ids,
        tags,
    )
    return records


@dataclass
class SharedOccurrences:
    """A materialized table of occurrences whose fingerprint appears in two or more documents.

    Packets are hash-partitioned by document into `buckets`. If that is None, each packet already contains all records
    for its documents.
    """

    packets: DataFrame
    buckets: int | None

    @classmethod
    def among_texts(
        cls, documents: DataFrame, extract: Callable[[np.ndarray, pa.Array], np.ndarray]
    ) -> SharedOccurrences:
        """Apply `extract` to ids and texts, and keep the shared occurrences. Rows with a null id are skipped."""
        texts = documents.selectExpr("CAST(doc_id AS long)", "text").where(
            "doc_id IS NOT NULL"
        )
        num_buckets = _bucket_count(texts, total_text_bytes(texts) // BATCH_BYTES)

        def build_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in split_batch(batch, "text"):
                    yield _pack(
                        _classify(
                            extract(
                                batch_slice["doc_id"].to_numpy(), batch_slice["text"]
                            )
                        ),
                        _shuffle_key,
                        num_buckets,
                    )

        # A record's bucket depends on its slice, so sort to keep slices deterministic across task retries.
        packets = (
            repartition_if_needed(texts)
            .sortWithinPartitions("doc_id")
            .mapInArrow(build_packets, _PACKET_SCHEMA)
        )
        # Materialize eagerly so the largest shuffle is freed before the next one takes up space.
        return cls(
            stage(_find_shared_occurrences(packets, num_buckets), "shared"), num_buckets
        )

    def refine(self, derive: Callable[[np.ndarray], np.ndarray]) -> SharedOccurrences:
        """Derive new occurrences and keep the shared ones. `derive` receives all of a document's records at once."""
        num_buckets = _bucket_count(self.packets, self.count // BUCKET_OCCURRENCES)
        packets = self.by_document(
            lambda records: _pack(
                _classify(derive(records)), _shuffle_key, num_buckets
            ),
            _PACKET_SCHEMA,
        )
        document_packets = _apply_per_bucket(
            _find_shared_occurrences(packets, num_buckets),
            _document_key,
            num_buckets,
            _pack_by_document,
            _PACKET_SCHEMA,
        )
        return SharedOccurrences(stage(document_packets, "shared"), None)

    def by_document(
        self, summarize: Callable[[np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `summarize` to bounded-size groups of records. A document is never split across groups."""
        if self.buckets is None:
            return self.packets.mapInArrow(
                lambda batches: map(summarize, _iter_record_chunks(batches)), schema
            )
        return _apply_per_bucket(
            self.packets, _document_key, self.buckets, summarize, schema
        )

    def holders(self) -> DataFrame:
        """Return the `doc_id` of every document with a shared occurrence."""
        return self.by_document(
            lambda records: pa.record_batch({"doc_id": pd.unique(records["doc_id"])}),
            "doc_id long",
        )

    @cached_property
    def count(self) -> int:
        """The number of occurrences."""
        return self.packets.agg(F.sum("size")).first()[0] or 0


def _find_shared_occurrences(packets: DataFrame, num_buckets: int) -> DataFrame:
    """Co-locate equal fingerprints, then re-bucket the shared occurrences by document."""

    def pack_shared(records: np.ndarray) -> pa.RecordBatch:
        return _pack(
            records[_classify(records)["status"] != ALONE], _document_key, num_buckets
        )

    return _apply_per_bucket(
        packets, _shuffle_key, num_buckets, pack_shared, _PACKET_SCHEMA
    )


def _bucket_count(df: DataFrame, full_buckets: int) -> int:
    return max(full_buckets + 1, df.sparkSession.sparkContext.defaultParallelism)


def _classify(records: np.ndarray) -> np.ndarray:
    """Update each record's status in place by comparing it with other records that have the same fingerprint.

    Statuses only increase, so it is safe to classify arbitrary subsets first.
    """
    group_ids, unique_fingerprints = pd.factorize(
        np.ascontiguousarray(records["fingerprint"])
    )
    doc_ids = np.ascontiguousarray(records["doc_id"])
    min_doc_ids = np.full(len(unique_fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_later = doc_ids > min_doc_ids[group_ids]
    min_doc_status = np.full(len(unique_fingerprints), ALONE, np.uint8)
    min_doc_status[group_ids[is_later]] = FIRST
    records["status"] = np.maximum(
        records["status"], np.where(is_later, LATER, min_doc_status[group_ids])
    )
    return records


def _document_key(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc_id"])


def _shuffle_key(records: np.ndarray) -> np.ndarray:
    return np.where(
        records["status"] == LATER, _document_key(records), records["fingerprint"]
    )


def _bucket_group_sizes(num_buckets: int) -> list[int]:
    """Return the number of buckets grouped together in each shuffle round. The last value is always 1."""
    group_sizes = [math.ceil(num_buckets / FAN_OUT)]
    while group_sizes[-1] > 1:
        group_sizes.append(math.ceil(group_sizes[-1] / FAN_OUT))
    return group_sizes


def _pack(
    records: np.ndarray, key: Callable, num_buckets: int, shuffle_round: int = 0
) -> pa.RecordBatch:
    """Serialize records into one packet per bucket, transposing bytes so that ids and tags compress well."""
    bucket_ids = (key(records) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    ) // _bucket_group_sizes(num_buckets)[shuffle_round]
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, record_bytes = bucket_ids[order], records.view(np.uint8).reshape(
        -1, _RECORD_DTYPE.itemsize
    ).take(order, axis=0)
    spans = find_run_bounds(bucket_ids)
    columns = {
        "bucket": pa.array([int(bucket_ids[start]) for start, _ in spans], pa.int64()),
        "size": pa.array([stop - start for start, stop in spans], pa.int64()),
        "payload": pa.array(
            [record_bytes[start:stop].T.tobytes() for start, stop in spans], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _pack_by_document(bucket: np.ndarray) -> pa.RecordBatch:
    return _pack(
        bucket, lambda records: mix64(_document_key(records)), _PACKETS_PER_BUCKET
    )


def _unpack(payloads: list[bytes]) -> np.ndarray:
    byte_matrices = [
        np.frombuffer(payload, np.uint8).reshape(_RECORD_DTYPE.itemsize, -1).T
        for payload in payloads
    ]
    record_bytes = np.empty(
        (sum(map(len, byte_matrices)), _RECORD_DTYPE.itemsize), np.uint8
    )
    return np.concatenate(byte_matrices, out=record_bytes).view(_RECORD_DTYPE).ravel()


def _iter_record_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize a task's packets in chunks of about `BUCKET_OCCURRENCES` records."""
    payloads = (payload.as_py() for batch in batches for payload in batch["payload"])
    return map(
        _unpack,
        batch_by_weight(payloads, len, BUCKET_OCCURRENCES * _RECORD_DTYPE.itemsize),
    )


def _apply_per_bucket(
    packets: DataFrame, key: Callable, num_buckets: int, func: Callable, schema: str
) -> DataFrame:
    """Shuffle packets partitioned by `key` to their final buckets, and apply `func` to each bucket's records."""

    def make_repacker(shuffle_round: int) -> Callable:
        return lambda batches: (
            _pack(records, key, num_buckets, shuffle_round)
            for records in _iter_record_chunks(batches)
        )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(_unpack(bucket["payload"].to_pylist()))])

    for shuffle_round in range(1, len(_bucket_group_sizes(num_buckets))):
        packets = (
            packets.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(make_repacker(shuffle_round), _PACKET_SCHEMA)
        )
    return packets.groupBy("bucket").applyInArrow(process_bucket, schema)
