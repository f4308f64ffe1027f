"""Exact clustering of documents by word-shingle similarity, using T-occurrence search in a sharded inverted index.

1. Discard shingles that occur in only one document, then prune documents with too few shared shingles.
2. Partition the remaining documents into bounded-size shards by their minimum shingle, which most similar documents
   share, salting hot keys. Search each shard for matches among its own documents. Identical sets are indexed once.
3. Probe other shards. Any set similar to a document appears in one of its shortest posting lists, so it probes only
   shards where those lists contain another component: first just the leading shard of each list, which connects a
   very large component at linear cost, and then all remaining shards.

A search skips documents already in the query's component, so n near-duplicates yield about n edges rather than
n squared. No edge that would merge two components is skipped. `similar_pairs` returns every edge instead.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    derive_columns,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.divide_skip import InvertedIndex
from starloom.llm.graph import compute_components
from starloom.llm.occurrences import SharedOccurrences, build_occurrences
from starloom.llm.tables import deduplicate_by_doc_id, columns_except, quoted, stage
from starloom.llm.words import (
    combine_fingerprints,
    split_words,
    window_fingerprints,
    word_fingerprints,
)
from starloom.operators.balance import skew_aware_join, repartition_if_needed

SHARD_SHINGLES = 500_000

# Fixed per-document cost when sizing shards, since every query is compared with a summary of each document.
_DOCUMENT_WEIGHT = 100
_SHARD_SCHEMA = (
    "doc_id long, size int, shingles array<long>, shard long, component long"
)
_EDGE_TYPE = pa.struct(
    {"high": pa.int64(), "low": pa.int64(), "similarity": pa.float64()}
)


def jaccard_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add `n_shingles` (the shingle set size) and `component_id` (the minimum `doc_id` in the connected component).

    Shingles are 64-bit fingerprints of the distinct `shingle_words`-word n-grams of `text`, with A-Z lowercased.
    A shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at least `percent`
    percent, and components follow edges transitively. The new columns replace existing columns of the same names.

    A null or blank text has an empty set and no edges. A row with a null id has no edges and a null component. For
    duplicate ids, only the row with the greatest text is kept. Empty input returns an empty result.
    """
    documents = deduplicate_by_doc_id(documents)
    duplicates = _find_duplicate_nodes(documents, shingle_words, percent).toDF(
        "doc_id", "component_id"
    )
    rows = repartition_if_needed(
        documents.select(*map(quoted, columns_except(documents, ["component_id"])))
    )
    with_sizes = derive_columns(
        rows,
        F.col("text"),
        "n_shingles long",
        lambda: partial(_shingle_set_sizes, length=shingle_words),
    )
    return with_sizes.join(duplicates, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the lowest-id document of each `jaccard_groups` component, plus rows with a null id, all unchanged."""
    documents = deduplicate_by_doc_id(documents)
    duplicates = _find_duplicate_nodes(documents, shingle_words, percent)
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["node"], "left_anti"
    )


def similar_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the edges defined by `jaccard_groups` as `doc_id`, a smaller `similar_id`, and their `similarity`.

    Documents with identical sets are paired only with the lowest id among them, which represents them in all other
    pairs. Output is quadratic in the size of a near-duplicate group; use `jaccard_groups` if only groups are needed.
    """
    exact_duplicates, sharded_sets = _distinct_sets(
        deduplicate_by_doc_id(documents), shingle_words, percent
    )
    candidates = stage(
        _cross_shard_candidates(
            stage(sharded_sets.withColumn("component", F.col("doc_id")), "shards"),
            percent,
        ),
        "open",
    )
    edges = _search_across_shards(
        candidates, _plan_shard_probes(candidates, percent, leaders_only=False), percent
    )
    return edges.union(exact_duplicates.withColumn("similarity", F.lit(1.0))).toDF(
        "doc_id", "similar_id", "similarity"
    )


def _distinct_sets(
    documents: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate shingle sets.

    Return each duplicate paired with its representative (`first`), and the representatives that may have a match,
    with their assigned `shard`.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    shared = SharedOccurrences.among_texts(
        documents, partial(_shingle_occurrences, length=shingle_words)
    )
    candidates = shared.by_document(
        partial(_candidate_sets, percent=percent),
        "doc_id long, size int, shingles array<long>",
    )
    # A set can equal another only if all of its shingles are shared.
    digest = "struct(shingles[0] AS head, xxhash64(shingles) AS whole, IF(size(shingles) < size, doc_id, NULL) AS own)"
    sets = stage(candidates.withColumn("digest", F.expr(digest)), "sets")
    distinct_sets = stage(
        sets.groupBy("digest", "size").agg(F.min("doc_id").alias("first")),
        "distinct-sets",
    )
    exact_duplicates = skew_aware_join(
        sets.drop("shingles"), distinct_sets, ["digest", "size"]
    ).where("doc_id > first")
    return stage(exact_duplicates.select("doc_id", "first"), "copies"), sets.drop(
        "digest"
    ).join(_assign_shards(distinct_sets), "doc_id")


def _find_duplicate_nodes(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return `node` and `component` for each document connected to a smaller id."""
    exact_duplicates, sharded_sets = _distinct_sets(documents, shingle_words, percent)
    by_shard = sharded_sets.groupBy("shard")
    shards = stage(
        by_shard.applyInArrow(
            lambda shard: _search_within_shard(shard, percent), _SHARD_SCHEMA
        ),
        "shards",
    )
    edges = exact_duplicates.union(
        shards.where("doc_id != component").select("doc_id", "component")
    )
    for leaders_only in (True, False):
        shards = stage(_cross_shard_candidates(shards, percent), "open")
        if shards.isEmpty():
            break
        probes = _plan_shard_probes(shards, percent, leaders_only)
        new_edges = stage(
            _search_across_shards(shards, probes, percent).drop("similarity"), "links"
        )
        edges = edges.union(new_edges)
        if leaders_only:
            merged = shards.join(
                compute_components(new_edges).toDF("component", "merged"),
                "component",
                "left",
            )
            shards = merged.withColumn("component", F.coalesce("merged", "component"))
    return compute_components(edges)


def _shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated into one array, and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    fingerprints = word_fingerprints(words)
    word_counts = words.counts
    counts = np.where(word_counts > 0, np.maximum(word_counts - length + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    spans = np.minimum(word_counts, length)
    shingles = np.empty(len(starts), np.uint64)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    for span in np.unique(spans[spans > 0]):
        span_mask = np.repeat(spans == span, counts)
        # Add the length to avoid collisions: "a b c" and "a b b c" have the same two halves.
        shingles[span_mask] = window_fingerprints(fingerprints, span)[
            starts[span_mask]
        ] + np.uint64(span)
    is_first = ~pd.Index(combine_fingerprints(text_indices, shingles)).duplicated()
    return shingles[is_first], np.bincount(
        text_indices[is_first], minlength=len(counts)
    )


def _shingle_set_sizes(texts: pa.Array, length: int) -> list[np.ndarray]:
    return [_shingle_sets(texts, length)[1]]


def _shingle_occurrences(
    doc_ids: np.ndarray, texts: pa.Array, length: int
) -> np.ndarray:
    shingles, sizes = _shingle_sets(texts, length)
    return build_occurrences(
        shingles, np.repeat(doc_ids, sizes), np.repeat(sizes, sizes)
    )


def _candidate_sets(shared: np.ndarray, percent: int) -> pa.RecordBatch:
    """Return the sorted shared shingles of each document that has enough of them to reach the threshold."""
    doc_indices = pd.factorize(np.ascontiguousarray(shared["doc_id"]))[0]
    shared = shared[
        100 * np.bincount(doc_indices)[doc_indices]
        >= percent * shared["tag"].astype(np.int64)
    ]
    shingles = shared["fingerprint"].astype(np.int64)
    order = np.lexsort((shingles, shared["doc_id"]))
    doc_ids, starts, counts = np.unique(
        shared["doc_id"][order], return_index=True, return_counts=True
    )
    sets = list_array(shingles[order], lengths_to_offsets(counts))
    return pa.record_batch(
        {"doc_id": doc_ids, "size": shared["tag"][order[starts]], "shingles": sets}
    )


def _unpack_shingle_sets(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    shingles, offsets = flatten_lists(rows["shingles"])
    return np.split(shingles, offsets[1:-1]), rows["size"].to_numpy()


def _shard_count() -> Column:
    """Return an aggregate expression for the number of shards a group of documents needs."""
    return F.ceil(F.sum(F.col("size") + _DOCUMENT_WEIGHT) / SHARD_SHINGLES)


def _assign_shards(distinct_sets: DataFrame) -> DataFrame:
    """Assign a `shard` to each distinct set, keyed by the `doc_id` of its representative."""
    num_shards = max(
        distinct_sets.agg(_shard_count()).first()[0] or 0,
        distinct_sets.sparkSession.sparkContext.defaultParallelism,
    )
    sets = distinct_sets.selectExpr("first AS doc_id", "size", "digest.head")
    salted = skew_aware_join(
        sets, sets.groupBy("head").agg(_shard_count().alias("salts")), ["head"]
    )
    return salted.selectExpr(
        "doc_id",
        f"pmod(xxhash64(head, pmod(xxhash64(doc_id), salts)), {num_shards}) AS shard",
    )


def _search_within_shard(shard: pa.Table, percent: int) -> pa.Table:
    """Add `component`, the smallest id that each document is connected to within its shard."""
    sets, sizes = _unpack_shingle_sets(shard)
    index = InvertedIndex(sets, sizes, percent)
    components = shard["doc_id"].to_numpy().copy()
    seen = np.zeros(len(shard), bool)
    for doc_index, shingles in enumerate(sets):
        if matches := index.similar(shingles, sizes[doc_index], seen, components):
            matched_components = components[[doc_index, *matches]]
            components[np.isin(components, matched_components)] = (
                matched_components.min()
            )
        seen[doc_index] = True
    return shard.append_column("component", pa.array(components))


def _cross_shard_candidates(shards: DataFrame, percent: int) -> DataFrame:
    """Return documents that share enough shingles with other components to possibly merge with one.

    Only those shingles are kept, ordered by ascending posting list length.
    """
    postings = shards.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.expr("min(component) < max(component) mixed")
    )
    cross_component = skew_aware_join(
        postings.drop("component"),
        shingle_stats.where("mixed").drop("mixed"),
        ["shingle"],
    )
    sorted_sets = cross_component.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(length, shingle))).shingle shingles")
    )
    candidates = shards.select("doc_id", "size", "shard", "component").join(
        sorted_sets, "doc_id"
    )
    prefix_length = F.expr(
        f"CAST(size(shingles) - ({percent}L * size + 99) DIV 100 + 1 AS int)"
    )
    return candidates.withColumn("short_lists", prefix_length).where("short_lists > 0")


def _plan_shard_probes(
    shards: DataFrame, percent: int, leaders_only: bool
) -> DataFrame:
    """Return `doc_id` and each `shard` where its prefix may match a similar set with a smaller component id.

    Uses prefix and positional filtering (Xiao et al., 2008). All documents sort their shingles in the same order, so
    the first shingle two similar documents share is in both prefixes, and only shingles from there on can overlap.
    For the smaller document that position `is_early`: enough shingles remain to match a set of its own size.
    Documents that share a template but overlap too little therefore generate no probes.
    """
    postings = shards.selectExpr(
        "*", "posexplode(slice(shingles, 1, short_lists)) AS (place, shingle)"
    ).selectExpr(
        "* EXCEPT (shingles, short_lists, place)",
        f"(size(shingles) - place) * {100 + percent}L DIV {percent} - size AS largest_partner",
    )
    postings = postings.withColumn("is_early", F.expr("largest_partner >= size"))
    index_postings = postings.withColumn(
        "is_early", F.expr("explode(IF(is_early, array(true, false), array(true)))")
    )
    targets = index_postings.groupBy(
        "shingle", "is_early", *([] if leaders_only else ["shard"])
    ).agg(
        F.min(F.struct("component", "shard")).alias("host"),
        F.min("size").alias("smallest_host"),
        F.max("largest_partner").alias("largest_guest"),
    )
    probes = skew_aware_join(
        postings.drop("shard"), targets.drop("shard"), ["shingle", "is_early"]
    )
    eligible_probes = probes.where(
        "host.component < component AND smallest_host <= largest_partner AND size <= largest_guest"
    )
    return eligible_probes.select("doc_id", "host.shard").distinct()


def _search_across_shards(
    shards: DataFrame, probes: DataFrame, percent: int
) -> DataFrame:
    """Find edges between components. Hot shards are replicated so each replica gets one shard's worth of queries."""
    columns = ["shard", "component", "size", "shingles"]
    query_rows = stage(
        probes.join(shards.drop("shard"), "doc_id").select("doc_id", *columns),
        "visitors",
    )
    replica_counts = query_rows.groupBy("shard").agg(_shard_count().alias("copies"))
    rows = query_rows.withColumn("visitor", F.lit(True)).union(
        shards.select("doc_id", *columns, F.lit(False))
    )
    replica_id = F.expr(
        "explode(IF(visitor, array(pmod(xxhash64(doc_id), copies)), sequence(0, copies - 1)))"
    )

    def search_replica(group: pa.Table) -> pa.Table:
        index_rows = group.filter(pc.invert(group["visitor"]))
        queries = group.filter(group["visitor"])
        index = InvertedIndex(*_unpack_shingle_sets(index_rows), percent)
        components = index_rows["component"].to_numpy()
        queries = queries.sort_by("component")
        edges = []
        current_component = None
        for shingles, size, component in zip(
            *_unpack_shingle_sets(queries), queries["component"].to_numpy()
        ):
            if component != current_component:
                current_component = component
                candidate_mask = components < component
            for match_index, similarity in index.similar(
                shingles, size, candidate_mask, components
            ).items():
                edges.append((component, components[match_index], similarity))
                candidate_mask &= components != components[match_index]
        return pa.Table.from_struct_array(pa.array(edges, _EDGE_TYPE))

    replicated = skew_aware_join(rows, replica_counts, ["shard"]).select(
        *columns, "visitor", replica_id.alias("copy")
    )
    return replicated.groupBy("shard", "copy").applyInArrow(
        search_replica, "high long, low long, similarity double"
    )
