"""Mix sources to target weights using Poisson resampling.

A source's rate is the mean number of times each of its documents must appear to reach the source's target share. Each
document's copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash.
Sampling never sorts, ranks or collects a source, regardless of its size, and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import let, running_totals
from starloom.llm.tables import columns_except, quoted, stage
from starloom.operators.balance import skew_aware_join

# Maximum number of CDF entries to broadcast, across all sources (8 MB).
BROADCAST_PROBABILITIES = 1_000_000
COPIES_PER_ROW = 1_000

# Truncate CDF tables at this many standard deviations. The omitted tails are less likely than any single hash value.
_DEVIATIONS = 10
_HASH_BITS = 53


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size` and target `share` of each `source`, and the sampling `rate` needed to reach that share.

    Size is the document count, or the sum of the `size` expression (e.g. a token count), treating null or negative
    values as 0. Shares are proportional to `weights`, where unlisted sources have weight 0. Without `weights`, they
    are proportional to size ** (1 / `temperature`). Shares sum to 1 over sources with nonzero size, and the mix is
    `epochs` times the size of the input. A null source is treated like any other source.
    """
    if (
        not all(
            0 <= number < math.inf for number in (epochs, *(weights or {}).values())
        )
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    sizes = stage(
        documents.groupBy("source").agg(F.sum(doc_size).cast("double").alias("size")),
        "source-sizes",
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    weighted = sizes.withColumn(
        "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0.0), "size"), F.lit(0.0)
    )
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample and shuffle documents, using the `rates` entry for each `source` as the mean copy count.

    The result is sorted by a new `shuffle_key` column; `copy` is the zero-based index of each document's copies. Both
    replace existing columns of the same names, and all other columns pass through. A count of 0 drops the document.

    The count drawn for a given rate depends only on `seed`, `doc_id` and `text`, any of which may be null, so duplicate
    rows get the same count and each produces its own copies. Empty input returns an empty result.
    """
    cdf_tables = rates.filter("rate > 0").select(
        "source", _poisson_cdf_table(F.col("rate")).alias("poisson")
    )
    num_entries, max_copies = cdf_tables.selectExpr(
        "sum(size(poisson.cdf))", "max(poisson.least + size(poisson.cdf))"
    ).first()
    if (num_entries or 0) <= BROADCAST_PROBABILITIES:
        cdf_tables = F.broadcast(cdf_tables)

    row = F.struct(*map(quoted, columns_except(documents, ["copy", "shuffle_key"])))
    hashed = documents.select(
        row.alias("row"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 64 - _HASH_BITS) / float(2**_HASH_BITS)
    num_copies = F.col("poisson.least") + F.size(
        F.filter("poisson.cdf", lambda probability: probability <= uniform)
    )
    with_counts = skew_aware_join(hashed, cdf_tables, ["source"]).select(
        "row", "draw", num_copies.alias("copies")
    )

    chunks = with_counts.withColumn(
        "lot",
        F.expr(
            f"explode(IF(copies > 0, sequence(0, copies - 1, {COPIES_PER_ROW}), NULL))"
        ),
    )
    if (max_copies or 0) > COPIES_PER_ROW:
        # Avoid skew: a tiny, heavily weighted source would otherwise be exploded by the few tasks that read it.
        chunks = chunks.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, "draw", "lot"
        )
    replicated = chunks.withColumn(
        "copy",
        F.expr(f"explode(sequence(lot, least(lot + {COPIES_PER_ROW}, copies) - 1))"),
    )
    return replicated.select(
        "row.*", "copy", F.xxhash64("draw", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")


def _poisson_cdf_table(rate: Column) -> Column:
    """Build a truncated Poisson table: the minimum count `least`, and the cumulative probabilities `cdf` from there.

    Ratios of consecutive probabilities are accumulated in log space to avoid overflow and underflow at any rate.
    """
    half_width = _DEVIATIONS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + half_width))
    log_ratios = F.transform(
        counts,
        lambda count: F.when(count > min_count, F.log(rate / count)).otherwise(0.0),
    )
    cumulative_masses = running_totals(
        F.transform(running_totals(log_ratios), lambda log_mass: F.exp(log_mass))
    )
    cdf = let(
        cumulative_masses,
        lambda totals: F.transform(
            totals, lambda total: total / F.element_at(totals, -1)
        ),
    )
    return F.struct(min_count.alias("least"), cdf.alias("cdf"))
