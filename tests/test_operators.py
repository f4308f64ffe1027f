"""Compare the operators with brute-force results on each size-dependent code path."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from starloom.operators import cooccurrence, itemsets, ordered
from starloom.operators.components import connected_components
from starloom.operators.ranks import exact_median, rank_within_group
from starloom.session import session_conf
from tests.comparison import assert_same_rows


def make_skewed_rows(count: int) -> list[tuple]:
    """Generate (key, unique position, value) rows with two hot keys, one of which is null."""
    rng = random.Random(count)
    keys = ["hot"] * 6 + [None] * 4 + ["", "a", "b", "é"]
    return [
        (rng.choice(keys), position, rng.choice([None, -3, 0, 1, 1, 7, position]))
        for position in range(count)
    ]


def make_random_baskets() -> list[set[int]]:
    rng = random.Random(1)
    items = [-70, -1, *range(1, 9), 63, 64, 2**40]
    return [set(rng.sample(items, rng.choice([1, 2, 2, 3, 5]))) for _ in range(60)] + [
        set(items),
        set(items[2:]),
    ]


def make_basket_items_df(spark, baskets: list[set[int]]):
    rows = [
        (basket_id, item, len(basket))
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint, basket_size bigint")


@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(1, 1000), (7, 1000), (2, 9), (10**9, 1000)]
)
def test_window_columns_are_independent_of_slice_size(
    spark, monkeypatch, slice_rows, max_cuts
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rows, expected = make_skewed_rows(300), []
    for _, group in groupby(
        sorted(rows, key=lambda row: (repr(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [None, *(value for _, _, value in group), None]
        for index, row in enumerate(group, start=1):
            expected.append(
                (
                    *row,
                    sum(filter(None, values[: index + 1])),
                    values[index - 1],
                    values[index + 1],
                )
            )

    actual = ordered.with_window_columns(
        spark.createDataFrame(rows, "key string, place bigint, value bigint"),
        ["key"],
        ["place"],
        running={"total": F.coalesce("value", F.lit(0))},
        previous={"before": F.col("value")},
        following={"after": F.col("value")},
        slice_rows=slice_rows,
    )
    assert_same_rows(actual.collect(), expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered, count = ordered.add_row_numbers(
            spark.range(1000), [F.desc("id")], "number"
        )
    assert count == 1000
    assert sorted(numbered.collect()) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_ranks_and_medians_with_skewed_groups_and_many_ties(spark, thin_slices):
    rows = [row for row in make_skewed_rows(400) if row[2] is not None]
    amounts_by_key = defaultdict(list)
    for key, _, amount in rows:
        amounts_by_key[key].append(amount)
    df = spark.createDataFrame(rows, "key string, place bigint, amount bigint")

    expected_ranks = [
        (
            key,
            position,
            amount,
            1 + sum(other < amount for other in amounts_by_key[key]),
        )
        for key, position, amount in rows
    ]
    assert_same_rows(
        rank_within_group(df, ["key"], F.col("amount"), "rank").collect(),
        expected_ranks,
    )
    expected_medians = [
        (key, float(statistics.median(amounts)))
        for key, amounts in amounts_by_key.items()
    ]
    assert_same_rows(
        exact_median(df, ["key"], "amount", "median").collect(), expected_medians
    )


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        (node, f"link {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 1500)] + [
        (2000, None),
        (2001, None),
        (2002, "alone"),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "node bigint, token string")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("limits", [{}, {"LONG_BASKET": 4}, {"MANY_ITEMS": 4}], ids=str)
def test_frequent_itemsets_match_brute_force_enumeration(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(itemsets, name, limit)
    baskets = make_random_baskets()
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    actual = itemsets.frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets=3
    ).collect()
    assert sorted(actual) == sorted(
        (list(subset), count) for subset, count in support_counts.items() if count >= 3
    )


@pytest.mark.parametrize("short_basket", [0, 3, 64])
def test_neighbour_counts_match_explicit_cooccurrence_graph(
    spark, monkeypatch, short_basket
):
    monkeypatch.setattr(cooccurrence, "SHORT_BASKET", short_basket)
    baskets = make_random_baskets()
    pairs = {pair for basket in baskets for pair in permutations(basket, 2)}
    actual = cooccurrence.neighbour_counts(make_basket_items_df(spark, baskets))
    assert dict(actual.collect()) == Counter(item for item, _ in pairs)


@pytest.mark.parametrize(
    "limits", [{}, {"LARGE_BASKET": 4}, {"BROADCAST_ITEMS": 4}], ids=str
)
def test_page_rank_matches_explicit_cooccurrence_graph(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    baskets = [*make_random_baskets(), {999}]
    edges = [pair for basket in baskets for pair in permutations(basket, 2)]
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(out_degrees, 1 / len(out_degrees))
    for _ in range(6):
        contributions = Counter()
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            item: 0.15 / len(out_degrees) + 0.85 * contributions[item]
            for item in out_degrees
        }
    assert_same_rows(
        cooccurrence.page_rank(make_basket_items_df(spark, baskets), 6, 0.85).collect(),
        list(scores.items()),
    )
