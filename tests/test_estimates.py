"""Test that sketches and samples match exact results within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloom.quality.profile import KEY_FIELDS, approx_hot_keys
from starloom.reports.sketches import (
    PERCENTILES,
    approx_distinct_customers,
    approx_sale_quantiles,
)
from starloom.reports.star import sample_sales_for_review
from tests.comparison import query_rows
from tests.handmade import generate_edge_case_tables, write_tables


def test_approx_distinct_customers_error_is_within_five_percent(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT (year_num, month_num), (count(*), count(DISTINCT customer_id))
        FROM fact_sales JOIN dim_date USING (date_key)
        WHERE full_date != '1970-01-01' AND customer_id != 0 GROUP BY ROLLUP (year_num, month_num)""",
    )
    estimates = {
        row[:2]: row for row in approx_distinct_customers(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for period, (sale_count, customer_count) in exact:
        assert estimates[period][2:] == (
            sale_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    totals_sql = """SELECT product_category, list(sale_total_price ORDER BY sale_total_price)
        FROM fact_sales LEFT JOIN dim_product USING (product_id) WHERE sale_total_price IS NOT NULL GROUP BY 1"""
    exact = dict(query_rows(data_dir, totals_sql))
    estimates = approx_sale_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(
        (group, pct) for group in exact for pct in PERCENTILES
    )
    for category, percentile, count, estimate in estimates:
        min_rank = bisect_left(exact[category], estimate) + 1
        max_rank = bisect_right(exact[category], estimate)
        assert count == len(exact[category]) and min_rank <= max_rank
        assert (
            min_rank - 0.005 * count - 1
            <= count * percentile / 100
            <= max_rank + 0.005 * count + 1
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    records = query_rows(data_dir, f"SELECT {', '.join(KEY_FIELDS)} FROM sale_records")
    exact = Counter(
        (field, value or "")
        for record in records
        for field, value in zip(KEY_FIELDS, record)
    )
    estimates = {
        row[:2]: row.record_estimate
        for row in approx_hot_keys(spark, data_dir).collect()
    }
    assert (
        estimates.keys()
        >= {key for key, count in exact.items() if count >= 0.01 * len(records)}
        != set()
    )
    for key, estimate in estimates.items():
        assert abs(estimate - exact[key]) <= 0.005 * len(records) <= exact[key]


def test_stratified_sample_draws_twenty_facts_per_country_uniformly(spark, data_dir):
    strata_sql = """SELECT store_country, list(sale_id ORDER BY sale_id)
        FROM fact_sales LEFT JOIN dim_store USING (store_key) GROUP BY 1"""
    strata = dict(query_rows(data_dir, strata_sql))
    sample = sample_sales_for_review(spark, data_dir).collect()
    assert Counter(row[9:] for row in sample) == {
        (name, len(ids)): min(len(ids), 20) for name, ids in strata.items()
    }
    assert len(
        {row[:9] for row in sample} & set(query_rows(data_dir, "FROM fact_sales"))
    ) == len(sample)

    large_strata_rows = [row for row in sample if row.stratum_size >= 100]
    lower_half_count = sum(
        strata[row.store_country].index(row.sale_id) < row.stratum_size / 2
        for row in large_strata_rows
    )
    assert abs(lower_half_count - len(large_strata_rows) / 2) <= 2 * math.sqrt(
        len(large_strata_rows)
    )


def test_sample_is_independent_of_input_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        **{
            name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()
        },
    )
    expected, actual = (
        set(sample_sales_for_review(spark, path).collect())
        for path in (awkward_dir, reversed_dir)
    )
    assert expected == actual
