"""Tests for the ML models: output shape on any dataset and accuracy on held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from statistics import mean, median

import numpy as np
import pytest

from starloom.mining.categories import predict_product_category
from starloom.mining.forecast import forecast_daily_sales
from starloom.mining.recommendations import SHRINKAGE, recommend, recommend_products
from starloom.mining.segments import customer_segments
from starloom.mining.totals import estimate_missing_totals
from tests.comparison import assert_same_rows, query_rows
from tests.handmade import date_key, date_row, fact, write_tables

# Sales with a known date, plus their age in days relative to the latest sale.
AGED_SALES = """(SELECT *, max(full_date) OVER () - full_date AS age
    FROM fact_sales JOIN dim_date USING (date_key) WHERE full_date != '1970-01-01')"""


def test_recommendations_match_brute_force_scoring(spark, thin_slices):
    rng, products = random.Random(1), range(1, 30)
    weights = [1 / product for product in products]
    histories = [
        rng.choices(products, weights, k=rng.choice([1, 3, 8, 40])) for _ in range(40)
    ]
    histories += [list(products), list(products)[:-2]]
    pair_counts = Counter(
        pair
        for history in histories
        for a, b in pairwise(history)
        if a != b
        for pair in ((a, b), (b, a))
    )
    source_counts = Counter(source for source, _ in pair_counts.elements())
    buyer_counts = Counter(product for history in histories for product in set(history))

    def score(product: int, history: list[int]) -> float:
        return (
            max(
                pair_counts[source, product] / (source_counts[source] + SHRINKAGE)
                for source in history
            )
            or -1 / buyer_counts[product]
        )

    expected = []
    for customer, history in enumerate(histories):
        top_products = sorted(
            (-score(product, history), product)
            for product in set(products) - set(history)
        )[:3]
        expected += [
            (customer, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(top_products, start=1)
        ]

    rows = [
        (customer, *sale, date.min)
        for customer, history in enumerate(histories)
        for sale in enumerate(history)
    ]
    purchases = spark.createDataFrame(
        rows, "customer_id bigint, sale_id bigint, product_id bigint, full_date date"
    )
    assert_same_rows(recommend(purchases, list_length=3).collect(), expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(set)
    sales_sql = f"SELECT customer_id, product_id, age FROM {AGED_SALES} WHERE customer_id != 0 AND product_id != 0"
    for customer, product, age in query_rows(large_sample_dir, sales_sql):
        (train if age >= 90 else held_out)[customer].add(product)
    for row in recommend_products(spark, large_sample_dir).collect():
        recommendations[row.customer_id].add(row.product_id)
    buyer_counts = Counter(product for history in train.values() for product in history)
    assert recommendations.keys() == train.keys()
    assert all(
        sum(
            product in buyer_counts
            for product in recommendations[customer] - train[customer]
        )
        == 10
        for customer in train
    )

    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    eval_customers = train.keys() & held_out.keys()
    baseline = {
        customer: [product for product in popular if product not in train[customer]][
            :10
        ]
        for customer in eval_customers
    }
    hits, baseline_hits = (
        sum(not held_out[key].isdisjoint(predicted[key]) for key in eval_customers)
        for predicted in (recommendations, baseline)
    )
    assert hits > 1.5 * baseline_hits


def test_segments_include_rfm_metrics_for_every_buyer(spark, data_dir):
    rfm_sql = f"""SELECT customer_id, min(age), count(*), coalesce(sum(sale_total_price), 0)
        FROM {AGED_SALES} WHERE customer_id != 0 GROUP BY 1"""
    segments = customer_segments(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in segments], query_rows(data_dir, rfm_sql))
    assert {row.segment for row in segments} == set(range(5))


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact(spark, request, tables):
    rows = np.array(
        customer_segments(spark, request.getfixturevalue(tables)).collect(), dtype=float
    )
    log_features = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array([points[labels == index].mean(0) for index in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_identical_customers_form_one_segment(spark, tmp_path):
    facts = [fact(customer_id, customer_id=customer_id) for customer_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, fact_sales=facts, dim_date=[date_row(date(2023, 3, 1))]
    )
    assert [row.segment for row in customer_segments(spark, data_dir).collect()] == [
        0,
        0,
        0,
    ]


def _get_labels_and_counts(data_dir: str) -> tuple[dict, Counter]:
    """Return the label of each product to predict and the label counts in the training set."""
    category_expr = "nullif(lower(trim(product_category, ' ')), '')"
    labels = dict(
        query_rows(
            data_dir,
            f"SELECT product_id, {category_expr} FROM dim_product WHERE product_id != 0",
        )
    )
    to_predict = {
        product: label
        for product, label in labels.items()
        if label is None or product % 5 == 0
    }
    return to_predict, Counter(
        label for product, label in labels.items() if product not in to_predict
    )


def test_every_unlabelled_or_held_out_product_gets_a_training_label(spark, data_dir):
    to_predict, train_label_counts = _get_labels_and_counts(data_dir)
    predictions = predict_product_category(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in predictions], list(to_predict.items()))
    assert all(row.predicted_category in train_label_counts for row in predictions)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_category_accuracy_beats_majority_class_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ((majority_class, _),) = _get_labels_and_counts(data_dir)[1].most_common(1)
    held_out = (
        predict_product_category(spark, data_dir)
        .filter("known_category IS NOT NULL")
        .collect()
    )
    accuracy = mean(row.known_category == row.predicted_category for row in held_out)
    assert (
        accuracy
        >= mean(row.known_category == majority_class for row in held_out) + 0.15
    )


def test_every_unlabelled_or_held_out_fact_gets_a_finite_total(spark, data_dir):
    expected_sql = "SELECT sale_id, sale_total_price FROM fact_sales WHERE sale_total_price IS NULL OR sale_id % 5 = 0"
    estimates = estimate_missing_totals(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in estimates], query_rows(data_dir, expected_sql))
    assert all(math.isfinite(row.estimated_total) for row in estimates)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_estimated_totals_halve_median_baseline_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ((median_total,),) = query_rows(
        data_dir,
        "SELECT median(sale_total_price) FROM fact_sales WHERE sale_id % 5 != 0",
    )
    held_out = (
        estimate_missing_totals(spark, data_dir)
        .filter("sale_total_price IS NOT NULL")
        .collect()
    )
    error = median(abs(float(total) - estimate) for _, total, estimate in held_out)
    assert error <= median(abs(total - median_total) for _, total, _ in held_out) / 2


def test_estimates_scale_with_large_quantities_and_treat_clamped_values_as_unknown(
    spark, tmp_path
):
    train_facts = [
        fact(sale_id, sale_quantity=2, sale_total_price=Decimal(20))
        for sale_id in (1, 2, 3)
    ]
    unlabelled_facts = [
        fact(10 + index, sale_quantity=quantity)
        for index, quantity in enumerate((999, 1000, 10**6, 0, 2**31 - 1))
    ]
    estimates = estimate_missing_totals(
        spark, write_tables(tmp_path, fact_sales=train_facts + unlabelled_facts)
    ).orderBy("sale_id")
    assert [row.estimated_total for row in estimates.collect()] == [
        9990,
        10_000,
        10**7,
        20,
        20,
    ]


def test_models_predict_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_sales=[fact(1)],
        dim_product=[{"product_id": 5, "product_category": "Toys"}],
    )
    assert estimate_missing_totals(spark, data_dir).collect() == [(1, None, None)]
    assert predict_product_category(spark, data_dir).collect() == [(5, "toys", None)]


def test_forecast_covers_every_trained_category_and_held_out_day(spark, data_dir):
    expected_sql = f"""WITH sales AS (FROM {AGED_SALES} LEFT JOIN dim_product USING (product_id))
        SELECT product_category, any_value(full_date + age::INT) - back::INT, count(*) FILTER (age = back)
        FROM sales, range(28) days(back) GROUP BY product_category, back HAVING max(age) >= 28"""
    forecast = forecast_daily_sales(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in forecast], query_rows(data_dir, expected_sql))
    assert all(0 <= row.forecast_sales < math.inf for row in forecast)


def test_forecast_beats_recent_daily_mean_baseline(spark, large_sample_dir):
    ((daily_mean,),) = query_rows(
        large_sample_dir,
        f"SELECT count(*) / 28 FROM {AGED_SALES} WHERE age BETWEEN 28 AND 55",
    )
    daily_totals = (
        forecast_daily_sales(spark, large_sample_dir)
        .groupBy("full_date")
        .sum()
        .collect()
    )
    error = mean(abs(actual - predicted) for _, actual, predicted in daily_totals)
    assert error < mean(abs(actual - daily_mean) for _, actual, _ in daily_totals)


def test_forecast_ignores_held_out_days_and_is_robust_to_an_outlier(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(90)]

    def run_forecast(name: str, sale_days: list[date]) -> list[float]:
        facts = [
            fact(sale_id, date_key=date_key(day))
            for sale_id, day in enumerate(sale_days)
        ]
        data_dir = write_tables(
            tmp_path / name, fact_sales=facts, dim_date=list(map(date_row, days))
        )
        return [
            row.forecast_sales
            for row in forecast_daily_sales(spark, data_dir)
            .orderBy("full_date")
            .collect()
        ]

    baseline = run_forecast("calm", days)
    assert run_forecast("rush", days + days[-28:] * 9) == pytest.approx(baseline)
    assert run_forecast("backlog", days + [days[50]] * 500) == pytest.approx(
        baseline, rel=0.15
    )
