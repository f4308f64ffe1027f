"""Matching of returns, which are recorded as sales with a negative total, to their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import is_known_member
from starloom.operators.balance import skew_aware_join
from starloom.operators.ordered import with_window_columns
from starloom.reports.star import read_dated_sales
from starloom.sources.tables import open_tables
from starloom.workspace import materialize

_PURCHASE_JOIN_KEYS = ["customer_id", "product_id"]


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest prior purchase of that product, keeping unmatched returns for review.

    Sales are ordered by date and id. Those without a known date, customer or product are excluded.
    Each return gets a running count of prior purchases, which turns the as-of join into an equi-join on that count.
    Multiple returns may match one purchase; `is_overdrawn` flags those where cumulative refunds exceed the amount paid.
    """
    sales = read_dated_sales(open_tables(spark, data_dir)).filter(
        is_known_member("customer_id") & is_known_member("product_id")
    )
    sales = sales.selectExpr(
        "sale_id", *_PURCHASE_JOIN_KEYS, "full_date", "sale_total_price AS total"
    ).filter("total != 0")
    candidate_sales = skew_aware_join(
        sales,
        sales.filter("total < 0").select(*_PURCHASE_JOIN_KEYS).distinct(),
        _PURCHASE_JOIN_KEYS,
        "left_semi",
    )
    numbered_sales = with_window_columns(
        materialize(candidate_sales, "returned"),
        _PURCHASE_JOIN_KEYS,
        ["full_date", "sale_id"],
        running={
            "purchase_num": F.expr("CAST(total > 0 AS int)"),
            "refunded": F.expr("greatest(-total, 0)"),
        },
    )
    purchases = numbered_sales.filter("total > 0").select(
        *_PURCHASE_JOIN_KEYS,
        "purchase_num",
        F.struct("sale_id", "full_date", "total", "refunded").alias("purchase"),
    )
    return skew_aware_join(
        numbered_sales.filter("total < 0"),
        purchases,
        [*_PURCHASE_JOIN_KEYS, "purchase_num"],
        "left",
    ).selectExpr(
        "sale_id",
        *_PURCHASE_JOIN_KEYS,
        "full_date",
        "-total AS refund",
        "purchase.sale_id AS purchase_sale_id",
        "purchase.total AS purchase_total",
        "datediff(full_date, purchase.full_date) AS days_kept",
        "refunded - purchase.refunded > purchase.total AS is_overdrawn",
    )
