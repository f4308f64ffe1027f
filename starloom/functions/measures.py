"""Measures shared across reports. Sums ignore nulls and return 0 if there are no non-null values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import REVENUE_TYPE


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def as_revenue(value: Column | str) -> Column:
    """Cast an amount to the revenue type, replacing null with 0."""
    return null_to_zero(value).cast(REVENUE_TYPE)


def sum_revenue(amounts: Column | str) -> Column:
    """Return the exact sum of the amounts."""
    return as_revenue(F.sum(amounts))


def revenue() -> Column:
    """Sum a group's sale totals as `revenue`."""
    return sum_revenue("sale_total_price").alias("revenue")


def quantity() -> Column:
    """Sum a group's units sold as `quantity`."""
    return null_to_zero(F.sum("sale_quantity")).alias("quantity")


def sale_count() -> Column:
    """Count a group's sales as `sale_count`."""
    return F.count("*").alias("sale_count")


def rolled_up_totals() -> list[Column]:
    """Roll up pre-aggregated `sale_count` and `revenue` to a coarser grain."""
    return [
        F.sum("sale_count").alias("sale_count"),
        sum_revenue("revenue").alias("revenue"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as an unrounded double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
