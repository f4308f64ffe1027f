"""Array expressions shared by the operators that avoid Python UDFs."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is referenced repeatedly or in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(numbers, operator.add)


def running_maxima(numbers: Column) -> Column:
    """Return the inclusive cumulative maximum of an array. Elements must be non-negative."""
    return _prefix_scan(numbers, F.greatest)


def _prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan in log n passes (Hillis and Steele, 1986); appending would copy the array n times."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: merge(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, values, scan_step)

    return let(numbers, scan)
