"""Lenient conversion of strings to numbers.

A malformed number must not fail a load: null or empty strings become null, and unparseable strings become zero.
Each cast is guarded by a regex, because Spark's casts also accept forms such as `inf`, and
incur the cost of an exception for every value they reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import PADDING
from starloom.schema import AMOUNT_TYPE

_INTEGER_PATTERN = rf"\A{PADDING}[+-]?[0-9]++{PADDING}\z"
_DECIMAL_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
_NUMBER_PATTERN = rf"\A{PADDING}[+-]?(?:{_DECIMAL_PATTERN}|NaN|Infinity){PADDING}\z"

INTEGER_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def is_integer_string(text: Column) -> Column:
    """Check whether a string is an optionally signed integer, ignoring padding."""
    return text.rlike(_INTEGER_PATTERN)


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def try_parse_double(text: Column) -> Column:
    """Parse a double, or return null. Accepts forms such as `.5`, `2.5E1`, `1d`, `NaN` and `-Infinity`."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def lenient_double(text: Column) -> Column:
    """Parse a double: null if empty, 0.0 if unparseable. NaN and infinities are preserved."""
    return F.when(text != "", F.coalesce(try_parse_double(text), F.lit(0.0)))


def _lenient_integer(text: Column, integer_type: str) -> Column:
    min_value, max_value = (
        F.lit(float(bound)) for bound in INTEGER_RANGES[integer_type]
    )
    number = F.nanvl(F.coalesce(try_parse_double(text), F.lit(0.0)), F.lit(0.0))
    clamped = F.least(F.greatest(number, min_value), max_value).try_cast(integer_type)
    return F.when(
        is_integer_string(text), F.coalesce(text.try_cast(integer_type), F.lit(0))
    ).when(text != "", clamped)


def lenient_int(text: Column) -> Column:
    """Parse a 32-bit integer: null if empty, 0 if unparseable.

    Out-of-range integers become 0, while values with a fraction or exponent are truncated toward zero and clamped:
    `99999999999` becomes 0, but `99999999999.5` becomes 2147483647.
    """
    return _lenient_integer(text, "int")


def lenient_long(text: Column) -> Column:
    """Parse a 64-bit integer using the same rules as `lenient_int`."""
    return _lenient_integer(text, "bigint")


def amount(text: Column) -> Column:
    """Parse an amount, rounding to cents half away from zero (`1.005` is 1.01); null if empty or not representable."""
    return lenient_double(text).try_cast(AMOUNT_TYPE)


def is_unstorable_amount(text: Column) -> Column:
    """Check whether an amount is NaN, infinite, or at least 1e12 in magnitude after rounding to cents. Never null."""
    return text.isNotNull() & (text != "") & amount(text).isNull()
