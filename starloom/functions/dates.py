"""Parse month/day/year dates and derive date dimension keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import PADDING

# Fallback date and key for missing or unparseable sale dates.
DEFAULT_DATE = "1970-01-01"
DEFAULT_DATE_KEY = 19700101

# Month 1 to 12 and day 1 to 31, each up to 19 digits including leading zeros, then a four-digit year.
_MONTH_DAY_YEAR = rf"\A{PADDING}(?=[0-9]{{1,19}}/[0-9]{{1,19}}/)0*+(1[0-2]|[1-9])/0*+(3[01]|[12][0-9]|[1-9])/[0-9]{{4}}{PADDING}\z"
_MONTH, _DAY, _YEAR = 1, 2, 3


def _extract_date_part(text: Column, position: int) -> Column:
    """Extract the month, day or year from a string that matches the date pattern. The cast ignores padding."""
    return F.substring_index(F.substring_index(text, "/", position), "/", -1).try_cast(
        "int"
    )


def default_date() -> Column:
    """Return the fallback date for sales with an unknown date."""
    return F.lit(DEFAULT_DATE).cast("date")


def try_parse_date(text: Column) -> Column:
    """Parse a date, or return null. Days are clamped to the end of the month: `2/30/2021` becomes 28 February."""
    january_date = F.make_date(
        _extract_date_part(text, _YEAR), F.lit(1), _extract_date_part(text, _DAY)
    )
    # Days 1 to 31 are all valid in January, and add_months clamps to the end of the target month.
    return F.when(
        text.rlike(_MONTH_DAY_YEAR),
        F.add_months(january_date, _extract_date_part(text, _MONTH) - 1),
    )


def sale_date(text: Column) -> Column:
    """Parse a sale date, falling back to the default date."""
    return F.coalesce(try_parse_date(text), default_date())


def date_parse_status(text: Column) -> Column:
    """Return the parse status of `sale_date` for a string: `missing`, `unreadable`, `clamped` or `valid`."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(_MONTH_DAY_YEAR), "unreadable")
        .when(
            F.dayofmonth(try_parse_date(text)) != _extract_date_part(text, _DAY),
            "clamped",
        )
        .otherwise("valid")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd integer key to a date, or null if it is not a valid date."""
    digits = key.cast("string")
    return F.when(
        digits.rlike(r"\A[0-9]{1,8}\z"),
        F.try_to_date(F.lpad(digits, 8, "0"), "yyyyMMdd"),
    )


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return the date dimension columns derived from a date."""
    return {
        "date_key": date_key(date),
        "year_num": F.year(date).cast("smallint"),
        "month_num": F.month(date).cast("smallint"),
        "day_num": F.dayofmonth(date).cast("smallint"),
    }
