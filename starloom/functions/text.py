"""Normalization helpers for string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding allowed around a number or date: any sequence of characters up to U+0020.
PADDING = r"[\x00-\x20]*+"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. All other values, including whitespace-only strings, are unchanged."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def comparable(text: Column | str) -> Column:
    """Normalize a string for comparison: trim spaces and lowercase ASCII letters; null if the result is empty."""
    return empty_to_null(
        F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
    )
