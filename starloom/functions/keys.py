"""Derive a record's fact and dimension keys. Keys are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.numbers import lenient_int, lenient_long
from starloom.functions.text import null_to_empty

# Size of the sale id range allocated to each file.
IDS_PER_FILE = 1_000_000

# String keys are truncated to these lengths, in code points.
STORE_KEY_LENGTH = 500
SUPPLIER_KEY_LENGTH = 512

# Keys of the default dimension members, used for records with no id, store or supplier.
DEFAULT_MEMBER_ID = 0
DEFAULT_STORE_KEY = "||"
DEFAULT_SUPPLIER_KEY = "unknown+"

# Optionally signed digits, allowing single underscores as separators and surrounding whitespace.
_RECORD_ID = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++(?:_[0-9]++)*+)\p{IsWhite_Space}*+\z"


def file_index(file_name: Column) -> Column:
    """Extract the number from the first `(<digits>)` in a file name, defaulting to 0."""
    return F.coalesce(
        F.regexp_extract(file_name, r"\(([0-9]+)\)", 1).try_cast("bigint"), F.lit(0)
    )


def record_sale_id(file_name: Column, record_id: Column) -> Column:
    """Derive a CSV record's sale id: the start of its file's id range plus its `id`.

    A non-integer `id` is treated as 0. The result is 0 on 64-bit overflow.
    """
    parsed_id = F.replace(
        F.regexp_extract(record_id, _RECORD_ID, 1), F.lit("_")
    ).try_cast("bigint")
    range_start = F.try_multiply(file_index(file_name), F.lit(IDS_PER_FILE))
    return F.coalesce(F.try_add(range_start, F.coalesce(parsed_id, F.lit(0))), F.lit(0))


def message_sale_id(stream_sale_id: Column, record_id: Column) -> Column:
    """Derive a message's sale id. Only a null `stream_sale_id` falls back to `id`; an unparseable one becomes 0."""
    return F.coalesce(lenient_long(F.coalesce(stream_sale_id, record_id)), F.lit(0))


def member_id(text: Column) -> Column:
    """Leniently parse a customer, seller or product id as a 32-bit integer; use the default member id if missing."""
    return F.coalesce(lenient_int(text), F.lit(DEFAULT_MEMBER_ID)).cast("bigint")


def is_known_member(id_column: str) -> Column:
    """Check whether a customer, seller or product id differs from the default member id."""
    return F.col(id_column) != DEFAULT_MEMBER_ID


def store_key(name: Column, phone: Column, email: Column) -> Column:
    """Build the natural key `name|phone|email`, since stores have no id."""
    return F.substring(
        F.concat_ws("|", *map(null_to_empty, (name, phone, email))), 1, STORE_KEY_LENGTH
    )


def supplier_key(email: Column, name: Column) -> Column:
    """Build a supplier's natural key: the email if present, else `unknown+` and the name with whitespace as `_`."""
    fallback_key = F.concat(
        F.lit(DEFAULT_SUPPLIER_KEY), F.regexp_replace(null_to_empty(name), r"\s+", "_")
    )
    return F.substring(
        F.when(email != "", email).otherwise(fallback_key), 1, SUPPLIER_KEY_LENGTH
    )
