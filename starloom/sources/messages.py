"""Decode the JSON payloads of sale messages."""

from __future__ import annotations

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schema import MESSAGE_FIELDS, NUMERIC_FIELDS

# By default, Spark's JSON parser is more lenient than the JSON standard.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_READ_AS_NUMBERS = frozenset(("id", "stream_sale_id")).union(*NUMERIC_FIELDS.values())
# Matches a JSON string. Group 1 captures an object key; for a value, groups 2 and 3 capture its quotes.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_JSON_STRING = rf'("{_STRING_BODY}"(?=\s*+:))|("){_STRING_BODY}(")'


class JsonValues(StrEnum):
    """How to decode a field whose value is neither a string nor a number.

    `TEXT` keeps its JSON text. `SCALAR` maps arrays and objects to empty strings, and booleans in numeric
    fields to 1 or 0.
    """

    TEXT = "text"
    SCALAR = "scalar"


def decode(
    messages_df: DataFrame,
    fields: Collection[str] = MESSAGE_FIELDS,
    mode: JsonValues = JsonValues.TEXT,
) -> DataFrame:
    """Parse the given fields of each `payload` into string columns, and add an `is_object` flag.

    `is_object` is true if the payload starts with a valid JSON object; trailing text is ignored.
    Missing fields are null, unknown fields are dropped, and duplicate keys resolve to the last value.
    Requesting fewer fields makes decoding cheaper.
    """
    schema = ", ".join(f"{field} string" for field in (*fields, "unparsed"))
    # The generator blocks predicate pushdown, so each payload is parsed once no matter how many filters use it.
    parsed_df = messages_df.select(
        "*",
        F.explode(F.array(F.from_json("payload", schema, _STRICT_JSON))).alias(
            "parsed"
        ),
    )

    # Spark returns every value as text, so non-string values are indistinguishable from strings. The rare ambiguous
    # payload is parsed again with its string values blanked: any value that remains was not a string.
    checks = {
        field: check
        for field in fields
        if (check := _needs_normalization_sql(field, mode))
    }
    reparsed = F.from_json(
        F.regexp_replace("payload", _JSON_STRING, "$1$2$3"), schema, _STRICT_JSON
    )
    non_strings = F.explode(
        F.array(F.when(F.expr(" OR ".join(["false", *checks.values()])), reparsed))
    )
    field_exprs = (
        f"{_field_text_sql(field, mode) if field in checks else f'parsed.{field}'} AS {field}"
        for field in fields
    )
    is_object = "parsed IS NOT NULL AND parsed.unparsed IS NULL AS is_object"
    return (
        parsed_df.withColumn("others", non_strings)
        .selectExpr("*", *field_exprs, is_object)
        .drop("parsed", "others")
    )


def _needs_normalization_sql(field: str, mode: JsonValues) -> str | None:
    """Build a SQL predicate that checks a parsed field's first character for values that may need normalizing.

    Returns None if the field never needs normalization.
    """
    first_chars = "[{" if mode is JsonValues.SCALAR else ""
    if field in _READ_AS_NUMBERS:
        first_chars += '"tf' if mode is JsonValues.SCALAR else '"'
    return (
        f"ascii(parsed.{field}) IN ({', '.join(str(ord(char)) for char in first_chars)})"
        if first_chars
        else None
    )


def _field_text_sql(field: str, mode: JsonValues) -> str:
    """Build the SQL expression that normalizes a parsed field.

    Spark renders a JSON number that overflows a double as a quoted `Infinity`, so the quotes must be stripped.
    """
    non_string_col = f"others.{field}"
    cases = [
        f"""WHEN startswith({non_string_col}, '"') THEN replace({non_string_col}, '"')"""
    ]
    if mode is JsonValues.SCALAR:
        cases.append(f"WHEN left({non_string_col}, 1) IN ('[', '{{') THEN ''")
        if field in _READ_AS_NUMBERS:
            cases.append(
                f"WHEN {non_string_col} = 'true' THEN '1' WHEN {non_string_col} = 'false' THEN '0'"
            )
    return f"CASE {' '.join(cases)} ELSE parsed.{field} END"
