"""Transform raw records and messages into flat, typed sales, then into star schema rows.

A flat sale contains the position columns of its feed, every column of the seven star tables (see
`StarTable.flat_name`), and `reason`, which is null unless the sale is rejected. The `payload` is
retained only for rejected sales.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import dates, keys, numbers
from starloom.functions.text import empty_to_null
from starloom.schema import (
    DIM_DATE,
    POSITION_COLUMNS,
    RECORD_FIELDS,
    STAR_TABLES,
    VERSION,
    StarTable,
)
from starloom.sources.messages import JsonValues, decode

# Maps each flat sale column to its conversion function, followed by the raw input fields.
# Unlisted columns use the string field of the same name, with empty strings converted to null.
_COLUMN_RULES = {
    "sale_id": (keys.message_sale_id, "stream_sale_id", "id"),
    "stream_sale_id": (numbers.lenient_long, "stream_sale_id"),
    "full_date": (dates.sale_date, "sale_date"),
    "customer_id": (keys.member_id, "sale_customer_id"),
    "seller_id": (keys.member_id, "sale_seller_id"),
    "product_id": (keys.member_id, "sale_product_id"),
    "store_key": (keys.store_key, "store_name", "store_phone", "store_email"),
    "supplier_email": (keys.supplier_key, "supplier_email", "supplier_name"),
    "sale_quantity": (numbers.lenient_int, "sale_quantity"),
    "sale_total_price": (numbers.amount, "sale_total_price"),
    "customer_age": (numbers.lenient_int, "customer_age"),
    "product_price": (numbers.lenient_double, "product_price"),
    "product_quantity": (numbers.lenient_int, "product_quantity"),
    "product_weight": (numbers.lenient_double, "product_weight"),
    "product_rating": (numbers.lenient_double, "product_rating"),
    "product_reviews": (numbers.lenient_long, "product_reviews"),
}
_DATE_DERIVED_COLUMNS = frozenset(DIM_DATE.columns) - {"full_date"}


def flat_columns(*tables: StarTable) -> tuple[str, ...]:
    """Return the flat sale columns needed to build the given tables."""
    return tuple(
        dict.fromkeys(
            table.flat_name(column) for table in tables for column in table.columns
        )
    )


SALE_COLUMNS = flat_columns(*STAR_TABLES)


def _get_column_rule(name: str) -> tuple:
    return _COLUMN_RULES.get(name, (empty_to_null, name))


@cache
def typed_column(name: str) -> Column:
    """Build the expression for a flat sale column from raw fields. Cached because it takes many JVM calls."""
    convert, *fields = _get_column_rule(name)
    return convert(*map(F.col, fields)).alias(name)


@cache
def _total_rejection_reason() -> Column:
    return F.when(numbers.is_unstorable_amount(F.col("sale_total_price")), "bad_total")


def decode_and_validate(
    messages: DataFrame,
    fields: Iterable[str] = (),
    values: JsonValues = JsonValues.TEXT,
) -> DataFrame:
    """Decode the given fields and add `reason`: `null_payload`, `not_an_object`, `bad_total`, or null if valid."""
    decoded = decode(messages, dict.fromkeys((*fields, "sale_total_price")), values)
    reason = F.when(F.isnull("payload"), "null_payload").when(
        ~F.col("is_object"), "not_an_object"
    )
    return decoded.withColumn("reason", reason.otherwise(_total_rejection_reason()))


def sales_from_messages(
    messages: DataFrame,
    columns: Iterable[str] = SALE_COLUMNS,
    values: JsonValues = JsonValues.TEXT,
) -> DataFrame:
    """Convert each batch or streaming message to a flat sale, decoding only the fields needed for `columns`."""
    columns = tuple(columns)
    source_columns = _source_columns(columns)
    validated = decode_and_validate(
        messages,
        (field for name in source_columns for field in _get_column_rule(name)[1:]),
        values,
    )
    return _build_flat_sales(
        validated,
        [typed_column(name) for name in source_columns],
        F.col("payload"),
        columns,
    )


def sales_from_records(
    records: DataFrame,
    columns: Iterable[str] = SALE_COLUMNS,
    verbatim: Iterable[str] = (),
) -> DataFrame:
    """Convert each landed CSV record to a flat sale, using the sale ID that the publisher would assign.

    Fields in `verbatim` are passed through unchanged and must not overlap with `columns`.
    """
    columns = tuple(columns)
    sale_id = keys.record_sale_id(F.col("file_name"), F.col("id")).alias("sale_id")
    typed_columns = [
        sale_id if name == "sale_id" else typed_column(name)
        for name in _source_columns(columns)
    ]
    payload = F.expr(f"to_json(struct({', '.join(RECORD_FIELDS)}))")
    return _build_flat_sales(
        records.withColumn("reason", _total_rejection_reason()),
        [*typed_columns, *map(F.col, verbatim)],
        payload,
        columns,
    )


def _source_columns(columns: Iterable[str]) -> list[str]:
    """Replace date-derived columns with `full_date` so that the date is parsed only once."""
    return list(
        dict.fromkeys(
            "full_date" if name in _DATE_DERIVED_COLUMNS else name for name in columns
        )
    )


def _build_flat_sales(
    validated: DataFrame,
    typed_columns: list[Column],
    payload: Column,
    columns: tuple[str, ...],
) -> DataFrame:
    position_columns = [name for name in POSITION_COLUMNS if name in validated.columns]
    sales = validated.select(
        *position_columns,
        *typed_columns,
        "reason",
        F.when(F.isnotnull("reason"), payload).alias("payload"),
    )
    if _DATE_DERIVED_COLUMNS.isdisjoint(columns):
        return sales
    calendar_columns = dates.calendar_columns("full_date")
    return sales.withColumns(
        {name: expr for name, expr in calendar_columns.items() if name in columns}
    )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the flat sales that passed validation."""
    return sales.filter("reason IS NULL").drop("reason", "payload")


def reject_nul_characters(sales: DataFrame) -> DataFrame:
    """Reject sales containing U+0000 with reason `nul_character`, and escape that character in every payload."""
    columns = [name for name in SALE_COLUMNS if name in sales.columns]
    string_columns = (
        name for name, dtype in sales.dtypes if dtype == "string" and name in columns
    )
    has_nul = F.isnull("reason") & F.concat_ws("", *string_columns).contains("\0")
    escaped_payload = F.replace("payload", F.lit("\0"), F.lit(r"\u0000"))
    payload = F.when(has_nul, F.to_json(F.struct(*columns))).otherwise(escaped_payload)
    reason = F.when(has_nul, "nul_character").otherwise(F.col("reason"))
    return sales.withColumns({"reason": reason, "payload": payload})


def _position_sql(df: DataFrame) -> str:
    existing_columns = set(df.columns)
    field_exprs = (
        name if name in existing_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in POSITION_COLUMNS.items()
    )
    return f"struct({', '.join(field_exprs)})"


def feed_position_column(df: DataFrame) -> Column:
    """Return the feed position as a sortable struct, with null for position columns missing from `df`."""
    return F.expr(_position_sql(df))


def feed_position_literal(position: Mapping[str, object]) -> Column:
    """Return a feed position as a struct literal, with null for omitted fields."""
    string_values = {
        name: str(value) for name, value in position.items() if value is not None
    }
    return F.struct(
        *(
            F.lit(string_values.get(name)).cast(dtype).alias(name)
            for name, dtype in POSITION_COLUMNS.items()
        )
    )


def build_star_rows(sales: DataFrame, table: StarTable) -> DataFrame:
    """Build one versioned row of `table` per valid sale. Deduplication by key is left to the target.

    Every valid sale contributes dimension rows, including sales that a later record overwrites.
    """
    columns = (f"{table.flat_name(column)} AS {column}" for column in table.columns)
    return sales.filter("reason IS NULL").selectExpr(
        *columns, f"{_position_sql(sales)} AS {VERSION}"
    )


def build_rejected_rows(sales: DataFrame) -> DataFrame:
    """Build one `rejected_sales` row per invalid sale."""
    return sales.filter("reason IS NOT NULL").select(
        feed_position_column(sales).alias("feed_position"), "reason", "payload"
    )
