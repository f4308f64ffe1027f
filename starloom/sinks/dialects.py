"""Column type mappings for each supported database dialect."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from starloom.schema import (
    AMOUNT_TYPE,
    ARRIVAL_ORDER,
    POSITION_TYPE,
    PUBLISH_ORDER,
    Table,
)

_MICROSECOND_TIMESTAMP_OPTIONS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


class TypeMapping(NamedTuple):
    """A database type and the Spark SQL templates that convert to and from it. `{0}` is the column placeholder."""

    sql_type: str
    save: str = "{0}"
    load: str = "{0}"


@dataclass(frozen=True)
class Dialect:
    """A database's mappings for each Spark type, with a separate mapping for string key columns."""

    connector_class: str
    types: Mapping[str, TypeMapping]
    text_key: TypeMapping
    binary: str
    stores_nul: bool = True
    inserts_in_parallel: bool = True

    def storage(self, table: Table, column: str) -> TypeMapping:
        dtype = table.columns[column]
        mapping = (
            self.text_key
            if dtype == "string" and column in table.required
            else self.types[dtype]
        )
        return TypeMapping(
            mapping.sql_type,
            mapping.save.format(column),
            f"CAST({mapping.load.format(column)} AS {dtype})",
        )


_STANDARD_TYPES = {
    "smallint": TypeMapping("SMALLINT"),
    "int": TypeMapping("INTEGER"),
    "bigint": TypeMapping("BIGINT"),
    AMOUNT_TYPE: TypeMapping("NUMERIC(14, 2)"),
    POSITION_TYPE: TypeMapping(
        "VARCHAR(1024)",
        f"to_json({{0}}, {_MICROSECOND_TIMESTAMP_OPTIONS})",
        f"from_json({{0}}, '{POSITION_TYPE}', {_MICROSECOND_TIMESTAMP_OPTIONS})",
    ),
}

POSTGRESQL = Dialect(
    "org.postgresql.Driver",
    _STANDARD_TYPES
    | {
        "string": TypeMapping("TEXT"),
        "double": TypeMapping("DOUBLE PRECISION"),
        "date": TypeMapping("DATE"),
    },
    text_key=TypeMapping("VARCHAR(512)"),
    binary="BYTEA",
    stores_nul=False,
)

DERBY = Dialect(
    "org.apache.derby.jdbc.EmbeddedDriver",
    _STANDARD_TYPES
    | {
        "string": TypeMapping("CLOB"),
        # Derby does not support NaN or infinity (stored as null), or year 0, which can appear in a sale date.
        "double": TypeMapping("DOUBLE", "IF(abs({0}) < double('Infinity'), {0}, NULL)"),
        "date": TypeMapping("CHAR(10)", "CAST({0} AS string)"),
    },
    # Derby ignores trailing spaces in comparisons, so keys get a terminator. Lengths are in UTF-16 code units.
    text_key=TypeMapping(
        "VARCHAR(1025)", "concat({0}, '.')", "substring({0}, 1, length({0}) - 1)"
    ),
    binary="VARCHAR(2048) FOR BIT DATA",
    # Derby fails instead of waiting when multiple connections generate a table's identity values concurrently.
    inserts_in_parallel=False,
)

_DIALECTS = {"jdbc:postgresql:": POSTGRESQL, "jdbc:derby:": DERBY}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for prefix, dialect in _DIALECTS.items():
        if url.startswith(prefix):
            return dialect
    raise ValueError(f"the database URL must start with one of {', '.join(_DIALECTS)}")


def sortable_bytes_sql(position_col: str) -> str:
    """Build Spark SQL that encodes a feed position as bytes, preserving Spark's sort order in the database."""

    def encode_integer(expr: str) -> str:
        # Flip the sign bit so that negative numbers sort first.
        return f"unhex(lpad(hex(CAST({expr} AS bigint) ^ shiftleft(1L, 63)), 16, '0'))"

    def encode_field(expr: str, dtype: str) -> str:
        if dtype == "string":
            encoded = f"CAST({expr} AS binary), X'00'"
        elif dtype == "timestamp_ntz":
            encoded = encode_integer(
                f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {expr})"
            )
        else:
            encoded = encode_integer(expr)
        return f"coalesce(concat(X'01', {encoded}), X'00')"

    # A null sequence adds no bytes; a non-null one has a prefix that sorts after the first byte of any other field.
    sequence_expr = (
        f"coalesce(concat(X'02', {encode_integer(f'{position_col}.sequence')}), X'')"
    )
    exprs = (
        encode_field(f"{position_col}.{name}", dtype)
        for name, dtype in (ARRIVAL_ORDER | PUBLISH_ORDER).items()
    )
    return f"concat({sequence_expr}, {', '.join(exprs)})"
