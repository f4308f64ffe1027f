"""Builders for small test tables. All names, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schema import (
    CSV_FILES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    RECORD_FIELDS,
    SALE_MESSAGES,
    SALE_RECORDS,
    STAR_TABLES,
    Table,
)

START_TIME = datetime(2024, 7, 1, 23, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def write_parquet(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing fields with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all ten tables to `folder`, leaving unspecified tables empty."""
    for table in (CSV_FILES, SALE_RECORDS, SALE_MESSAGES, *STAR_TABLES):
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write each text file to `folder` atomically, so a file watcher never sees a partial file."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / ".incoming").write_bytes(content.encode())
        (folder / ".incoming").rename(folder / name)
    return str(folder)


def message(
    offset: int,
    payload: dict | str | None,
    partition: int = 0,
    seconds: float | None = None,
) -> dict:
    """Build a `sale_messages` row, timestamped `offset` seconds after `START_TIME` by default."""
    return {
        "topic_partition": partition,
        "msg_offset": offset,
        "appended_at": START_TIME
        + timedelta(seconds=offset if seconds is None else seconds),
        "payload": (
            json.dumps(payload, ensure_ascii=False)
            if isinstance(payload, dict)
            else payload
        ),
    }


def append_to_topic(topic_dir: Path, messages: list[dict]) -> None:
    """Append messages to a directory-backed topic as a new Parquet file."""
    write_parquet(
        topic_dir / f"part-{len(list(topic_dir.glob('*.parquet'))):03}.parquet",
        SALE_MESSAGES,
        messages,
    )


def date_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def date_row(day: date) -> dict:
    date_parts = {"year_num": day.year, "month_num": day.month, "day_num": day.day}
    return {"date_key": date_key(day), "full_date": day, **date_parts}


def fact(sale_id: int, **columns) -> dict:
    """Build a `fact_sales` row, using defaults for any dimension keys not given in `columns`."""
    dimension_keys = {
        "date_key": 20230301,
        "customer_id": 1,
        "seller_id": 1,
        "product_id": 1,
    }
    return {
        "sale_id": sale_id,
        **dimension_keys,
        "store_key": "shop||",
        "supplier_email": "a@example.test",
        **columns,
    }


def csv_text(rows: list[list[str]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    " a",
    "b|",
    "|b",
    "é\tя",
    'say "hi", twice',
    "two\r\n\r\nlines",
    "\\",
    "🐈",
]
_IDS = [
    None,
    "",
    " ",
    "0",
    "2",
    "3",
    " 4 ",
    "+5",
    "6.9",
    "007",
    "-8",
    "1e1",
    "abc",
    "99999999999",
    "99999999999.5",
]
_NUMBERS = [
    *_IDS,
    "NaN",
    "-Infinity",
    "inf",
    "1e400",
    "1e19",
    "9223372036854775808",
    ".5",
    "5.",
    "1d",
    "1,2",
    "1_0",
]
_TOTALS = [
    None,
    "",
    " ",
    "5",
    "5.00",
    "1.005",
    "-0.125",
    "$9.90",
    "999999999999.994",
    "1.5e2",
    "7.25",
    "7.25",
    "7.25",
]
_BAD_TOTALS = ["NaN", "1e12", "-999999999999.995", "Infinity"]
_DATES = [
    None,
    "",
    " ",
    "n/a",
    "7/1/2024",
    "6/24/2024",
    "\t7/9/2024 ",
    "2/30/2024",
    "2/31/2023",
    "003/1/2023",
    "13/1/2024",
    "3/5/24",
    "1/1/1970",
    "10/10/1582",
    "12/31/9999",
    "1/1/0001",
]
_STORE_KEYS = ["web||", "||", "a||", "a ||", "A||", "|a|", "||a", "||a ", "￮||", "🐈||"]
_SUPPLIER_KEYS = ["a", "a ", " ", "unknown+", "unknown+_", "unknown+a", "Unknown+a"]
_FILE_NAMES = [
    "MOCK_DATA (1).csv",
    "MOCK_DATA (10).csv",
    "MOCK_DATA (2).csv",
    "MOCK_DATA (1) (2).csv",
    "MOCK_DATA (001) 5%+.csv",
    "MOCK_DATA (copy 2).csv",
    "MOCK_DATA (1)￮.csv",
    "MOCK_DATA (1)🐈.csv",
    "mock_data (3).csv",
    "MOCK_DATA.csv",
    "MOCK_DATA (4).csv.bak",
]


class _RandomRowGenerator(random.Random):
    def mostly(self, common_value, alternatives: list):
        """Return `common_value` half the time to simulate a hot key, otherwise a random alternative."""
        return common_value if self.random() < 0.5 else self.choice(alternatives)

    def record(self) -> dict:
        record = {
            field: self.mostly("a", _TEXTS) if self.random() < 0.3 else "a"
            for field in RECORD_FIELDS
        }
        numeric_fields = (
            "sale_quantity",
            "customer_age",
            "product_price",
            "product_quantity",
            "product_weight",
        )
        return record | {
            **{
                field: self.mostly("1", _IDS)
                for field in ("sale_customer_id", "sale_seller_id", "sale_product_id")
            },
            **{
                field: self.mostly("2", _NUMBERS)
                for field in (*numeric_fields, "product_rating", "product_reviews")
            },
            "id": self.mostly(
                "1", [*map(str, range(40)), *_IDS, "1_0", "1__0", "1000001"]
            ),
            "sale_date": self.choice(_DATES),
            "sale_total_price": self.choice(
                _BAD_TOTALS if self.random() < 0.03 else _TOTALS
            ),
            "store_name": self.mostly(
                "web", [*_TEXTS, "🐈" * 499 + "x", "🐈" * 499 + "xy"]
            ),
            "supplier_email": self.mostly(
                "", [*_TEXTS, "e" * 512 + "1", "e" * 512 + "2", "unknown+a"]
            ),
        }

    def payload(self) -> dict | str | None:
        sale_id = self.mostly(
            1_000_001,
            [*range(1_000_000, 1_000_040), None, "", "x", "1000002", 0, -5, 2**63 - 1],
        )
        valid_json = json.dumps(
            self.record() | {"stream_file_index": 1, "stream_sale_id": sale_id}
        )
        edge_cases = [
            None,
            "",
            "ping",
            "3",
            "null",
            f"[{valid_json}]",
            valid_json[:-9],
            valid_json.replace('"', "'"),
            f" \n{valid_json} #}}",
            "{}",
        ]
        edge_cases += [
            {
                "id": 7,
                "sale_customer_id": 3,
                "sale_quantity": -2,
                "extra": {"id": "9"},
                "store_name": True,
            }
        ]
        return valid_json if self.random() < 0.9 else self.choice(edge_cases)

    def messages(self, count: int) -> list[dict]:
        offsets = {0: -70, 1: 2**40, 5: 60}
        seconds = 0.0
        messages = []
        for _ in range(count):
            partition = self.mostly(0, [1, 5])
            offsets[partition] += self.mostly(1, [1, 1, 2, 3, 64, 65, 1000])
            seconds += self.choice(
                [0, 0, 0, 0, 100, 300, 300, 3600, 43_200, 86_400] * 4 + [0.001]
            )
            messages.append(
                message(offsets[partition], self.payload(), partition, seconds)
            )
        messages += self.sample(messages, count // 10) + [self.choice(messages)] * (
            count // 2
        )
        self.shuffle(messages)
        return messages

    def csv_content(self) -> str:
        header = self.sample([*RECORD_FIELDS, "note"], self.choice([51, 51, 49]))
        records = [
            [record.get(name) or "" for name in header]
            for record in (self.record() for _ in range(25))
        ]
        ragged_rows = [
            self.mostly(values, [values] * 4 + [values[:7], [*values, "surplus"], []])
            for values in records
        ]
        text = csv_text([header, *ragged_rows], self.choice(["\n", "\r\n"]))
        return self.choice([text, text.rstrip("\r\n")])

    def member(self, table: Table, key) -> dict:
        values_by_type = {
            "string": _TEXTS,
            "int": [None, 0, 2],
            "bigint": [None, 2**62],
            "double": [
                None,
                0.0,
                -3.0,
                1.0,
                2.0,
                4.5,
                5.0,
                1e300,
                float("nan"),
                float("inf"),
            ],
        }
        common_values = {"string": "a", "int": None, "bigint": 2**62, "double": 1.0}
        row = {
            name: self.mostly(common_values[dtype], values_by_type[dtype])
            for name, dtype in table.columns.items()
        }
        return (
            row
            | {name: self.choice(_DATES) for name in row if name.endswith("_date")}
            | {table.key[0]: key}
        )

    def fact(self, sale_id: int, days: list[date]) -> dict:
        totals = [
            None,
            0,
            5,
            Decimal("7.25"),
            Decimal("-7.25"),
            Decimal("999999999999.99"),
            *range(10, 40),
        ]
        return {
            "sale_id": sale_id,
            "date_key": self.choice([*map(date_key, days), 20991231]),
            **{
                name: self.mostly(1, range(-1, 14))
                for name in ("customer_id", "seller_id")
            },
            "product_id": self.choice([1, 1, 1, 1, -70, 0, 2, 3, 4, 64, 129]),
            "store_key": self.mostly("web||", ["web||"] * 9 + [*_STORE_KEYS, "gone||"]),
            "supplier_email": self.mostly("a", [*_SUPPLIER_KEYS, "gone"]),
            "sale_quantity": self.mostly(2, [None, 0, -1, 3, 2**31 - 1, -(2**31)]),
            "sale_total_price": self.mostly(Decimal("7.25"), totals),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten tables from small pools of edge-case values to force key collisions and ties."""
    generator = _RandomRowGenerator(seed)
    days = [date(1970, 1, 1), date(2020, 12, 31), date(2022, 3, 2)]
    days += [date(2022, 12, 25) + timedelta(days=6 * step) for step in range(18)]
    contents = [generator.csv_content() for _ in _FILE_NAMES] + [
        "",
        csv_text([list(RECORD_FIELDS)]),
    ]
    file_names = [*_FILE_NAMES, "MOCK_DATA (5).csv", "MOCK_DATA (6).csv"]
    dimension_keys = {
        DIM_CUSTOMER: [0, 1, 2, 3, *range(5, 25)],
        DIM_SELLER: [1, 2, *range(4, 12)],
        DIM_PRODUCT: [-70, 0, 1, 2, 3, 5, 10, 64],
        DIM_STORE: _STORE_KEYS,
        DIM_SUPPLIER: [*_SUPPLIER_KEYS, "idle"],
    }
    return {
        "csv_files": [
            {"file_name": name, "modified_at": START_TIME, "content": content}
            for name, content in zip(file_names, contents)
        ],
        "sale_records": [
            {
                "file_name": generator.mostly(file_names[0], file_names),
                "row_num": row_num,
                **generator.record(),
            }
            for row_num in range(1, 400)
        ],
        "sale_messages": generator.messages(400),
        "dim_date": [date_row(day) for day in [*days, date(2030, 1, 1)]],
        **{
            table.name: [generator.member(table, key) for key in keys]
            for table, keys in dimension_keys.items()
        },
        "fact_sales": [
            generator.fact(sale_id, days)
            for sale_id in [-3, 0, *range(999_400, 1_000_020)]
        ],
    }
