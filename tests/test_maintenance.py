"""Tests for star schema validation, repair, migration and export jobs, using hand-written synthetic rows."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from starloom.ingest.decoding import quarantine_bad_messages
from starloom.ingest.export import export_star_to_csv
from starloom.plans.layout import FactLayout, lay_out_fact_sales
from starloom.plans.repair import infer_missing_members
from starloom.plans.surrogates import SURROGATE_KEY_SPECS, assign_surrogate_keys
from starloom.quality.resends import resent_record_files
from starloom.quality.topic import message_field_drift
from starloom.reports.returns import match_returns_to_sales
from starloom.schema import MESSAGE_FIELDS, RECORD_FIELDS
from starloom.sources.tables import open_tables
from tests.comparison import assert_same_rows, query_rows
from tests.handmade import date_row, fact, message, write_tables

# Dimension members referenced by a default `fact` row.
MEMBERS = {
    "dim_date": [date_row(date(2023, 3, 1))],
    "dim_customer": [{"customer_id": 1}],
    "dim_seller": [{"seller_id": 1}],
    "dim_product": [
        {"product_id": 1, "product_description": ' two\r\nlines, "quoted"\r'}
    ],
    "dim_store": [{"store_key": "shop||", "store_name": "shop"}],
    "dim_supplier": [{"supplier_email": "a@example.test"}],
}


def collect_keys(star, table) -> list:
    return sorted(row[0] for row in star.read(table).collect())


def test_quarantine_fails_on_duplicate_write(spark, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: [original_write(writer, path, "append") for _ in "12"],
    )
    with pytest.raises(RuntimeError, match="exactly once"):
        quarantine_bad_messages(
            spark, write_tables(tmp_path, sale_messages=[message(1, {})])
        )


def test_layout_fails_when_written_facts_differ_from_source(
    spark, tmp_path, monkeypatch
):
    original_write = FactLayout._write_copy
    monkeypatch.setattr(
        FactLayout,
        "_write_copy",
        lambda layout, facts, by: original_write(layout, facts.replace(7, 8), by),
    )
    with pytest.raises(RuntimeError, match="differ from their source"):
        lay_out_fact_sales(
            spark, write_tables(tmp_path, fact_sales=[fact(1, sale_quantity=7)])
        )


def test_missing_members_are_inferred_except_for_invalid_date_keys(spark, tmp_path):
    facts = [
        fact(1, customer_id=2),
        fact(2, customer_id=2, date_key=20230302),
        fact(3, date_key=20231340),
    ]
    data_dir = write_tables(tmp_path, fact_sales=facts, **MEMBERS)
    counts = {
        row[0]: row[1:] for row in infer_missing_members(spark, data_dir).collect()
    }
    assert counts == dict.fromkeys(MEMBERS, (1, 0, 0)) | {
        "dim_customer": (1, 1, 0),
        "dim_date": (1, 1, 1),
    }


def test_field_drift_reports_counts_and_timestamps_for_absent_and_unknown_fields(
    spark, tmp_path
):
    full_payload = dict.fromkeys(MESSAGE_FIELDS)
    partial_payload = dict.fromkeys(MESSAGE_FIELDS[1:])
    messages = [
        message(1, full_payload),
        message(2, partial_payload),
        message(3, partial_payload | {"coupon": 1}),
        message(4, "{"),
    ]
    _, second_ts, third_ts, _ = (row["appended_at"] for row in messages)
    drift = message_field_drift(
        spark, write_tables(tmp_path, sale_messages=messages)
    ).collect()
    assert sorted(drift) == [
        ("coupon", "unknown", 1, third_ts, third_ts),
        ("id", "absent", 2, second_ts, third_ts),
    ]


def test_resent_file_is_double_counted_only_with_different_file_number(spark, tmp_path):
    ids_by_file = {
        "a (1).csv": "12",
        "b (1).csv": "12",
        "c (2).csv": "12",
        "reordered (3).csv": "21",
        "short (4).csv": "1",
    }
    records = [
        {"file_name": name, "row_num": n, "id": id_}
        for name, ids in ids_by_file.items()
        for n, id_ in enumerate(ids, 1)
    ]
    resent = resent_record_files(
        spark, write_tables(tmp_path, sale_records=records)
    ).collect()
    assert sorted(resent) == [
        ("b (1).csv", "a (1).csv", 2, False),
        ("c (2).csv", "a (1).csv", 2, True),
    ]


def test_returns_match_latest_purchase_and_are_flagged_once_refunds_exceed_it(
    spark, tmp_path
):
    facts = [
        fact(sale_id, sale_total_price=Decimal(total))
        for sale_id, total in enumerate([-1, 10, -4, -6, -500, 7, -7])
    ]
    matched = match_returns_to_sales(
        spark, write_tables(tmp_path, fact_sales=facts, **MEMBERS)
    ).orderBy("sale_id")
    actual = matched.select("refund", "purchase_sale_id", "is_overdrawn").collect()
    assert actual == [
        (1, None, None),
        (4, 1, False),
        (6, 1, False),
        (500, 1, True),
        (7, 5, False),
    ]


def test_surrogate_keys_are_stable_when_new_natural_keys_sort_earlier(spark, tmp_path):
    for run, store_name in enumerate(("middle", "middle", "first")):
        records = [
            {"file_name": f"run {run} (1).csv", "row_num": 1, "store_name": store_name}
        ]
        data_dir = write_tables(
            tmp_path / str(run), fact_sales=[fact(1)], sale_records=records, **MEMBERS
        )
        facts = assign_surrogate_keys(spark, data_dir, f"{tmp_path}/star")
    assert sorted(facts.select("sale_id", "store_id", "supplier_id").collect()) == [
        (1, 1, 1),
        (1_000_000, 3, 0),
    ]
    stores = (
        open_tables(spark, f"{tmp_path}/star")
        .read(SURROGATE_KEY_SPECS[0].numbered)
        .select("store_id", "store_name")
    )
    assert sorted(stores.collect()) == [(1, "shop"), (2, "middle"), (3, "first")]


def test_export_writes_standard_csv_and_reports_columns_changed_on_reload(
    spark, tmp_path
):
    facts = [
        fact(2_000_010),
        fact(2_000_009, date_key=1, store_key="gone||"),
        fact(-5, sale_total_price=Decimal("0.10")),
    ]
    exported = export_star_to_csv(
        spark, write_tables(tmp_path, fact_sales=facts, **MEMBERS), f"{tmp_path}/out"
    )
    description = MEMBERS["dim_product"][0]["product_description"]
    assert sorted(exported.collect()) == [
        (-5, "MOCK_DATA (0).csv", 1, "3/1/2023", "shop", description, ""),
        (2_000_009, "MOCK_DATA (2).csv", 1, "", "", description, "date_key,store_key"),
        (2_000_010, "MOCK_DATA (2).csv", 2, "3/1/2023", "shop", description, ""),
    ]
    with open(
        tmp_path / "out" / "MOCK_DATA (0).csv", encoding="utf-8", newline=""
    ) as file:
        (record,) = csv.DictReader(file)
    assert tuple(record) == RECORD_FIELDS
    assert (
        record["id"],
        record["sale_total_price"],
        record["product_description"],
    ) == ("-5", "0.10", description)


def test_export_quotes_supplier_keys_and_formats_numbers(spark, tmp_path):
    product = {
        "product_id": 1,
        "product_price": float("nan"),
        "product_weight": 1e300,
        "product_quantity": -2,
    }
    members = MEMBERS | {
        "dim_product": [product],
        "dim_supplier": [{"supplier_email": '"a",', "supplier_name": "b,"}],
    }
    facts = [fact(1, supplier_email='"a",'), fact(2, supplier_email="gone\n")]
    export_star_to_csv(
        spark, write_tables(tmp_path, fact_sales=facts, **members), f"{tmp_path}/out"
    )
    fields = (
        "supplier_email",
        "supplier_name",
        "product_price",
        "product_weight",
        "product_quantity",
    )
    with open(
        tmp_path / "out" / "MOCK_DATA (0).csv", encoding="utf-8", newline=""
    ) as file:
        values = [
            [record[field] for field in fields] for record in csv.DictReader(file)
        ]
    assert values == [
        ['"a",', "b,", "NaN", "1.0E300", "-2"],
        ["gone\n", "", "NaN", "1.0E300", "-2"],
    ]


def test_export_keeps_facts_with_null_keys_and_fans_out_on_duplicate_keys(
    spark, tmp_path
):
    null_key_fact = {"sale_id": 1, "sale_quantity": 7}
    facts = [null_key_fact, fact(2, store_key="twice"), fact(3), fact(3), fact(None)]
    stores = [("shop||", None), ("twice", "a,b"), ("twice", 'c"'), (None, "keyless")]
    members = MEMBERS | {
        "dim_store": [{"store_key": key, "store_name": name} for key, name in stores]
    }
    exported = export_star_to_csv(
        spark, write_tables(tmp_path, fact_sales=facts, **members), f"{tmp_path}/out"
    )
    assert sorted(
        exported.select("sale_id", "store_name", "changed_columns").collect()
    ) == [
        (1, "", "date_key,customer_id,seller_id,product_id,store_key,supplier_email"),
        (2, "a,b", "store_key"),
        (2, 'c"', "store_key"),
        *[(3, "", "store_key")] * 4,
    ]
    with open(
        tmp_path / "out" / "MOCK_DATA (0).csv", encoding="utf-8", newline=""
    ) as file:
        records = list(csv.DictReader(file))
    assert [record["id"] for record in records] == ["", "1", "2", "2", "3", "3"]
    assert records[1] == dict.fromkeys(RECORD_FIELDS, "") | {
        "id": "1",
        "sale_quantity": "7",
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_export_preserves_all_facts_and_text_columns(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """SELECT sale_id, coalesce(store_name, ''), coalesce(product_description, '')
        FROM fact_sales LEFT JOIN dim_store USING (store_key) LEFT JOIN dim_product USING (product_id)"""
    exported = export_star_to_csv(spark, data_dir).select(
        "sale_id", "store_name", "product_description"
    )
    assert_same_rows(exported.collect(), query_rows(data_dir, expected_sql))
