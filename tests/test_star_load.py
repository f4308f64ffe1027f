"""Tests for the streaming load into folder and database sinks, using synthetic messages."""

from __future__ import annotations

import math
import os
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from starloom.crosscheck import crosscheck_sql
from starloom.plans.backfill import backfill_star
from starloom.plans.conform import sales_from_messages, build_star_rows
from starloom.plans.load import load_messages
from starloom.quality.integrity import UnsoundStarError, validate_star_integrity
from starloom.reports.partners import seller_ranking
from starloom.schema import (
    CSV_FILES,
    DIM_SELLER,
    DIM_STORE,
    FACT_SALES,
    REJECTED_SALES,
    SALE_MESSAGES,
    STAR_TABLES,
    Table,
)
from starloom.settings import Settings
from starloom.sinks.database import StarDatabase, embedded_database
from starloom.sinks.target import MicroBatch, UnitOfWork
from starloom.sources.tables import open_tables
from starloom.streaming.archive import start_archiver
from starloom.streaming.drills import replay_star_load, resume_star_load
from starloom.streaming.end_to_end import (
    broker_star_load,
    csv_to_star_load,
    running_live,
)
from starloom.streaming.progress import stream_load_progress
from tests.comparison import assert_matches_sql
from tests.handmade import fact, message, write_files, write_parquet, write_tables


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield StarDatabase(spark, url)


@pytest.fixture(params=["folder", "database"])
def settings(request, tmp_path) -> Settings:
    target = (
        request.getfixturevalue("database").url
        if request.param == "database"
        else tmp_path / "star"
    )
    return Settings(topic=tmp_path / "topic", target=target)


def column(star, table, column_name: str) -> list:
    return [
        value
        for (value,) in star.read(table)
        .orderBy(*table.key)
        .select(column_name)
        .collect()
    ]


def nullify_non_finite(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in rows
    ]


def test_quarantines_nul_characters_when_database_cannot_store_them(spark, database):
    assert not StarDatabase(spark, "jdbc:postgresql://unused/sales").stores_nul
    database.stores_nul = False
    database.create([*STAR_TABLES, REJECTED_SALES])
    messages = [
        message(1, {"id": 1}),
        message(2, {"id": 2, "store_city": "a\0b"}),
        message(3, "\0"),
    ]
    load_messages(
        spark.createDataFrame(messages, SALE_MESSAGES.ddl), database, "quarantine"
    )
    assert column(database, FACT_SALES, "sale_id") == [1]
    assert column(database, REJECTED_SALES, "reason") == [
        "nul_character",
        "not_an_object",
    ]
    assert all(
        "\0" not in payload and r"\u0000" in payload
        for payload in column(database, REJECTED_SALES, "payload")
    )


def test_generates_postgresql_ddl_and_merge_statements(spark):
    postgresql = StarDatabase(spark, "jdbc:postgresql://unused/sales")
    table_ddl, *index_ddl = postgresql.create_statements(FACT_SALES)
    assert table_ddl.startswith(
        "CREATE TABLE fact_sales (sale_id BIGINT NOT NULL, date_key BIGINT NOT NULL, "
    )
    assert (
        "store_key VARCHAR(512) NOT NULL" in table_ddl
        and table_ddl.count("FOREIGN KEY") == 6
    )
    assert (
        "sale_total_price NUMERIC(14, 2), row_version BYTEA, PRIMARY KEY (sale_id)"
        in table_ddl
    )
    assert index_ddl == [
        f"CREATE INDEX sales_by_{name} ON fact_sales ({name})"
        for name in ("date_key", "customer_id")
    ]
    assert postgresql.merge_statement(
        Table("notes", {"id": "bigint", "note": "string"}, key=("id",)), "stage"
    ) == (
        "MERGE INTO notes stored USING stage staged ON stored.id = staged.id "
        "WHEN MATCHED AND (stored.row_version IS NULL OR stored.row_version < staged.row_version) "
        "THEN UPDATE SET note = staged.note, row_version = staged.row_version "
        "WHEN NOT MATCHED THEN INSERT (id, note, row_version) VALUES (staged.id, staged.note, staged.row_version)"
    )


def test_database_rolls_back_all_tables_on_foreign_key_violation(spark, database):
    database.create(STAR_TABLES)
    sales_df = sales_from_messages(
        spark.createDataFrame([message(1, {})], SALE_MESSAGES.ddl)
    )
    changes = {
        table: build_star_rows(sales_df, table)
        for table in STAR_TABLES
        if table is not DIM_STORE
    }
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.commit(changes, UnitOfWork(1, MicroBatch("stream", 0)))
    assert all(database.read(table).isEmpty() for table in STAR_TABLES)
    assert not database.has_applied(MicroBatch("stream", 0))


def test_database_load_is_idempotent_under_task_retries(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [original_jdbc(*args) for _ in range(2)]
    )
    database.create(STAR_TABLES)
    load_messages(
        spark.createDataFrame(
            [message(n, {"id": n}) for n in (1, 2)], SALE_MESSAGES.ddl
        ),
        database,
    )
    assert column(database, FACT_SALES, "sale_id") == [1, 2]


def test_existing_unversioned_table_supports_upserts_and_reports(spark, database):
    sellers_df = spark.createDataFrame(
        [{"seller_id": n, "country": "old"} for n in (1, 2)], DIM_SELLER.ddl
    )
    unversioned_table = replace(DIM_SELLER, first_wins=True)
    database.create([unversioned_table])
    database.commit({unversioned_table: sellers_df}, UnitOfWork())

    database.create(STAR_TABLES)
    sale = message(
        1, {"sale_seller_id": "1", "seller_country": "new", "sale_date": "3/1/2024"}
    )
    load_messages(spark.createDataFrame([sale], SALE_MESSAGES.ddl), database)
    assert column(database, DIM_SELLER, "country") == ["new", "old"]
    assert seller_ranking(spark, database.url).collect() == [
        (2024, 1, "new", 1, 0, 1, None)
    ]


@pytest.mark.parametrize(
    ("latest_by", "total"), [("arrival", "1.00"), ("file", "2.00")]
)
def test_live_pipeline_ingests_new_files(spark, tmp_path, latest_by, total):
    input_dir = write_files(tmp_path / "in", {})
    settings = Settings(
        csv_source=input_dir,
        topic=tmp_path / "topic",
        topic_partitions=2,
        target=tmp_path / "star",
        latest_by=latest_by,
    )
    with running_live(spark, settings) as jobs:
        for version in (2, 1):
            write_files(
                Path(input_dir),
                {
                    f"MOCK_DATA (1) v{version}.csv": f"id,sale_total_price\n1,{version}\n"
                },
            )
            for job in jobs:
                job.catch_up()
    assert not spark.streams.active
    assert column(settings.open_folder(spark), FACT_SALES, "sale_total_price") == [
        Decimal(total)
    ]


def test_live_pipeline_keeps_latest_arrival_across_batches(spark, tmp_path):
    csv_files = [
        {
            "file_name": f"MOCK_DATA (1) v{n}.csv",
            "content": f"id,sale_quantity\n1,0\n1,{n}\n",
        }
        for n in (3, 2, 1)
    ]
    for index, csv_file in enumerate(csv_files):
        write_parquet(
            path := tmp_path / "csv_files.parquet" / f"{index}.parquet",
            CSV_FILES,
            [csv_file],
        )
        os.utime(path, (index + 1, index + 1))
    assert [
        row.sale_quantity
        for row in broker_star_load(spark, str(tmp_path), f"{tmp_path}/topic").collect()
    ] == [1]
    assert len(list(tmp_path.glob("topic/batch-*"))) == 3
    assert [
        row.sale_quantity for row in csv_to_star_load(spark, str(tmp_path)).collect()
    ] == [3]


def test_live_pipeline_loads_same_sale_ids_as_file_order_load(spark, awkward_dir):
    sale_ids_sql = f"SELECT sale_id FROM ({crosscheck_sql(csv_to_star_load)})"
    assert_matches_sql(
        broker_star_load(spark, awkward_dir).select("sale_id"),
        sale_ids_sql,
        awkward_dir,
    )


def test_progress_accounts_for_every_message(spark, tmp_path):
    messages = [message(offset, {"id": offset}) for offset in range(40)] + [
        message(40, None)
    ]
    progress_df = stream_load_progress(
        spark, write_tables(tmp_path, sale_messages=messages), batches=2
    )
    first, last = progress_df.orderBy("commit_num").collect()
    assert (first.backlog_messages, last.backlog_messages) == (last.message_count, 0)
    totals = [
        first[name] + last[name]
        for name in ("message_count", "fact_sales_rows", "rejected_sales_rows")
    ]
    assert totals == [41, 40, 1]
    assert first.dim_store_rows == 1 and first.duration_seconds > 0


def test_replay_is_idempotent_with_duplicates_missing_offsets_and_invalid_messages(
    spark, tmp_path
):
    no_offset = {"payload": message(0, {"id": 3})["payload"]}
    valid = [
        message(1, {"id": 1}),
        message(2, {"id": 1, "product_price": "NaN"}),
        message(3, {}),
    ]
    replay_df = replay_star_load(
        spark,
        write_tables(tmp_path, sale_messages=[*valid, no_offset, message(4, None)] * 2),
    )
    counts = {name: tuple(metrics) for name, *metrics in replay_df.collect()}
    assert counts == {table.name: (1, 1, 0, 3) for table in STAR_TABLES} | {
        "fact_sales": (3, 3, 0, 3)
    }


def test_resumed_load_counts_each_key_once_by_final_row(spark, tmp_path):
    defaults = {"date_key": 19700101, "customer_id": 0, "seller_id": 0, "product_id": 0}
    existing_facts = [
        fact(sale_id, **defaults, store_key="||", supplier_email="unknown+")
        for sale_id in range(1, 21)
    ]
    no_offset = {"payload": message(0, {"id": 3, "sale_quantity": 3})["payload"]}
    early = [
        message(1, {"id": 1, "sale_quantity": 1}),
        message(9, {"id": 2, "sale_quantity": 2}),
        message(3, {}),
    ]
    late = [message(4, {"id": 1}), message(2, {"id": 2}), message(3, {})]
    messages = [*early, no_offset, *late, message(5, None)]
    changes_df = resume_star_load(
        spark, write_tables(tmp_path, fact_sales=existing_facts, sale_messages=messages)
    )
    counts = {name: tuple(metrics) for name, *metrics in changes_df.collect()}
    assert counts == {table.name: (0, 1, 0, 1) for table in STAR_TABLES} | {
        "fact_sales": (20, 1, 1, 21)
    }


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        sorted(backfill_star(spark, awkward_dir, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert second_run == [
        (name, 0, 0, sum(upserted), untouched, total)
        for name, *upserted, untouched, total in first_run
    ]


def test_integrity_error_lists_invalid_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_sales=[fact(1)], dim_seller=[{"seller_id": 1}] * 2
    )
    with pytest.raises(
        UnsoundStarError,
        match="missing member in dim_customer.*repeated or null key in dim_seller",
    ):
        validate_star_integrity(open_tables(spark, data_dir))
