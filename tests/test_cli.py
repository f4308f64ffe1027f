"""Test settings and the CLI. The password and file contents are synthetic."""

from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.schema import FACT_SALES, SALE_RECORDS
from starloom.settings import Settings, SettingsError
from starloom.sinks.database import embedded_database
from starloom.sources.tables import open_tables, table_path
from starloom.streaming.monitors import NEW_MEMBERS
from tests.handmade import append_to_topic, fact, message, write_files, write_tables


def run(*args) -> int:
    return main(list(map(str, args)))


def test_explicit_settings_override_environment_and_empty_values_are_ignored():
    environment = {
        "STARLOOM_TOPIC": "",
        "STARLOOM_TARGET": "elsewhere",
        "STARLOOM_PARALLELISM": "3",
    }
    settings = Settings.from_environment(environment, target="here", parallelism="")
    assert settings == Settings(target="here", parallelism=3)


@pytest.mark.parametrize(
    "given",
    [{"parallelism": "many"}, {"batch_limit": -1}, {"on_bad_message": "ignore"}],
)
def test_invalid_setting_raises_error_with_setting_name(given):
    with pytest.raises(SettingsError, match=next(iter(given))):
        Settings(**given)


def test_password_is_hidden_from_repr_and_rejected_as_cli_argument():
    assert "swordfish" not in repr(Settings(database_password="swordfish"))
    with pytest.raises(SystemExit):
        run("load", "--database-password", "swordfish")


def test_csv_to_report_end_to_end(spark, tmp_path, capsys):
    content = "id,sale_date,sale_total_price,product_category\n1,3/1/2024,2.50,Toys\n2,3/9/2024,4,Toys\n"
    input_dir = write_files(tmp_path / "in", {"MOCK_DATA (1).csv": content})
    path_args = [
        "--csv-source",
        input_dir,
        "--topic",
        tmp_path / "topic",
        "--target",
        tmp_path / "star",
    ]
    for command in ("setup", "publish", "load", "compact", "check", "progress"):
        assert run(command, *path_args) == 0
    assert "published 2 messages" in capsys.readouterr().out

    assert (
        run(
            "job",
            "monthly_category_revenue",
            tmp_path / "star",
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).collect() == [
        (2024, 3, "Toys", 2, 0, 6.5, 3.25)
    ]


def test_imports_backfills_and_repairs_existing_star_schema(spark, tmp_path):
    records = [{"file_name": "a (2).csv", "row_num": 1, "id": "5"}]
    data_dir = write_tables(tmp_path, fact_sales=[fact(1)], sale_records=records)
    target = tmp_path / "star"
    assert run("setup", "--stored-star", data_dir, "--target", target) == 0
    assert run("backfill", table_path(data_dir, SALE_RECORDS), "--target", target) == 0
    assert [
        run(command, "--target", target) for command in ("check", "repair", "check")
    ] == [1, 0, 0]
    assert {
        row.sale_id
        for row in open_tables(spark, str(target)).read(FACT_SALES).collect()
    } == {1, 2_000_005}


def test_database_target_supports_setup_backfill_load_and_progress(
    spark, tmp_path, capsys
):
    records = [{"file_name": "a (2).csv", "row_num": 1, "id": "5"}]
    dimensions = {
        "dim_seller": [{"seller_id": 0, "country": "old"}, {"seller_id": 9}],
        "dim_customer": [{"customer_id": 0}],
    }
    data_dir = write_tables(tmp_path, sale_records=records, **dimensions)
    append_to_topic(
        tmp_path / "topic", [message(offset, {"id": offset}) for offset in (1, 2, 3)]
    )
    with embedded_database(spark) as url:
        backfill = ("backfill", table_path(data_dir, SALE_RECORDS))
        for command in (
            ("setup", "--stored-star", data_dir),
            backfill,
            ["load"],
            ["repair"],
            ["check"],
            ["progress"],
        ):
            assert run(*command, "--target", url, "--topic", tmp_path / "topic") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in output
        for row in (
            "dim_seller|0|1|0|1|2|",
            "dim_customer|0|0|1|0|1|",
            "fact_sales|1|0|0|0|1|",
        )
    )
    assert "|3|1|1|1|1|1|1|3|0|" in output


def test_newcomers_command_reports_members_missing_from_existing_dimensions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, dim_customer=[{"customer_id": 0}], dim_seller=[{"seller_id": 0}]
    )
    append_to_topic(tmp_path / "topic", [message(1, {})])
    assert (
        run(
            "newcomers",
            data_dir,
            "--topic",
            tmp_path / "topic",
            "--target",
            tmp_path / "view",
        )
        == 0
    )
    (new_member,) = (
        open_tables(spark, str(tmp_path / "view")).read(NEW_MEMBERS).collect()
    )
    assert new_member[:2] == ("dim_product", 0)


def test_exit_code_distinguishes_data_errors_from_settings_errors(
    spark, tmp_path, capsys
):
    append_to_topic(tmp_path / "topic", [message(7, "{")])
    path_args = ["--topic", tmp_path / "topic", "--target", tmp_path / "star"]
    assert run("load", *path_args) == 1
    assert "not_an_object" in capsys.readouterr().err
    assert (
        run("publish", "--csv-source", write_files(tmp_path / "empty", {}), *path_args)
        == 1
    )
    assert run("publish", "--csv-source", tmp_path / "absent", *path_args) == 1
    assert run("load", "--parallelism", "many") == 2
    assert run("publish", "--topic", "kafka://nameless") == 2
