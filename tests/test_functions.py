"""Test parsing of dirty text into numbers, dates and keys. All values are synthetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

from pyspark.sql import functions as F

from starloom.functions import dates, keys, numbers, text


def check(spark, column_fn, cases: dict) -> None:
    """Assert that `column_fn` maps each key of `cases` (a string or tuple of strings) to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    input_df = spark.createDataFrame(
        rows, ", ".join(f"text{index} string" for index in range(len(rows[0])))
    )
    results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
    actual = {case: repr(result) for case, (result,) in zip(cases, results)}
    assert actual == {case: repr(expected) for case, expected in cases.items()}


def test_integers_are_null_if_empty_and_zero_if_invalid(spark):
    invalid = [
        "  ",
        "abc",
        "NaN",
        "inf",
        "1,200",
        "1_007",
        "0x10",
        "--1",
        "1 2",
        "٤٢",
        " 42",
        "42\x7f",
    ]
    check(
        spark, numbers.lenient_int, {None: None, "": None, **dict.fromkeys(invalid, 0)}
    )


def test_integers_are_trimmed_and_truncated_toward_zero(spark):
    cases = {
        " 42 ": 42,
        "\x00\t42\n": 42,
        "+5": 5,
        "007": 7,
        "12.7": 12,
        "-3.9": -3,
        "1e3": 1000,
        "1d": 1,
        ".9": 0,
    }
    check(spark, numbers.lenient_int, cases)


def test_overflow_returns_zero_for_integer_literals_and_clamps_float_literals(spark):
    max_value = 2**31 - 1
    integer_cases = {
        str(max_value): max_value,
        str(max_value + 1): 0,
        str(-max_value - 1): -max_value - 1,
        "99999999999": 0,
    }
    check(
        spark,
        numbers.lenient_int,
        integer_cases
        | {"99999999999.5": max_value, "Infinity": max_value, "-1e400": -max_value - 1},
    )
    max_value = 2**63 - 1
    integer_cases = {
        str(max_value): max_value,
        str(max_value + 1): 0,
        str(2**53 + 1): 2**53 + 1,
    }
    check(
        spark,
        numbers.lenient_long,
        integer_cases | {"1e19": max_value, "-Infinity": -max_value - 1},
    )


def test_doubles_parse_nan_and_infinity_only_with_exact_spelling(spark):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        " 2.5E1\t": 25.0,
        "1.5f": 1.5,
        "1e400": inf,
        "-Infinity": -inf,
        "-NaN": nan,
    }
    invalid = dict.fromkeys(
        [" ", "12,50", "$9.90", "nan", "inf", "infinity", ".", "1e", "NaNd"], 0.0
    )
    check(spark, numbers.lenient_double, {None: None, "": None} | valid | invalid)


def test_amounts_use_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    ties = [
        f"{rng.randint(1, 10**digits)}.{rng.randint(0, 99):02}5"
        for digits in range(12)
        for _ in range(50)
    ]
    inputs = ["1.005", "0.125", "-0.125", "2.675", "999999999999.994", *ties]
    check(
        spark,
        numbers.amount,
        {raw: Decimal(raw).quantize(Decimal("0.01"), ROUND_HALF_UP) for raw in inputs},
    )


def test_only_non_finite_or_out_of_range_amounts_are_unstorable(spark):
    unstorable = dict.fromkeys(
        ["NaN", " Infinity", "-1e400", "1e12", "-999999999999.995"], True
    )
    storable = dict.fromkeys([None, "", " ", "abc", "999999999999.99"], False)
    check(spark, numbers.is_unstorable_amount, unstorable | storable)


def test_sale_dates_are_clamped_to_month_end_or_fall_back_to_default(spark):
    valid = {
        "\t2/3/2021 ": 20210203,
        "003/3/2021": 20210303,
        "2/29/2000": 20000229,
        "2/3/0000": 203,
    }
    clamped = {
        "2/30/2021": 20210228,
        "2/31/2024": 20240229,
        "2/29/1900": 19000228,
        "4/31/2020": 20200430,
    }
    invalid = [
        " ",
        "13/1/2021",
        "2/0/2021",
        "2/32/2021",
        "2/3/21",
        "+2/3/2021",
        "2021-02-03",
        f"{1:020}/1/2021",
    ]
    cases = {
        **{case: f"{key} valid" for case, key in valid.items()},
        **{case: f"{key} clamped" for case, key in clamped.items()},
        **dict.fromkeys(invalid, "19700101 unreadable"),
        **dict.fromkeys([None, ""], "19700101 missing"),
    }
    check(
        spark,
        lambda raw: F.concat_ws(
            " ", dates.date_key(dates.sale_date(raw)), dates.date_parse_status(raw)
        ),
        cases,
    )


def test_date_from_key_returns_null_for_invalid_dates(spark):
    cases = {
        "20240229": "2024-02-29",
        "10101": "0001-01-01",
        "20230229": None,
        "0": None,
        "-1": None,
        "1" * 9: None,
    }
    check(spark, lambda key: dates.date_from_key(key).cast("string"), cases)


def test_record_sale_id_combines_file_index_and_id(spark):
    name_cases = {
        "a (7) (1).csv": 7_000_001,
        "a (copy 7) (02).csv": 2_000_001,
        "a (7.csv": 1,
        f"({'9' * 18})": 0,
    }
    id_cases = {
        " +5\n": 5,
        "-5": -5,
        "1_000": 1000,
        "1__0": 0,
        "_1": 0,
        "12.0": 0,
        "": 0,
        None: 0,
    }
    cases = {(file_name, "1"): sale_id for file_name, sale_id in name_cases.items()}
    check(
        spark,
        keys.record_sale_id,
        cases | {("(3)", raw): 3_000_000 + parsed for raw, parsed in id_cases.items()},
    )


def test_message_sale_id_falls_back_to_id_only_if_published_id_is_null(spark):
    cases = {
        ("9", "1"): 9,
        (None, "1"): 1,
        (None, "12.7"): 12,
        ("x", "1"): 0,
        ("", "1"): 0,
        (None, None): 0,
    }
    check(spark, keys.message_sale_id, cases)


def test_missing_or_invalid_member_ids_map_to_default_member(spark):
    check(spark, keys.member_id, {None: 0, "": 0, "abc": 0, "4294967297": 0, " 8 ": 8})


def test_store_key_preserves_separators_and_truncates_at_character_boundary(spark):
    cases = {
        (None, "", None): "||",
        ("a ", None, "C"): "a ||C",
        ("🐈" * 600, "1", "2"): "🐈" * 500,
    }
    check(spark, keys.store_key, cases)


def test_supplier_key_falls_back_to_name_without_email(spark):
    by_email = {(" ", "name"): " ", ("e" * 600, "name"): "e" * 512}
    by_name = {
        ("", " A \t\x0bB"): "unknown+_A_B",
        (None, None): "unknown+",
        ("", "A B"): "unknown+A B",
    }
    check(
        spark,
        keys.supplier_key,
        by_email | by_name | {(None, "n" * 600): "unknown+" + "n" * 504},
    )


def test_only_empty_strings_become_null(spark):
    check(spark, text.empty_to_null, {"": None, None: None, " ": " ", " a": " a"})


def test_comparable_text_lowercases_only_ascii_and_trims_only_spaces(spark):
    check(spark, text.comparable, {" AÉ ": "aÉ", "\tA": "\ta", "  ": None})
