"""Tests for column expressions."""

import math
from datetime import date
from fractions import Fraction
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from dinescope.functions import numbers, parsing, text, times
from dinescope.schema import INT
from tests.building import make_timestamp


def assert_function_results(spark, function, cases: dict):
    input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
    results = [row[0] for row in input_df.select(function(F.col("x"))).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_rating_strips_all_suffixes_and_returns_null_for_invalid_values(spark):
    valid_cases = {
        "4.1/5": 4.1,
        "4.1 /5": 4.1,
        "4.1/5/5": 4.1,
        "\t4.1/5\xa0": 4.1,
        "4/50": 40.0,
    }
    invalid_values = [
        "NEW",
        "-",
        "nan",
        "Infinity",
        "1e999",
        "3.1d",
        "4,1/5",
        "7/10",
        "4\n1",
        ".",
        "",
        None,
    ]
    assert_function_results(
        spark, parsing.parse_rating, valid_cases | dict.fromkeys(invalid_values)
    )


def test_parse_cost_strips_commas(spark):
    valid_cases = {
        "1,200": 1200.0,
        "1,00,000": 100_000.0,
        "800.50": 800.5,
        "1.2e3": 1200.0,
    }
    assert_function_results(
        spark,
        parsing.parse_cost,
        valid_cases | dict.fromkeys(["1_000", "300-400", "free"]),
    )


def test_parse_yes_no_requires_exact_match(spark):
    assert_function_results(
        spark,
        parsing.parse_yes_no,
        {"Yes": True, "No": False, "yes": None, "No ": None},
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    cases = {
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7\n": None,
    }
    assert_function_results(
        spark, lambda value: parsing.parse_integer(value, INT), cases | {"7.0": None}
    )


def test_primary_cuisine_strips_whitespace_and_distinguishes_empty_from_null(spark):
    cases = {"Cafe, Thai": "Cafe", "\tCafe\xa0": "Cafe", ", Thai": "", None: None}
    assert_function_results(spark, parsing.primary_cuisine, cases)


def test_cuisine_set_drops_blanks_null_markers_and_duplicates(spark):
    assert_function_results(
        spark,
        parsing.cuisine_set,
        {"b, a ,b,,N/A,B": ["B", "a", "b"], " , ": [], None: None},
    )


def test_strip_removes_only_unicode_whitespace(spark):
    whitespace = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    separators = "\x1c\x1d\x1e\x1f"
    cases = {
        f"{c}a b{c}": f"{c}a b{c}" if c in separators else "a b" for c in whitespace
    }
    assert_function_results(spark, text.strip, cases)


def test_fold_name_normalizes_case_whitespace_and_unicode_but_preserves_accents(spark):
    cases = {
        " CAFE\N{COMBINING ACUTE ACCENT}\t\xa0Bar ": "caf\xe9 bar",
        "Cafe": "cafe",
        None: None,
    }
    assert_function_results(spark, text.fold_name, cases)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    values = [None, "", ":", "a", "a:", ":a", "1:a", "-1", "0:"]
    df = spark.createDataFrame([(a, b) for a in values for b in values], ["a.b", "c`d"])
    assert (
        df.select(text.fingerprint(df.columns)).distinct().count() == len(values) ** 2
    )


def test_rounded_ratios_match_exact_arithmetic(spark):
    rng = Random(1)
    cases = [
        (rng.randint(-9999, 9999), rng.choice([8, 40, 200, 1001])) for _ in range(500)
    ]
    cases += [(37087, 10010), (-1, 1000), (2**63 - 1, 2**62), (5, 0)]
    actual_df = spark.createDataFrame(cases, ["total", "count"]).select(
        numbers.rounded_ratio("total", "count", 2),
        numbers.rounded_ratio_half_even("total", "count", 2),
    )

    def compute_expected(total: int, count: int) -> tuple:
        if not count:
            return None, None
        hundredths = Fraction(total * 100, count)
        half_up = math.floor(abs(hundredths) + Fraction(1, 2)) * (
            1 if total > 0 else -1
        )
        return half_up / 100, round(hundredths) / 100

    assert [repr(tuple(row)) for row in actual_df.collect()] == [
        repr(compute_expected(*c)) for c in cases
    ]


def test_utc_day_handles_midnight_and_pre_epoch_timestamps(spark):
    pre_epoch_timestamp = make_timestamp(23.5).replace(year=1969, month=12, day=31)
    cases = {
        make_timestamp(23.99): date(2025, 3, 1),
        make_timestamp(24): date(2025, 3, 2),
    }
    assert_function_results(
        spark, times.utc_day, cases | {pre_epoch_timestamp: date(1969, 12, 31)}
    )
