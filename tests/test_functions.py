"""Test column expressions on boundary values and edge cases."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from bookspark.functions import bookings, dates, text
from bookspark.functions.numbers import digamma


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def check(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_parse_iso_date_requires_strict_iso_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    check(spark, dates.parse_iso_date(F.col("text")), "text string", cases)


def test_compose_date_requires_valid_day_and_full_month_name(spark):
    cases = {
        (2024, "fEbRuArY", 29): date(2024, 2, 29),
        (9999, "December", 31): date(9999, 12, 31),
        (2023, "February", 29): None,
        (2024, "Feb", 1): None,
        (2024, "May ", 1): None,
        (999, "May", 1): None,
        (2024, "May", 0): None,
        (2**31 - 1, "May", -(2**31)): None,
        (None, None, None): None,
    }
    date_expr = dates.compose_date(F.col("y"), F.col("m"), F.col("d"))
    check(spark, date_expr, "y int, m string, d int", cases)


def test_utc_day_ignores_session_time_zone(spark):
    cases = {-1: date(1969, 12, 31), 86_399_999_999: date(1970, 1, 1)}
    check(spark, dates.utc_day(F.timestamp_micros("micros")), "micros bigint", cases)


def test_lead_time_group_bounds_are_inclusive(spark):
    cases = {
        -1: None,
        0: "0-7",
        7: "0-7",
        8: "8-30",
        180: "91-180",
        181: "181+",
        None: None,
    }
    check(spark, bookings.lead_time_group(), "lead_time int", cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "2.0": 2,
                "+3": 3,
                "-007": -7,
                "1.5": None,
                "2147483648": None,
                " 1": None,
            },
        ),
        (
            "bigint",
            {"9007199254740993.00": 2**53 + 1, "1e3": None, "9" * 19: None, "٣": None},
        ),
        (
            "double",
            {"-88.5": -88.5, "7": 7.0, "88,50": None, "inf": None, "9" * 400: None},
        ),
    ],
)
def test_parse_value_requires_plain_decimals_in_range(spark, data_type, cases):
    check(spark, text.parse_value(F.col("text"), data_type), "text string", cases)


def test_split_csv_fields_respects_quoting(spark):
    long_text = 'say ""hi"", ' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c ""d""","", e ': ["a,b", 'c "d"', "", " e "],
        'a"b,c': ['a"b', "c"],
        '"never closed,x': ["never closed,x"],
        f'"{long_text}",z': [long_text.replace('""', '"'), "z"],
    }
    check(
        spark,
        F.transform(text.split_csv_fields(F.col("line")), text.unquote),
        "line string",
        cases,
    )


def test_sanitize_name_preserves_case_and_ideographs(spark):
    cases = {
        "group_5+": "group_5",
        "meal_ B/b": "meal__B_b",
        "_city_岚汀 é_": "city_岚汀",
        "?!": "",
    }
    check(spark, text.sanitize_name(F.col("text")), "text string", cases)


def test_digamma_matches_harmonic_number_formula(spark):
    inputs = [1, 2, 3, 10, 5000]
    expected = [
        math.fsum(1 / k for k in range(1, n)) - 0.5772156649015329 for n in inputs
    ]
    actual = evaluate(spark, digamma(F.col("n")), "n bigint", inputs)
    assert actual == pytest.approx(expected, abs=1e-9)
