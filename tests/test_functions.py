"""Tests for the parsing, money and calendar functions. The malformed values are synthetic."""

from datetime import date, datetime, timezone

import pytest

from tenderlake.functions import calendar, money, parsing
from tenderlake.sources.scratch import create_local_df

DATE_CASES = {
    "2025-11-08 00:00:00.0000000": date(2025, 11, 8),
    "2025-11-08T10:00:00": date(2025, 11, 8),
    " 2025/11/25 ": date(2025, 11, 25),
    "2025-1-5": date(2025, 1, 5),
    "2025-1-5  10:00": date(2025, 1, 5),
    " 5/1/2025 ": date(2025, 1, 5),
    "29/02/2024": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "10/10/1582": date(1582, 10, 10),
    **dict.fromkeys(
        ["2025-1-5 10:00", "25/11/2025 10:00", "2025-11/25", "\t2025-11-25"]
    ),
    **dict.fromkeys(
        ["2025", "2025-11", "31/02/2025", "2025-13-01", "05/01/25", "5/1/2025\n"]
    ),
    **dict.fromkeys(["0000-01-01", "01/01/0000", "25-11-2025", "20251125", "", None]),
}
NUMBER_CASES = {
    " 12.5 ": 12.5,
    ".5": 0.5,
    "5.": 5.0,
    "+40": 40.0,
    "-2.5E+2": -250.0,
    "1e-999": 0.0,
    **dict.fromkeys(
        ["1,5", "12d", "1_000", "NaN", "Infinity", "1e999", "0x10", "1.2.3", "."]
    ),
    **dict.fromkeys(["1e", "12\n", "\t12", "\N{ARABIC-INDIC DIGIT ONE}", "", None]),
}
CODE_CASES = {
    "4317151400000001": (4317151400000001, 4317151400000001),
    " 0710151900008173  ": (710151900008173, 710151900008173),
    "710151900008173": (None, 710151900008173),
    "431715140000000100000004": (4317151400000001, None),
    "000000004317151400000001": (43171514, 4317151400000001),
    **dict.fromkeys(["P4317151400000001", "12.5", "", None], (None, None)),
}


def evaluate_columns(spark, texts, *columns):
    return (
        create_local_df(spark, zip(texts), "text string")
        .select("text", *columns)
        .collect()
    )


def test_parses_dates(spark):
    assert (
        dict(evaluate_columns(spark, DATE_CASES, parsing.read_date("text")))
        == DATE_CASES
    )


def test_parses_numbers(spark):
    assert (
        dict(evaluate_columns(spark, NUMBER_CASES, parsing.read_number("text")))
        == NUMBER_CASES
    )


def test_long_code_parses_as_catalogue_code_but_not_product_key(spark):
    rows = evaluate_columns(
        spark,
        CODE_CASES,
        parsing.parse_catalogue_code("text"),
        parsing.product_key("text"),
    )
    assert {text: tuple(keys) for text, *keys in rows} == CODE_CASES


def test_prices_are_converted_once_and_only_usd_conversions_are_reportable(spark):
    cases = {
        ("CRC", None): (2.0, 2.0),
        ("USD", 500.0): (1000.0, 1000.0),
        ("USD", 0.0): (0.0, None),
        ("USD", None): (None, None),
        ("EUR", 500.0): (1000.0, None),
        (None, 500.0): (1000.0, None),
    }
    schema = "currency string, fx_rate double, price double"
    prices_df = create_local_df(spark, [(*case, 2.0) for case in cases], schema)
    prices_df = prices_df.withColumn("price", money.in_colones("price"))
    rows = prices_df.select("*", money.reportable("price")).collect()
    assert {row[:2]: row[2:] for row in rows} == cases


def test_open_period_uses_local_time_zone():
    assert (
        calendar.open_period(datetime(2026, 10, 1, 5, 59, tzinfo=timezone.utc))
        == "202609"
    )
    assert (
        calendar.open_period(datetime(2026, 10, 1, 6, 0, tzinfo=timezone.utc))
        == "202610"
    )
    with pytest.raises(ValueError, match="time zone"):
        calendar.to_local_date(datetime(2026, 10, 1))


def test_month_ranges():
    assert calendar.periods_between("202511", "202602") == [
        "202511",
        "202512",
        "202601",
        "202602",
    ]
    assert calendar.periods_between("202602", "202601") == []
    with pytest.raises(ValueError, match="yyyyMM"):
        calendar.periods_between("202513", "202601")
