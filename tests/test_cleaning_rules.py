"""Hand-written edge cases for the cleaning expressions and the Silver and Gold rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.functions.calendar import calendar_columns, hour_bucket, hour_key, parse_wall_clock
from shopstar.functions.measures import total_with_tax, unit_price
from shopstar.functions.numbers import parse_amount, parse_integer
from shopstar.functions.text import clean_text, split_descriptor, title_case


def _one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_text_collapses_unicode_whitespace(spark):
    values = ["\t a \n  b ", "   ", None, "x\u001cy", "ALICANTE  PUERTO"]
    assert _one_column(spark, values, clean_text) == ["a b", "", None, "x y", "ALICANTE PUERTO"]


def test_clean_text_is_idempotent(spark):
    values = [" a　　b ", " c ", "d e"]
    once = _one_column(spark, values, clean_text)
    assert _one_column(spark, once, clean_text) == once


def test_parse_amount_reads_every_dot_as_thousands(spark):
    values = ["1.234,56", "-5,5", "12.50", "1,2,3", "abc", "inf", "1_0", "", None, " 9,95 "]
    assert _one_column(spark, values, parse_amount) == [1234.56, -5.5, 1250.0, None, None, None, None, None, None, 9.95]


def test_parse_integer_accepts_whole_numbers_only(spark):
    values = ["7", "7.0", "1e3", "x", "7.5", "", None, "-2", "1e-30", "7\n", " 7"]
    assert _one_column(spark, values, parse_integer) == [7, 7, 1000, None, None, None, None, -2, None, None, None]


def test_parse_wall_clock_rejects_a_line_break_at_the_end(spark):
    assert _one_column(spark, ["2025-01-02 03:04:05\n", "2025-01-02\n"], parse_wall_clock) == [None, None]


def test_parse_wall_clock_rejects_impossible_times(spark):
    values = [
        "2026-03-02",
        "0000-00-00 00:00:00",
        "2025-13-45 25:61:00",
        "31/02/2025 10:00",
        "2025-11-28T10:05:00",
        "2025-02-29 10:00:00",
        "yesterday",
    ]
    got = _one_column(spark, values, parse_wall_clock)
    assert got == [
        dt.datetime(2026, 3, 2),
        None,
        None,
        None,
        dt.datetime(2025, 11, 28, 10, 5),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "raw,parts",
    [
        ("Voucher", ("Voucher", None, None)),
        ("Cap - Red", ("Cap", "Red", None)),
        ("Tee - Red - M", ("Tee", "Red", "M")),
        ("Pro - Tee - Red - M", ("Pro - Tee", "Red", "M")),
        ("A - - B", ("A -", "B", None)),
        ("Tee  -  M", ("Tee", "M", None)),
        (None, (None, None, None)),
    ],
)
def test_split_descriptor_cuts_from_the_right(spark, raw, parts):
    df = spark.createDataFrame([(raw,)], "v string")
    name, colour, size = split_descriptor("v")
    assert tuple(df.select(name, colour, size).first()) == parts


def test_title_case_by_letter_runs(spark):
    values = ["o'neil ana-maría", "JOSÉ lópez", "mc2donald", None, ""]
    assert _one_column(spark, values, title_case) == ["O'Neil Ana-María", "José López", "Mc2Donald", None, ""]


def test_hour_key_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.createDataFrame([("2026-03-29 02:30:00",)], "v string")
        assert df.select(hour_key(parse_wall_clock("v"))).first()[0] == 2026032902
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_attributes_monday_is_zero(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00",), ("2026-03-07 23:00:00",)], "v string")
    cols = calendar_columns(parse_wall_clock("v"))
    rows = df.select(cols["order_weekday"], cols["order_weekday_name"], cols["order_month_name"], cols["is_weekend"]).collect()
    assert [tuple(r) for r in rows] == [(0, "Monday", "March", False), (5, "Saturday", "March", True)]


def test_hour_bucket_edges(spark):
    assert _one_column(spark, [5, 6, 12, 13, 19, 20, None], hour_bucket, "int") == [
        "night", "morning", "morning", "afternoon", "afternoon", "night", None
    ]


def test_unit_price_and_total_with_tax(spark):
    df = spark.createDataFrame(
        [(6.0, 2), (6.0, 0), (6.0, -2), (None, 2), (6.0, None)], "t double, q long"
    )
    assert [r[0] for r in df.select(unit_price("t", "q")).collect()] == [3.0, None, -3.0, None, None]
    taxes = spark.createDataFrame([(10.0, 2.0), (10.0, None), (None, 2.0), (None, None)], "t double, x double")
    assert [r[0] for r in taxes.select(total_with_tax("t", "x")).collect()] == [12.0, 10.0, 2.0, None]
