"""Cleaning expressions against plain-Python versions of the same rules, on generated text.

Each test draws a batch of values and evaluates them in one DataFrame.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.functions.calendar import parse_wall_clock
from shopstar.functions.numbers import parse_amount, parse_integer
from shopstar.functions.text import clean_text, split_descriptor, title_case

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
LATIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúñÁÉÍÓÚÑçÇü"
text = st.text(alphabet=st.sampled_from(list(WHITESPACE + LATIN + "0123456789-'.,_")), max_size=24)
batch = st.lists(text, min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def py_clean(s):
    return None if s is None else " ".join(s.split())


@SETTINGS
@given(batch)
def test_clean_text_matches_python_split_join(spark, values):
    assert _run(spark, values, clean_text) == [py_clean(v) for v in values]


def py_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


@SETTINGS
@given(batch)
def test_title_case_matches_letter_runs(spark, values):
    got = _run(spark, values, title_case)
    assert got == [py_title(v) for v in values]
    assert _run(spark, got, title_case) == got


def py_split(s):
    parts = s.rsplit(" - ", 2)
    parts += [None] * (3 - len(parts))
    return tuple(py_clean(p) for p in parts)


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["Tee", "Red", " M", "Pack 3", "", " - ", "-", "  "]), max_size=7).map("".join), min_size=1, max_size=60))
def test_split_descriptor_matches_rsplit(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    name, colour, size = split_descriptor("v")
    got = [tuple(r) for r in df.orderBy("i").select(name, colour, size).collect()]
    assert got == [py_split(v) for v in values]


def py_amount(s):
    t = py_clean(s).replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


amounts = st.lists(
    st.one_of(
        st.from_regex(r"\A-?[0-9]{1,3}(\.[0-9]{3}){0,2},[0-9]{1,2}\Z"),
        st.from_regex(r"\A[0-9 .,a-z-]{0,8}\Z"),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(amounts)
def test_parse_amount_matches_rule(spark, values):
    assert _run(spark, values, parse_amount) == [py_amount(v) for v in values]


def py_integer(s):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 20 or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -(2**63) <= n < 2**63 else None


integers = st.lists(
    st.one_of(st.from_regex(r"\A[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9])?\Z"), st.from_regex(r"\A[0-9a-z. ]{0,5}\Z")),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(integers)
def test_parse_integer_matches_rule(spark, values):
    assert _run(spark, values, parse_integer) == [py_integer(v) for v in values]


def py_wall_clock(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?", s)
    if not m:
        return None
    try:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
        h, mi, sec = (int(m.group(5)), int(m.group(6)), int(m.group(7))) if m.group(4) else (0, 0, 0)
        return dt.datetime(y, mo, d, h, mi, sec)
    except ValueError:
        return None


stamps = st.lists(
    st.from_regex(r"\A(1[0-9]{3}|20[0-9]{2})-[0-1][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6][0-9]:[0-6][0-9])?\Z"),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(stamps)
def test_parse_wall_clock_matches_calendar(spark, values):
    assert _run(spark, values, parse_wall_clock) == [py_wall_clock(v) for v in values]
