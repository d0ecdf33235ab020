"""The cleaning rules written as DuckDB SQL expressions.

These mirror :mod:`shopstar.functions` for the SQL statements that state, independently of
Spark, what each job must return; the tests run those statements in DuckDB over the same
Parquet tables and compare.  Each helper takes a SQL expression and returns one.
"""

from __future__ import annotations

from shopstar.functions.text import WHITESPACE_RUN

_TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_NUMBER_WITH_EXPONENT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def clean(x: str) -> str:
    return f"trim(regexp_replace(CAST({x} AS VARCHAR), '{WHITESPACE_RUN}', ' ', 'g'))"


def amount(x: str) -> str:
    t = f"translate({clean(x)}, ',.', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{_PLAIN_DECIMAL}') THEN CAST({t} AS DOUBLE) END)"


def integer(x: str) -> str:
    d = f"try_cast({x} AS DECIMAL(38,18))"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_NUMBER_WITH_EXPONENT}') AND {d} = floor({d}) "
        f"THEN try_cast({d} AS BIGINT) END)"
    )


def wall_clock(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TIMESTAMP_TEXT}') THEN try_cast({x} AS TIMESTAMP) END)"


def hour_key(t: str) -> str:
    return (
        f"(CAST(year({t}) AS BIGINT) * 1000000 + month({t}) * 10000 + day({t}) * 100 + hour({t}))"
    )


def hour_bucket(h: str) -> str:
    return (
        f"(CASE WHEN {h} IS NULL THEN NULL WHEN {h} BETWEEN 6 AND 12 THEN 'morning' "
        f"WHEN {h} BETWEEN 13 AND 19 THEN 'afternoon' ELSE 'night' END)"
    )


def calendar(t: str) -> str:
    """Calendar attribute select-list of a timestamp expression (without time_id)."""
    return (
        f"CAST({t} AS DATE) AS order_date, CAST(year({t}) AS BIGINT) AS order_year, "
        f"CAST(month({t}) AS BIGINT) AS order_month, monthname({t}) AS order_month_name, "
        f"CAST(day({t}) AS BIGINT) AS order_day, CAST(hour({t}) AS BIGINT) AS order_hour, "
        f"{hour_bucket(f'hour({t})')} AS order_hour_bucket, CAST(isodow({t}) - 1 AS BIGINT) AS order_weekday, "
        f"dayname({t}) AS order_weekday_name, isodow({t}) >= 6 AS is_weekend"
    )


def descriptor_part(x: str, i: int) -> str:
    """Part i (1 = name, 2 = colour, 3 = size) of a descriptor cut at ' - ' from the right."""
    three = f"regexp_extract({x}, '(?s)^(.*) - (.*) - (.*)$', {{g}})"
    two = f"regexp_extract({x}, '(?s)^(.*) - (.*)$', {{g}})"
    has3 = f"regexp_matches({x}, '(?s)^(.*) - (.*) - (.*)$')"
    has2 = f"regexp_matches({x}, '(?s)^(.*) - (.*)$')"
    if i == 1:
        raw = f"CASE WHEN {has3} THEN {three.format(g=1)} WHEN {has2} THEN {two.format(g=1)} ELSE {x} END"
    elif i == 2:
        raw = f"CASE WHEN {has3} THEN {three.format(g=2)} WHEN {has2} THEN {two.format(g=2)} END"
    else:
        raw = f"CASE WHEN {has3} THEN {three.format(g=3)} END"
    return clean(f"({raw})")


def title(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END)"
    )
