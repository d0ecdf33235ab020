"""Spans of pattern matches in a text column, with built-in functions only.

A span is a struct (start, end, kind, value); positions count characters and ``end`` is
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"


def find(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost, non-overlapping matches of a pattern that never matches nothing.

    Matches and the text between them are taken apart, and their lengths add up to positions.
    With ``wanted``, only the matches for which it is true are listed.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("value"))
        found = F.concat(state["found"], F.array(span))
        if wanted:
            found = F.when(wanted(part["hit"]), found).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    hits = F.filter(parts, lambda p: p["hit"].isNotNull())
    return F.aggregate(hits, nothing, step, lambda s: s["found"])


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(spans: Column) -> Column:
    return F.array_sort(spans)


def by_kind(spans: Column | str) -> Column:
    """The spans by kind in alphabetical order, and then by start."""
    keyed = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def replace(text: Column, spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """The text with every span replaced; a span that begins inside an earlier one is merged into it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(before, replacement(span)))).otherwise(state["parts"]).alias("parts"),
        )

    return F.aggregate(
        by_start(spans), start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
