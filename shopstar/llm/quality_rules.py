"""Quality rules for documents, tried in the order that rejects most for the least work.

A document is kept if it breaks no rule.  The rules form a cascade: the first broken rule settles
the matter and later ones are not evaluated.  What a rule costs and how much it rejects is estimated
on a sample of the documents, and the rules are sorted by rejections per second.  The order changes
the time that a run takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Documents that costs and rejections are estimated on.
SAMPLE = 4_000


@dataclass(frozen=True)
class Rule:
    """``broken`` tells from a text and its ``COUNTS`` (a struct) whether the document is rejected."""

    name: str
    broken: Callable[[Column, Column], Column]


def _share(text: Column, pattern: str, counts: Column) -> Column:
    """Characters of the text that a pattern matches, for each character in words."""
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(counts["word_chars"], F.lit(1))


def _lines(text: Column, pattern: str) -> Column:
    """Share of the text's lines that a pattern matches."""
    lines = F.split(text, "\n", -1)
    return F.size(F.filter(lines, lambda line: line.rlike(pattern))) / F.size(lines)


RULES = (
    Rule("word length", lambda text, c: ~(c["word_chars"] / F.greatest(c["n_words"], F.lit(1))).between(2, 15)),
    Rule("symbols", lambda text, c: c["n_symbols"] > 0.1 * c["n_words"]),
    Rule("repeated lines", lambda text, c: c["n_dup_lines"] > 0.3 * (1 + F.regexp_count(text, F.lit("\n")))),
    Rule("few letters", lambda text, c: _share(text, r"\p{L}", c) < 0.6),
    Rule("capitals", lambda text, c: _share(text, r"\p{Lu}", c) > 0.5),
    Rule("list", lambda text, c: _lines(text, rf"^[{SPACE}]*[-*•]") > 0.9),
    Rule("cut lines", lambda text, c: _lines(text, rf"(\.\.\.|…)[{SPACE}]*$") > 0.3),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words that lie in a window of three that the text has twice or more.

    Windows are compared by a 64-bit hash.  Sorting brings equal ones together.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    hashes = F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)).otherwise(
        F.array().cast("array<bigint>")
    )

    def covered(found: Column) -> Column:
        other = lambda ordered, i: F.coalesce(F.get(ordered, i)["hash"], F.lit(None).cast("bigint"))
        twice = lambda ordered: F.filter(
            ordered, lambda s, i: s["hash"].eqNullSafe(other(ordered, i - 1)) | s["hash"].eqNullSafe(other(ordered, i + 1))
        )
        keyed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = F.flatten(F.transform(_bind(keyed, twice), lambda s: F.array(s["at"], s["at"] + 1, s["at"] + 2)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(F.size(F.array_distinct(places)))

    return _bind(hashes, covered)


def text_counts(text: Column) -> Column:
    """The ``COUNTS`` of a text as a struct; all are 0 for a null or blank text.

    Words are runs of anything but space, tab and line breaks.  ``word_chars`` are the characters
    in words, ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))

    def count(words: Column) -> Column:
        found = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOLS)),
            _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            _repeated(words),
        )
        return F.struct(*[c.cast("long").alias(name) for name, c in zip(COUNTS, found)])

    return _bind(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), 0), count)


def cascade_order(docs: DataFrame, rules: Sequence[Rule], sample: int = SAMPLE) -> list[Rule]:
    """The rules sorted by rejections per second, estimated on about ``sample`` rows.

    ``docs`` has ``text``.
    """
    total = docs.count()
    if not total:
        return list(rules)
    rows = storage.store(docs.select("text").sample(min(1.0, sample / total), seed=7).withColumn("counts", text_counts(F.col("text"))), "rule-sample")

    def timed(broken: Column) -> tuple[float, int]:
        best, rejected = float("inf"), 0
        for _ in range(2):  # the first run also compiles the rule
            start = time.perf_counter()
            rejected = rows.agg(F.count_if(broken)).first()[0]
            best = min(best, time.perf_counter() - start)
        return best, rejected

    idle, _ = timed(F.length("text") < 0)
    found = {}
    for rule in rules:
        seconds, rejected = timed(rule.broken(F.col("text"), F.col("counts")))
        found[rule] = rejected / max(seconds - idle, 1e-4)
    return sorted(rules, key=lambda rule: -found[rule])


def judge(docs: DataFrame, text_col: str = "text", fails: Callable[[Column], Column] | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace the text column by ``counts``, ``failed`` and ``kept``; other columns are kept.

    ``failed`` is what ``fails`` says of the counts (default: nothing fails); such a document is not
    kept and no rule is tried on it.  A null text counts as empty.
    """
    others = [F.col(c) for c in docs.columns if c not in (text_col, "counts", "failed", "kept")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = fails(F.col("counts")) if fails else F.lit(False)
    ordered = cascade_order(docs.select(text.alias("text")), rules)
    kept = F.when(F.col("failed"), False)
    for rule in ordered:
        kept = kept.when(rule.broken(F.col("_text"), F.col("counts")), False)
    counted = docs.select(*others, text.alias("_text"), text_counts(F.col(text_col)).alias("counts")).withColumn("failed", failed)
    return counted.withColumn("kept", kept.otherwise(True)).drop("_text")
