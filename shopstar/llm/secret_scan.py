"""Secret scanning: patterns for credentials, and character models for random-looking strings.

Two Markov models of character pairs are trained on the corpus itself: one on strings that
the patterns have marked as secrets, one on the ordinary words and identifiers of the same
documents.  A string whose likelihood under the first is clearly higher is a secret too.  Keys
may hold any letters and digits, so the first model starts from an even spread over them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm import spans

ASSIGN = (
    r"(?:(?i)password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++"
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
KINDS = ("assign", "access", "hex")
#: Log-likelihood ratio of a whole string from which it is a secret.
THRESHOLD = 12.0
#: Added to the count of every pair, and in secrets to that of every pair of letters and digits.
UNSEEN, EVEN = 0.1, 1.0
#: Share of ordinary pairs taken to be of any kind, so that no pair alone marks a word as random.
FOREIGN = 0.05
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


def _assigned(span: Column) -> Column:
    """What stands behind the keyword of an assignment."""
    return F.regexp_extract(span["value"], r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", 1)


def credentials(text: Column) -> Column:
    """Spans that the patterns mark, by start and then by kind."""
    assign = F.when(
        text.rlike("[:=]"), F.filter(spans.find(text, ASSIGN, "assign"), lambda s: F.length(_assigned(s)) >= 8)
    ).otherwise(spans.none())
    access = F.when(F.contains(text, F.lit("AKIA")), spans.find(text, ACCESS, "access")).otherwise(spans.none())
    return in_order(F.concat(assign, access, spans.find(text, HEX, "hex")))


def in_order(found: Column) -> Column:
    """Spans by start and then by kind, random strings after marked ones."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, (*KINDS, "random"))), s["kind"])
    keyed = F.transform(found, lambda s: F.struct(s["start"], rank(s), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def _pairs(value: Column) -> Column:
    """The character pairs of a string, as numbers; characters outside the alphabet count as one."""
    size = len(ALPHABET) + 1
    # Characters are taken apart once: reading them by position would start from the first each time.
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), lambda at, i: at * size + F.get(p, i + 1))
    return F.when(F.length(value) < 2, F.array().cast("array<int>")).otherwise(F.get(F.transform(F.array(places), pairs), F.lit(0)))


def pair_scores(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, secret against ordinary.

    ``docs`` has ``text`` and ``base`` (its spans).  The samples are the strings of the
    documents with a marked credential: the credentials' own strings, and the other strings of
    four characters or more that several of these documents hold, which unmarked keys seldom are.
    The latter also count in capitals and joined as identifiers join words.
    Two symbols in a row say nothing, and neither does a character that no sample holds, so
    without samples no string is random.
    """
    key = r"[A-Za-z0-9+/_=-]{4,}+"
    marked = docs.filter(F.size("base") > 0)
    strings = lambda text: F.regexp_extract_all(text, F.lit(key), 0)
    own = F.transform("base", lambda s: F.when(s["kind"] == "assign", _assigned(s)).otherwise(s["value"]))
    rest = spans.replace(F.col("text"), F.col("base"), lambda s: F.lit(" "))
    joined = lambda s: F.concat(s, F.initcap(s), F.lit("_"), s, F.lit("-"), s, F.lit("/"), F.initcap(s))
    held = marked.select(F.explode(F.array_distinct(strings(rest))).alias("s")).groupBy("s").agg(F.count("*").alias("n"))
    forms = F.explode(F.array("s", F.upper("s"), joined(F.col("s"))))
    samples = marked.select(F.lit(True).alias("secret"), F.lit(1).alias("n"), F.explode(F.array_distinct(own)).alias("s")).unionByName(
        held.filter("n > 1").select(F.lit(False).alias("secret"), "n", forms.alias("s"))
    )
    size = len(ALPHABET) + 1
    pairs = samples.select("secret", "n", F.explode(_pairs(F.col("s"))).alias("pair"))
    seen = {(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect()}
    rows = {(kind, a): sum(seen.get((kind, a * size + b), 0) for b in range(size)) for kind in (True, False) for a in range(size)}
    plain = lambda place: 0 < place <= ALPHABET.index("9") + 1
    even = lambda kind, pair: EVEN if kind and plain(pair // size) and plain(pair % size) else UNSEEN
    whole = {(kind, a): rows[kind, a] + sum(even(kind, a * size + b) for b in range(size)) for kind, a in rows}
    chance = lambda kind, pair: (seen.get((kind, pair), 0) + even(kind, pair)) / whole[kind, pair // size]
    says = lambda pair: (rows[True, pair // size] or rows[False, pair // size]) and (plain(pair // size) or plain(pair % size))
    usual = lambda pair: (1 - FOREIGN) * chance(False, pair) + FOREIGN / len(ALPHABET)
    return [math.log(chance(True, p) / usual(p)) if says(p) else 0.0 for p in range(size * size)]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``base`` (marked credentials) and ``extra`` (random strings).

    The other columns are kept; a null text has no spans.  Use names other than ``base`` and
    ``extra`` for columns of ``docs``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ratios = pair_scores(docs.select(text.alias("text"), credentials(text).alias("base")))
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda t, p: t + F.get(table, p))
    highest = max(ratios)
    if highest > 0:
        # Shorter strings stay below the threshold whatever their pairs are.
        least = 1 + math.ceil(THRESHOLD / highest)
        strings = spans.find(text, rf"[A-Za-z0-9+/_=-]{{{least},}}+", "random", lambda value: ratio(value) >= THRESHOLD)
    else:
        strings = spans.none()
    rows = docs.withColumns({"base": credentials(text), "extra": strings}).drop(text_col)
    return rows.withColumn("extra", F.filter("extra", lambda s: ~spans.overlaps(s, F.col("base"))))
