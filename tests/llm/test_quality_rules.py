"""Counts of the quality rules against plain Python, and the cascade against all rules at once."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopstar.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"
random.seed(8)


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def prose(n: int, words: int = 400) -> str:
    return " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in random.choices(range(words), k=n))


ODD = [
    None, "", " \n\t\n", "a", "a b", "a b c", "a a a a", "a b a b a b", "a b c x a b c", "x\x00y \U0001f600 é b c", "one\ntwo\none\n one\n\n\none",
    "# * $ % & | < >", "z" * 100_000, prose(9_000, 12), prose(20_000), "the same line\n" * 3_000,
]
BROKEN = {
    "word length": "a " * 80, "symbols": prose(40) + " <b> & $$ ## %%", "few letters": "12345678 90123 " * 20 + prose(20), "capitals": prose(80).upper(),
    "list": "\n".join("- " + prose(4) for _ in range(20)), "cut lines": "\n".join(prose(6) + " ..." for _ in range(9)), "repeated lines": (prose(9) + "\n") * 5 + prose(9),
}


def test_counts_match_plain_python(spark):
    texts = ODD + [prose(random.randint(1, 300), random.choice([3, 9, 400])) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).collect()
    assert {r.doc_id: tuple(r.c) for r in found} == {i: counts(t) for i, t in enumerate(texts)}


def test_each_rule_rejects_its_case_in_any_order(spark, monkeypatch):
    good = [prose(120) for _ in range(5)]
    texts = [*BROKEN.values(), *good]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, kept string, counts string")
    for turned in (False, True):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda docs, rules: list(rules)[:: -1 if turned else 1])
        rows = quality_rules.judge(docs).collect()
        assert {r.doc_id for r in rows if r.kept} == set(range(len(BROKEN), len(texts)))
    named = {r.name: r for r in quality_rules.RULES}
    pair = docs.withColumn("counts", quality_rules.text_counts(F.col("text"))).orderBy("doc_id")
    for at, name in enumerate(BROKEN):
        assert [r[0] for r in pair.select(named[name].broken(F.col("text"), F.col("counts"))).collect()][at], name


def test_frequent_and_cheap_rules_come_first(spark):
    docs = spark.createDataFrame([(t,) for t in [*[BROKEN["capitals"]] * 30, *(prose(90) for _ in range(10))]], "text string")
    docs = docs.withColumn("counts", quality_rules.text_counts(F.col("text")))
    order = quality_rules.cascade_order(docs.select("text"), quality_rules.RULES)
    assert order[0].name == "capitals" and set(order) == set(quality_rules.RULES)
    assert quality_rules.cascade_order(docs.limit(0), quality_rules.RULES) == list(quality_rules.RULES)


def test_failed_documents_are_not_kept(spark):
    docs = spark.createDataFrame([(1, prose(80)), (2, prose(20)), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: (r.failed, r.kept) for r in quality_rules.judge(docs, fails=lambda c: c["n_words"] < 50).collect()}
    assert rows == {1: (False, True), 2: (True, False), 3: (True, False)}
    assert quality_rules.judge(docs.limit(0)).count() == 0
