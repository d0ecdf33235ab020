"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words: list[str | None], least: int = 5) -> dict:
    """word -> (form, root, n, n_near, form_n)."""
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= least).items() if n >= 3}
    form, near_counts = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_apart(w, v)]
        near_counts[w] = len(near)
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, near_counts[w], counts.get(form[w])) for w, n in counts.items()}


def some_words(seed: int, letters: str, size: int) -> list[str]:
    rng = random.Random(seed)
    stems = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(size)]
    words = []
    for w in stems:
        words += [w] * rng.choice([1, 3, 4, 20, 60])
        for _ in range(4):
            at, kind = rng.randrange(len(w)), rng.randrange(3)
            other = w[:at] + ("" if kind == 0 else rng.choice(letters)) + w[at + (kind < 2) :]
            words += [other] * rng.choice([2, 3, 6, 9])
    return words


@pytest.mark.parametrize("tile", [8_192, 5])
def test_variants_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "CELL_WORDS", tile)
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 500)
    monkeypatch.setattr(spelling, "STRIPE", 50)
    words = some_words(tile, "abéß", 150) + some_words(tile + 1, "abcdefghijklmnopqrstuvwxyzþ", 100)
    words += [None, "", "abcd"] * 3 + ["x" * 5_000] * 9 + ["x" * 5_001] * 3 + ["aaaaaa"] * 8 + ["aaaaa"] * 4
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(frame).collect()}
    assert found == variants(words)


def test_words_of_one_or_two_letters(spark):
    words = ["a"] * 9 + ["b"] * 3 + ["ab"] * 4 + ["ba"] * 20 + ["abc"] * 3
    found = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), least_letters=1)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == variants(words, least=1)


def test_words_of_texts(spark):
    texts = [(1, "ÉCOLE École, don't stop×now abcd"), (2, None), (3, ""), (None, "1hello2 world_HELLO")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("word", F.lit("clash"))
    found = spelling.letter_words(docs)
    assert Counter(r.word for r in found.collect()) == Counter(["École", "École", "stop×now", "hello", "world", "hello"])
    assert spelling.group_variants(spelling.letter_words(docs.limit(0))).count() == 0
