"""Vector codes against plain whole-number k-means."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from shopstar.llm import vector_codes


def compress(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[list[tuple], list]:
    """(vec_id, code, error) of each row and the codebooks, entry by entry."""
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(whole[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for _, v in whole] for p in range(parts)]
    first = [v for _, v in sorted(whole)[:entries]]
    books = [[tuple(v[p * width : (p + 1) * width]) for v in first] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(book, x):
        return min((far(x, e), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for x in cut[p]:
                members[nearest(book, x)[1]].append(x)
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else e for i, e in enumerate(book)]
    out = []
    for row, (i, _) in enumerate(whole):
        found = [nearest(books[p], cut[p][row]) for p in range(parts)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
    return out, books


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 50)
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in np.float32(rng.normal(size=8) * 0.1)]) for i in rng.permutation(500)]
    rows += [(i, rows[3][1]) for i in range(500, 520)] + [(7, rows[9][1]), (900, [0.01] * 8), (901, [0.01] * 8)]
    odd = [(600, None), (601, [None] * 8), (602, [math.nan] * 8), (603, [math.inf] * 8)]
    frame = spark.createDataFrame([(i, v, None if i % 3 == 0 else "a" if i % 3 == 1 else str(i), 1) for i, v in rows + odd], "vec_id long, embedding array<float>, label string, code int")
    coded, books = vector_codes.encode(frame, entries=40)
    expected, expected_books = compress(rows, entries=40)
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == sorted(expected)
    assert [[tuple(e) for e in b.tolist()] for b in books] == expected_books
    totals = defaultdict(int)
    label = lambda i: None if i % 3 == 0 else "a" if i % 3 == 1 else str(i)
    for i, _, error in expected:
        totals[label(i)] += error
    for large in (1_000, 3):
        found = vector_codes.with_label_error(coded, large).collect()
        assert len(found) == len(expected) and all(r.label_error == totals[r.label] for r in found)


def test_short_empty_and_huge_vectors(spark):
    vectors = [(1, [1.0, 2.0, 3.0]), (2, []), (3, [1e300, -1e300, 0.0, 0.0, 5.0]), (None, [1.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.encode(frame)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == {1: ("00000000", 0), 2: ("01010000", 0), 3: ("02010200", 0)}
    assert books[0].shape == (3, 2)
    for none in (frame.limit(0), frame.filter("vec_id = 2")):
        coded, _ = vector_codes.encode(none)
        assert [r.code for r in vector_codes.with_label_error(coded).collect()] == ["00000000"] * none.count()


def test_pruned_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-9, 9, (700, 3)), rng.integers(-9, 9, (90, 3))
    pivots = vector_codes.choose_pivots(entries)
    index, distance = vector_codes.nearest_entries(
        parts, vector_codes.pivot_distances(parts, pivots), entries, vector_codes.pivot_distances(entries, pivots)
    )
    every = np.square(parts[:, None] - entries[None]).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
