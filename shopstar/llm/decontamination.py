"""Benchmark decontamination with a positional inverted index of the training text.

``build_index`` stores, for each segment of consecutive documents, the sorted positions of
every token.  ``find_phrases`` looks the windows of a set of test texts up in it: it starts
from the rarest term of a window and intersects the offset-adjusted position lists of the
others.  The index is divided by documents, not by terms, so a term or passage that occurs
in a third of the corpus is spread over all segments and no shuffle of tokens is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage
from shopstar.llm.words import letter_words, one_list, segments

#: Unused positions between documents: no phrase crosses a border. The slop stays below half of it.
GAP = 16
#: Characters of test text searched for in one pass over the index; bounds what is broadcast.
BLOCK_CHARS = 8_000_000
#: Candidate positions examined at once in a task.
CANDIDATES = 2_000_000

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, doc_words array<int>, terms array<string>, "
    "term_counts array<int>, position_steps binary"
)
FOUND_SCHEMA = (
    "segment long, doc_no int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, "
    "items array<long>, near_items array<long>"
)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of all texts in the shared folder, one row per segment.

    Null and empty texts are indexed without words; null and repeated ids are kept.
    """

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, segment in segments(batches, letter_words):
            lengths = segment.lengths
            codes = np.concatenate(segment.codes)
            positions = np.arange(len(codes), dtype=np.uint32)
            positions += np.repeat(np.arange(len(lengths), dtype=np.uint32) * GAP, lengths)
            order = np.argsort(codes, kind="stable")
            steps = np.diff(positions[order], prepend=np.uint32(0))
            counts = np.bincount(codes, minlength=len(segment.vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    one_list(pa.array(segment.ids, pa.int64())),
                    one_list(lengths),
                    one_list(segment.words()),
                    one_list(counts),
                    pa.array([steps.astype("<u4").tobytes()], pa.binary()),
                ],
                names=["segment", "doc_ids", "doc_words", "terms", "term_counts", "position_steps"],
            )

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return storage.store(narrow.mapInArrow(postings, INDEX_SCHEMA), "postings")


class Phrases:
    """Windows of test texts as rows of term numbers, padded with -1."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.terms: dict[str, int] = {}
        rows, owners = [], []
        for item_id, text in items:
            words = [w.decode() for w in letter_words(text)]
            codes = [self.terms.setdefault(w, len(self.terms)) for w in words]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                row = codes[start : start + window]
                rows.append(row + [-1] * (window - len(row)))
                owners.append(item_id)
        self.windows = np.array(rows, np.int64).reshape(len(rows), window)
        self.owners = owners


def _member(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a key lies in each range [low, high]."""
    at = np.searchsorted(keys, low)
    return (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= high)


def _occurrences(phrases: Phrases, terms: list[str], counts: np.ndarray, positions: np.ndarray, slop: int):
    """(window, start, exact) of every occurrence in a segment, rarest term first."""
    size = len(phrases.terms)
    known = np.fromiter(map(phrases.terms.get, terms, repeat(size)), np.int64, len(terms))
    local = np.full(size + 1, -1, np.int64)
    local[known] = np.arange(len(terms))
    local[size] = -1
    firsts = np.concatenate([[0], np.cumsum(counts)])
    keys = (np.repeat(np.arange(len(counts), dtype=np.int64), counts) << 33) + positions
    used = phrases.windows >= 0
    codes = np.where(used, local[phrases.windows], -2)
    there = np.flatnonzero((codes != -1).all(axis=1))
    frequency = np.where(codes[there] >= 0, counts[np.maximum(codes[there], 0)], np.iinfo(np.int32).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    rarest = frequency[np.arange(len(there)), order[:, 0]] if len(there) else np.zeros(0, np.int64)
    for group in np.split(np.arange(len(there)), _cuts(rarest)):
        if not len(group):
            continue
        rows = np.repeat(group, rarest[group])
        anchor = order[rows, 0]
        term = codes[there[rows], anchor]
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(rarest[group]) - rarest[group], rarest[group])
        starts = positions[firsts[term] + nth].astype(np.int64) - anchor
        exact = np.ones(len(rows), bool)
        for rank in range(1, codes.shape[1]):
            column = order[rows, rank]
            code = codes[there[rows], column]
            expected = (np.maximum(code, 0) << 33) + starts + column
            padding = code < 0
            fits = _member(keys, expected - slop, expected + slop) | padding
            if slop:
                exact &= _member(keys, expected, expected) | padding
            rows, starts, exact = rows[fits], starts[fits], exact[fits]
        yield there[rows], starts, exact


def _cuts(sizes: np.ndarray) -> np.ndarray:
    """Where to divide rows so that the sizes of a group sum to about CANDIDATES."""
    return np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES)) + 1 if len(sizes) else np.zeros(0, np.int64)


def _segment_hits(row: dict, phrases: Phrases, slop: int) -> pa.RecordBatch:
    words = np.asarray(row["doc_words"], np.int64)
    counts = np.asarray(row["term_counts"], np.int64)
    positions = np.cumsum(np.frombuffer(row["position_steps"], "<u4"), dtype=np.uint32).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(words + GAP)[:-1]]) if len(words) else words
    lengths = (phrases.windows >= 0).sum(axis=1)
    found = []
    if len(positions) and len(phrases.owners):
        for window, starts, exact in _occurrences(phrases, row["terms"], counts, positions, slop):
            doc = np.searchsorted(begins, starts + slop, side="right") - 1
            inside = (doc >= 0) & (starts - begins[doc] >= -slop)
            inside &= starts + lengths[window] - begins[doc] <= words[doc] + slop
            found.append((doc[inside], starts[inside] - begins[doc][inside], window[inside], exact[inside]))
    spans: list[list[dict]] = [[] for _ in words]
    items: list[set] = [set() for _ in words]
    near: list[set] = [set() for _ in words]
    if found:
        doc, start, window, exact = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, doc))
        for d, s, w, e in zip(*(x[order].tolist() for x in (doc, start, window, exact))):
            if not e:
                near[d].add(phrases.owners[w])
                continue
            items[d].add(phrases.owners[w])
            end = s + int(lengths[w])
            if spans[d] and s <= spans[d][-1]["end"]:
                spans[d][-1]["end"] = max(end, spans[d][-1]["end"])
            else:
                spans[d].append({"start": s, "end": end})
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([row["segment"]] * len(words), pa.int64()),
            pa.array(np.arange(len(words), dtype=np.int32)),
            pa.array(row["doc_ids"], pa.int64()),
            pa.array(words),
            pa.array(spans, span),
            pa.array([list(x) for x in items], pa.list_(pa.int64())),
            pa.array([list(x) for x in near], pa.list_(pa.int64())),
        ],
        names=["segment", "doc_no", "doc_id", "n_words", "spans", "items", "near_items"],
    )


def find_phrases(
    index: DataFrame, tests: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 13, slop: int = 2
) -> DataFrame:
    """Where windows of ``window`` consecutive test words occur, one row per indexed document.

    ``spans`` are the merged word ranges covered by exact occurrences, ``items`` the test ids
    of those, ``near_items`` the ids of windows whose words all lie within ``slop`` places of
    where they should be without matching exactly.  A test text with fewer words than the
    window is one window.  Test texts are read in blocks of about ``BLOCK_CHARS`` characters,
    each of which is one pass over the index.
    """
    if slop * 2 >= GAP:
        raise ValueError(f"slop must be below {GAP // 2}")
    tests = tests.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("text != ''")
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    spark = index.sparkSession
    passes = None
    for block in range(blocks):
        items = tests.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Phrases([tuple(r) for r in items], window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield _segment_hits(batch.slice(i, 1).to_pylist()[0], shared.value, slop)

        found = index.mapInArrow(search, FOUND_SCHEMA)
        passes = found if passes is None else passes.unionByName(found)
    merged = passes.groupBy("segment", "doc_no").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
    )
    return merged.select(
        "doc_id", "n_words", "spans", "items", F.array_except("near_items", "items").alias("near_items")
    )


def covered_words(spans) -> F.Column:
    """Words covered by sorted, possibly overlapping ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))

    def widen(state, span):
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["reach"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, widen, lambda s: s["n"])


def contamination(found: DataFrame, share: int = 20) -> DataFrame:
    """Judge documents: contaminated if at least one ``share``-th of the words is covered."""
    n_hit = covered_words(F.col("spans"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, tests: DataFrame, text_col: str = "text", share: int = 20) -> DataFrame:
    """The rows of ``docs`` that are not contaminated; columns are kept.

    Documents are told apart by a digest of their text, so null and repeated ids do no harm;
    rows without a text stay.
    """
    digest = F.xxhash64(F.col(text_col), F.length(text_col))
    found = find_phrases(build_index(docs.select(digest.alias("doc_id"), F.col(text_col).alias("text"))), tests)
    bad = contamination(found, share).filter("contaminated").select("doc_id").distinct()
    whole = docs.select(F.struct("*").alias("doc"), digest.alias("doc_id"))
    return whole.join(bad, "doc_id", "left_anti").select("doc.*")
