"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, each described by its mean m and deviation s.  For segments
of n components, n * (m*m' + s*s') is the most that the segments' inner product can be, so
their sum bounds the score (and bounds the distance from below).  Coarse segments discard
most candidates, finer ones more, and only the survivors' exact scores are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm import storage

#: Components of all queries that are searched for in one pass; bounds what is broadcast.
BLOCK_COMPONENTS = 1_000_000
#: Segments of a vector, coarse to fine.
LEVELS = (4, 16)
#: Queries bounded and compared at once in a task.
GROUP = 64


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that inner products are upper bounds."""
    if not vectors.shape[1]:
        return np.zeros((len(vectors), 1))
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * math.sqrt(p.shape[1]) for p in parts]
    deviations = [p.std(axis=1) * math.sqrt(p.shape[1]) for p in parts]
    return np.stack(means + deviations, axis=1)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is used only where it is exact."""
    most = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class _Best:
    """The k best candidates so far of each query, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.full(queries, np.iinfo(np.int64).min)
        self.rows = np.zeros((0, 3), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        self.rows = np.concatenate([self.rows, np.stack([query, score, vec_id], axis=1)])
        q, s, v = self.rows.T
        order = np.lexsort((v, -s, q))
        q = q[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.rows = self.rows[order[rank < self.k]]
        full = order[rank == self.k - 1]
        kept_q, kept_s = q[rank == self.k - 1], s[full]
        self.least[kept_q] = kept_s


def _search(queries: dict, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, best: _Best) -> None:
    """Compare a batch of candidates with all queries."""
    known = [_summary(vectors.astype(float), n) for n in LEVELS]
    for start in range(0, len(queries["ids"]), GROUP):
        part = slice(start, start + GROUP)

        def compare(some: np.ndarray) -> None:
            score = _exact(queries["vectors"][part], vectors[some])
            fits = (score >= best.least[part][:, None]) & (queries["rows"][part][:, None] != rows[some])
            if len(some) > best.k:
                lowest = np.partition(np.where(fits, -score, np.iinfo(np.int64).max), best.k - 1, axis=1)[:, best.k - 1]
                fits &= -score <= lowest[:, None]
            query, column = np.nonzero(fits)
            best.add(query + start, score[query, column], ids[some[column]])

        left = np.arange(len(vectors))
        if (best.least[part] == np.iinfo(np.int64).min).any():
            # First thresholds come from the candidates with the highest coarse bounds.
            bound = queries["summaries"][0][part] @ known[0].T
            most = min(best.k + 1, len(vectors))
            likely = np.unique(np.argpartition(-bound, most - 1, axis=1)[:, :most])
            compare(likely)
            left = np.setdiff1d(left, likely)
        for level, summary in enumerate(known):
            bound = queries["summaries"][level][part] @ summary[left].T
            slack = 1e-9 * np.abs(bound) + 1e-6
            left = left[(bound + slack >= best.least[part][:, None]).any(axis=0)]
        if len(left):
            compare(left)


def top_k(
    table: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` rows of highest score among all others.

    Scores are integer inner products of the components times ``scale``, rounded down; ties go
    to the smaller id.  Null vectors, vectors holding a null or non-finite component and rows
    without an id take no part; vectors are compared with those of their own length (empty ones score 0 against each other).  A
    repeated row is a candidate for its copy.  Queries are searched in blocks, each of which is
    one pass over the table.
    """
    x = F.col("v")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.expr(is_query).alias("q"), F.col(vector_col).alias("v"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = storage.store(
        rows.filter("id is not null and v is not null")
        .filter(usable)
        .select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.coalesce("q", F.lit(False)).alias("q"),
            F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"),
        ),
        "vectors",
    )
    components = rows.filter("q").agg(F.sum(F.size("v") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(components / BLOCK_COMPONENTS))
    passes = None
    for block in range(blocks):
        chosen = rows.filter("q").filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).collect()
        by_length: dict[int, list] = {}
        for r in chosen:
            by_length.setdefault(len(r.v), []).append(r)
        packed = {
            n: {
                "ids": np.array([r.id for r in rs], np.int64),
                "rows": np.array([r.row for r in rs], np.int64),
                "vectors": (v := np.array([r.v for r in rs], np.int64).reshape(len(rs), n)),
                "summaries": [_summary(v.astype(float), level) for level in LEVELS],
            }
            for n, rs in by_length.items()
        }
        shared = rows.sparkSession.sparkContext.broadcast(packed)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {n: _Best(len(q["ids"]), k) for n, q in shared.value.items()}
            for batch in batches:
                row, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                lists = batch.column(2)
                lengths = np.diff(lists.offsets.to_numpy())
                flat, begins = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
                for n in set(lengths.tolist()) & best.keys():
                    at = np.flatnonzero(lengths == n)
                    vectors = flat[begins[at][:, None] + np.arange(n)]
                    _search(shared.value[n], vectors, ids[at], row[at], best[n])
            for n, found in best.items():
                q = shared.value[n]
                i, score, vec_id = found.rows.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (q["rows"][i], q["ids"][i], vec_id.copy(), score.copy())],
                    names=["query", "query_id", "vec_id", "score"],
                )

        found = rows.select("row", "id", "v").mapInArrow(search, "query long, query_id long, vec_id long, score long")
        passes = found if passes is None else passes.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = passes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
