"""Compressed vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are refined in rounds of assigning parts and averaging them, in whole numbers, so that
results don't depend on how the rows are divided.  Distances from every part to a few fixed pivots
are computed once.  In each round only the entries are compared with the pivots: the difference of
two pivot distances is a lower bound of the distance between part and entry.  Entries are tried in
the order of their bounds until the bound exceeds the nearest distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage

PIVOTS = 8
#: Entries tried at once for a part, and parts handled at once.
TRIED, BLOCK = 16, 4_096
#: Components are held within these limits, so that squares and sums fit 64 bits.
LARGEST = 1 << 25


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, exact, of vectors along the last axis."""
    return np.square(a - b).sum(axis=-1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = _squares(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squares(parts, p) for p in pivots], axis=1).astype(float))


def nearest_entries(parts: np.ndarray, known: np.ndarray, entries: np.ndarray, entry_known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, ties to the lower index.

    ``known`` and ``entry_known`` are the distances of parts and entries to the same pivots.
    """
    index, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for start in range(0, len(parts), BLOCK):
        at = slice(start, start + BLOCK)
        x, bound = parts[at], np.zeros((len(parts[at]), len(entries)))
        for p in range(known.shape[1]):
            np.maximum(bound, np.abs(known[at, p, None] - entry_known[None, :, p]), out=bound)
        order = np.argsort(bound, axis=1)
        bound = np.take_along_axis(bound, order, axis=1)
        best, distance = np.full(len(x), len(entries)), np.full(len(x), np.iinfo(np.int64).max)
        left = np.arange(len(x))
        for first in range(0, len(entries), TRIED):
            # Bounds are rounded, so a little more than the distance must be exceeded.
            left = left[bound[left, first] <= np.sqrt(distance[left].astype(float)) * (1 + 1e-9) + 1e-6]
            if not len(left):
                break
            tried = order[left, first : first + TRIED]
            found = _squares(x[left, None, :], entries[tried])
            lowest = found.min(axis=1)
            lowest_index = np.where(found == lowest[:, None], tried, len(entries)).min(axis=1)
            better = (lowest < distance[left]) | (lowest == distance[left]) & (lowest_index < best[left])
            best[left[better]], distance[left[better]] = lowest_index[better], lowest[better]
        index[at], least[at] = best, distance
    return index, least


def _matrix(column: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), width)


def _whole_rows(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int, parts: int) -> tuple[DataFrame, int]:
    """Usable rows with whole components, all of one length; and the length of a part."""
    x = F.col(vector_col)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = table.filter(x.isNotNull() & F.col(id_col).isNotNull()).filter(usable)
    width = -(-(rows.agg(F.max(F.size(x))).first()[0] or 0) // parts)
    missing = F.array_repeat(F.lit(0), F.lit(parts * width) - F.size(x))
    return rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.concat(whole, missing).alias("v")), width


def encode(
    table: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, as (id, label, code, error), and the codebook of each part.

    Components are multiplied by ``scale`` and rounded down.  Codebooks start from the ``entries``
    rows of smallest id (of equal ids, the smaller vector first; fewer if the table is shorter).
    ``code`` has two hex digits for each part, ``error`` is the squared distance between the vector
    and its entries.  Rows without an id, null vectors and those with a null or non-finite component
    are left out.  Shorter vectors count as if they ended in zeros.
    """
    rows, width = _whole_rows(table, id_col, vector_col, label_col, scale, parts)
    first = np.array([r.v for r in rows.orderBy("id", "v").limit(entries).collect()], np.int64)
    if not first.size:
        return rows.selectExpr("id", "label", f"repeat('00', {parts}) code", "0L error"), [first.reshape(len(first), 0)] * parts
    books = [first[:, p * width : (p + 1) * width] for p in range(parts)]
    pivots = [choose_pivots(b) for b in books]
    count = len(pivots[0])
    cut = lambda p: slice(p * width, (p + 1) * width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), parts * width, np.int64)
            known = np.hstack([pivot_distances(v[:, cut(p)], pivots[p]) for p in range(parts)])
            offsets = pa.array(np.arange(len(v) + 1, dtype=np.int32) * known.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(known.ravel()))], names=[*batch.schema.names, "known"])

    kind = rows.schema["label"].dataType.simpleString()
    id_kind = rows.schema["id"].dataType.simpleString()
    measured = storage.store(rows.mapInArrow(measure, f"id {id_kind}, label {kind}, v array<int>, known array<double>"), "vector-parts")

    def assign(batch: pa.RecordBatch, books: list[np.ndarray]) -> Iterator[tuple]:
        v, known = _matrix(batch.column("v"), parts * width, np.int64), _matrix(batch.column("known"), parts * count, float)
        for p, book in enumerate(books):
            x = v[:, cut(p)]
            yield x, *nearest_entries(x, known[:, p * count : (p + 1) * count], book, pivot_distances(book, pivots[p]))

    sums = [f"s{i}" for i in range(width)]
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, len(books[0]), width + 1), np.int64)
            for batch in batches:
                for p, (x, index, _) in enumerate(assign(batch, books)):
                    np.add.at(total[p], index, np.hstack([x, np.ones((len(x), 1), np.int64)]))
            part, entry = np.nonzero(total[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, *total[part, entry].T.copy())], names=["part", "entry", *sums, "n"])

        schema = ", ".join(f"{c} long" for c in ("part", "entry", *sums, "n"))
        found = measured.select("v", "known").mapInArrow(totals, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in (*sums, "n")])
        books = [b.copy() for b in books]
        for r in found.collect():
            books[r.part][r.entry] = np.array(r[2:-1], np.int64) // r.n

    def codes(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, distance = zip(*assign(batch, books))
            code = [bytes(row).hex() for row in np.stack(index, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(code, pa.string()), pa.array(sum(distance))], names=["id", "label", "code", "error"])

    return measured.mapInArrow(codes, f"id {id_kind}, label {kind}, code string, error long"), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def with_label_error(coded: DataFrame, large: int = 1_000) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, nulls together.

    Labels that hold at least one row in ``large`` are at most ``large`` labels: their sums are sent
    to every task, so that their rows need not be gathered.  The other labels are joined.
    """
    coded = storage.store(coded, "vector-codes")
    share = F.col("n") * large >= F.lit(coded.count())
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    common, rare = totals.filter(share).drop("n"), totals.filter(~share).drop("n")
    same = F.col("label").eqNullSafe(F.col("of"))
    held = coded.join(F.broadcast(common), same).drop("of")
    return held.unionByName(coded.join(F.broadcast(common), same, "left_anti").join(rare, same).drop("of"))
