"""Pack documents into training sequences along a space-filling curve.

A document's token counts are projected to a few dimensions and its place on a Hilbert
curve through that space becomes its sort key, so documents about alike things end up in
the same sequences without comparing them.  Each range of the curve is packed on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage
from shopstar.llm.tokenize import WordTokenizer

DIMENSIONS, BITS, BUCKETS = 3, 16, 256
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with coordinates in [0, 2**bits).

    Turns coordinates into the transposed curve index bit by bit (exchange or inversion of the
    low bits), then interleaves the bits.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            key = (key << 1) | (((value ^ flip) >> bit) & 1)
    return key


def _directions() -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(BUCKETS, DIMENSIONS)))[0]


def curve_place(documents: list[np.ndarray]) -> np.ndarray:
    """Curve position of token id arrays, from their projected and hashed token counts."""
    counts = np.stack([np.bincount(d * np.int64(40_503) % 65_521 % BUCKETS, minlength=BUCKETS) for d in documents])
    counts = np.sqrt(counts)
    flat = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1) @ _directions()
    return hilbert_key(np.clip((flat + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store (doc_id, place, ids) of every document: its curve position and packed token ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        end = end_id.to_bytes(words.width, "little")
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = [words.encode(t.as_py()) + end for t in part.column(1)]
                place = curve_place([np.frombuffer(x, f"<u{words.width}") for x in ids])
                wide = pa.array([words.width] * len(ids), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(place), wide, pa.array(ids, pa.binary())], names=["doc_id", "place", "width", "ids"]
                )

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return storage.store(narrow.mapInArrow(encode, "doc_id long, place long, width int, ids binary"), "token-ids")


class _Packer:
    """Cuts a stream of documents into sequences of one range of the curve."""

    def __init__(self, size: int, first: int, with_ids: bool):
        self.size, self.sequence, self.with_ids = size, first, with_ids
        self.open: list[tuple] = []
        self.used = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            length = min(self.size - self.used, len(ids) - start)
            self.open.append((doc_id, start, ids[start : start + length], len(ids)))
            self.used += length
            start += length
            if self.used == self.size:
                self._close(self.open)
                self.open, self.used = [], 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            raw = ids.astype("<u4").tobytes()
            self.rows.append(
                (doc_id, start, len(ids), zlib.crc32(raw), total, self.sequence, offset, raw if self.with_ids else None)
            )
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Cut the open rest into sequences whose lengths are powers of two, largest first."""
        rest, self.open = self.open, []
        for bit in range(self.used.bit_length() - 1, -1, -1):
            room, part = self.used & (1 << bit), []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if part:
                self._close(part)
        self.used = 0


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    size: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents with their place in sequences of ``size`` tokens, without padding.

    ``tokenizer`` is the path of a tokenizer file on every machine (by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names).  Every document ends with
    ``end_id``; a null or empty text is that token only.  The last tokens of each range of the
    curve form sequences whose lengths are powers of two.  ``ids`` holds the piece's token ids
    as little-endian unsigned 32-bit numbers (null without ``with_ids``).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = tokenize(docs, tokenizer, end_id, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, TaskContext.get().partitionId() << 33, with_ids)
        schema = pa.schema(
            [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
            + [("ids", pa.binary())]
        )

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(schema)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, width, ids in zip(*(batch.column(i) for i in range(3))):
                packer.add(doc_id.as_py(), np.frombuffer(ids.as_py(), f"<u{width.as_py()}"))
            yield rows()
        packer.finish()
        yield rows()

    # The second key divides a group of equal texts, which share one place, among ranges.
    keyed = coded.withColumn("tie", F.xxhash64("doc_id", "ids"))
    ordered = keyed.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
    return ordered.select("doc_id", "width", "ids").mapInArrow(cut, PIECE_SCHEMA)
