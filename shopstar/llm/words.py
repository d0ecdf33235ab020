"""Word splitting and dictionary-coded text segments, shared by the operators.

All splitting works on UTF-8 bytes: only A-Z is lower-cased and only ASCII characters
separate words, so bytes of other letters always stay inside a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOWER_WORDS_ONLY = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)

#: Tokens after which a segment is closed; bounds the memory of every task that reads one.
SEGMENT_TOKENS = 4_000_000


def space_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of anything but space, tab and line breaks."""
    return text.encode().translate(_LOWER).split() if text else []


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits (every non-ASCII character counts as a letter)."""
    return text.encode().translate(_LOWER_WORDS_ONLY).split() if text else []


class Segment:
    """Consecutive documents of one task with their words coded by a dictionary of their own."""

    def __init__(self) -> None:
        self.vocabulary: defaultdict[bytes, int] = defaultdict()
        self.vocabulary.default_factory = self.vocabulary.__len__
        self.codes: list[np.ndarray] = []
        self.ids: list[int | None] = []
        self.flags: list[bool] = []
        self.tokens = 0

    def add(self, doc_id: int | None, flag: bool, words: list[bytes]) -> None:
        self.codes.append(np.fromiter(map(self.vocabulary.__getitem__, words), np.uint32, len(words)))
        self.ids.append(doc_id)
        self.flags.append(flag)
        self.tokens += len(words)

    @property
    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.codes), np.int32, len(self.codes))

    def words(self) -> pa.Array:
        return pa.array(list(self.vocabulary), pa.binary()).cast(pa.string())


def segments(
    batches: Iterator[pa.RecordBatch], split: Callable[[str | None], list[bytes]], limit: int = SEGMENT_TOKENS
) -> Iterator[tuple[int, Segment]]:
    """Group (id, text[, flag]) batches of one task into numbered segments of about ``limit`` tokens.

    A document is never divided, so a segment holds at most ``limit`` tokens and one document.
    """
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    current = Segment()
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        flags = batch.column(2).to_pylist() if batch.num_columns > 2 else [False] * len(ids)
        for doc_id, text, flag in zip(ids, texts, flags):
            current.add(doc_id, bool(flag), split(text.as_py()))
            if current.tokens >= limit:
                yield number, current
                number, current = number + 1, Segment()
    if current.ids:
        yield number, current


def one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A list column of one row holding ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
