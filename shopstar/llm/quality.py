"""Quality classifier: a generalised additive model with pairwise interactions.

Boosting visits one feature at a time and adds a shallow regression tree over its bins, so
the model is one lookup table per feature plus a few tables for pairs of features.  A score
is the sum of the looked-up values, and each table can be read or plotted on its own.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that the model is trained on.
TRAINING_ROWS = 20_000

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_next", "distinct_triples",
    "upper", "digits", "marks", "symbols", "distinct_lines", "log_line_length",
)
_UPPER, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS)


def measure(text: str | None) -> tuple[float, ...]:
    """The ``FEATURES`` of a text; a null, empty or blank text measures 0 everywhere."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(FEATURES)
    raw, lines, counts = text.encode(), text.split("\n"), Counter(words)
    n, size = len(words), len(raw)
    share = lambda chars: (size - len(raw.translate(None, chars))) / size
    triples = max(1, n - 2)
    return (
        math.log1p(n),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / triples if n > 2 else 1.0,
        share(_UPPER),
        share(_DIGITS),
        share(_MARKS),
        share(_SYMBOLS),
        len(set(lines)) / len(lines),
        math.log1p(size / len(lines)),
    )


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values over ordered bins of a regression tree fitted to summed gradients and weights."""
    leaf = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(gradient) < 2:
        return leaf
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = (g[:-1] ** 2 / (h[:-1] + 1)) + ((g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)) - g[-1] ** 2 / (h[-1] + 1)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= 1e-9:
        return leaf
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: one cut of the first, then one of the second on each side."""
    best, least = None, np.inf
    for cut in range(1, gradient.shape[0]):
        value, loss = np.empty_like(gradient), 0.0
        for side in (slice(None, cut), slice(cut, None)):
            g, h = gradient[side].sum(axis=0), weight[side].sum(axis=0)
            v = _tree(g, h, 1)
            value[side] = v
            loss -= float((g * v).sum() - 0.5 * ((h + 1e-3) * v * v).sum())
        if loss < least:
            best, least = value, loss
    return best if best is not None else np.zeros_like(gradient)


@dataclass
class Model:
    """Bin borders and lookup tables; ``pairs`` holds (first, second, table) of coarser bins."""

    base: float
    borders: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, measured: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of ``measure`` values."""
        total = np.full(len(measured), self.base)
        for column, (borders, table) in enumerate(zip(self.borders, self.tables)):
            total += table[np.searchsorted(borders, measured[:, column], side="right")]
        bins = [np.searchsorted(b, measured[:, i], side="right") for i, b in enumerate(self.coarse)]
        for first, second, table in self.pairs:
            total += table[bins[first], bins[second]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def train(measured: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.15, n_pairs: int = 6) -> Model:
    """Boost the feature tables in turn, then the pairs that explain most of what is left.

    With one label only (or none) there is nothing to tell apart; every text then scores the
    smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Model(float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    columns = range(measured.shape[1])
    model.borders = [_borders(measured[:, c], 48) for c in columns]
    model.coarse = [_borders(measured[:, c], 12) for c in columns]
    fine = [np.searchsorted(b, measured[:, c], side="right") for c, b in enumerate(model.borders)]
    rough = [np.searchsorted(b, measured[:, c], side="right") for c, b in enumerate(model.coarse)]
    model.tables = [np.zeros(len(b) + 1) for b in model.borders]
    total = np.full(len(labels), model.base)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, labels - p, size), np.bincount(bins, p * (1 - p), size)

    for _ in range(rounds):
        for c in columns:
            step = rate * _tree(*sums(fine[c], len(model.tables[c])), depth=2)
            model.tables[c] += step
            total += step[fine[c]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        g, h = sums(rough[a] * shape[1] + rough[b], shape[0] * shape[1])
        return g.reshape(shape), h.reshape(shape)

    left = {pair: float((g**2 / (h + 1)).sum()) for pair in combinations(columns, 2) for g, h in [grid(*pair)]}
    chosen = sorted(left, key=lambda p: (-left[p], p))[:n_pairs]
    tables = {pair: np.zeros(grid(*pair)[0].shape) for pair in chosen}
    for _ in range(rounds // 4):
        for a, b in chosen:
            step = rate * _pair_tree(*grid(a, b))
            tables[a, b] += step
            total += step[rough[a], rough[b]]
    model.pairs = [(a, b, table) for (a, b), table in tables.items()]
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Train from up to ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id.

    Null ids and labels are passed over, and so are labels without a document.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).cast("double").alias("label"))
    known = known.filter("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label")

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(measure(t)))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(known.limit(TRAINING_ROWS)), "id").select(measures("text").alias("x"), "label").collect()
    measured = np.array([r.x for r in rows], float).reshape(len(rows), len(FEATURES))
    return train(measured, np.array([r.label for r in rows], float))


def score(model: Model, text: str | F.Column) -> F.Column:
    """Quality of a text column, from 0 to 1; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        measured = np.array([measure(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.score(measured))

    return scores(text)
