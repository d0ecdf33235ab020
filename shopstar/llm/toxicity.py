"""Toxicity classifier by non-negative positive-unlabelled learning.

Only some toxic documents are marked, and unmarked text is not known to be clean.  The
risk of a classifier is therefore estimated from marked positives and unlabelled text with
the share of positives (the class prior), and its negative part is kept from dropping below
zero, where a flexible model would begin to fit the unlabelled text as clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage

#: Most marked positives and unlabelled documents that the model is trained on.
POSITIVES = 4_000
UNLABELLED = 12_000
#: Most words and word beginnings used as features.
FEATURES = 1_024
#: Marked documents that a feature must occur in, whatever their number; with few marked
#: documents a fiftieth of them, but never under three.
LEAST = 7
#: A feature of toxic text only is 1 / prior times as common in positives as in unlabelled
#: text; features must reach this share of that.
PURITY = 0.6
#: Letters of a word that count as its beginning.
STEM = 4
_PUNCTUATION = ".,;:!?\"'()[]{}<>*#&%$|-_/"


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words of a text, and the beginnings of the longer ones."""
    words = {w.strip(_PUNCTUATION) for w in set(text.lower().split())} if text else set()
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass
class Model:
    """Weights of present features; the score is a logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] for f in self.weights.keys() & features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, rate: float = 0.05, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk of a linear model with logistic loss, by Adam steps."""
    rng = np.random.default_rng(seed)
    w = np.zeros(positive.shape[1] + 1)
    first, second, step = np.zeros_like(w), np.zeros_like(w), 0
    with_one = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    positive, unlabelled = with_one(positive), with_one(unlabelled)
    for _ in range(epochs):
        parts = max(1, len(unlabelled) // 1_000)
        for p, u in zip(
            np.array_split(rng.permutation(len(positive)), parts), np.array_split(rng.permutation(len(unlabelled)), parts)
        ):
            if not len(p):
                continue
            xp, xu = positive[p], unlabelled[u]
            sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (xp, xu))
            as_negative = lambda s: -np.log(np.clip(1 - s, 1e-12, 1))
            negative_risk = as_negative(su).mean() - prior * as_negative(sp).mean()
            negative_step = su @ xu / len(u) - prior * (sp @ xp) / len(p)
            gradient = -prior * ((1 - sp) @ xp) / len(p) + negative_step if negative_risk >= 0 else -negative_step
            gradient = gradient + 1e-4 * np.append(w[:-1], 0)
            step += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _choose(found: DataFrame, positives: int, unlabelled: int, prior: float) -> list[str]:
    """The features that tell positives from unlabelled text best, rare ones included."""
    counts = found.select("marked", F.explode("features").alias("f")).groupBy("f").agg(
        F.count_if("marked").alias("p"), F.count_if(~F.col("marked")).alias("u")
    )
    p, u = (F.col("p") + 0.5) / (positives + 1), (F.col("u") + 0.5) / (unlabelled + 1)
    least = max(3, min(LEAST, positives // 50))
    pure = counts.filter(F.col("p") >= least).filter(p * prior > PURITY * u)
    return [r.f for r in pure.orderBy((p * F.log(p / u)).desc(), "f").limit(FEATURES).collect()]


def _presence(found: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the named features the marked and the unlabelled documents have."""
    at = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<int>")
    def places(features: pd.Series) -> pd.Series:
        return features.map(lambda own: [at[f] for f in own if f in at])

    rows = found.select("marked", places("features").alias("at")).collect()
    out = np.zeros((len(rows), len(names)), np.float32)
    for row, r in zip(out, rows):
        row[r.at] = 1
    marked = np.array([r.marked for r in rows], bool)
    return out[marked], out[~marked]


def _border(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The score that separates best by the estimated share of wrong decisions.

    With the prior p, that share is 2p * missed positives + flagged unlabelled texts - p.  The
    middle of the widest range of best borders is taken.
    """
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    cuts = np.unique(np.concatenate([positive, unlabelled]))
    cuts = np.append(cuts, cuts[-1] + 1)
    missed = np.searchsorted(positive, cuts) / len(positive)
    flagged = 1 - np.searchsorted(unlabelled, cuts) / max(1, len(unlabelled))
    best = int(np.argmin(2 * prior * missed + flagged))
    return float((cuts[best - 1] + cuts[best]) / 2) if best else float(cuts[0])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train from the rows of ``labels`` marked 1 and from unlabelled rows of ``docs``.

    Rows are chosen by a hash of their id, up to ``POSITIVES`` and ``UNLABELLED`` of them.
    Tasks extract their features, so no text reaches the driver.  The prior is the share of
    marked rows among the labelled ones.  Null labels and ids are passed over; where ``docs``
    lacks a marked row, the others are used.  Without marked rows every text scores the prior.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("label is not null")
    share = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0
    prior = float(np.clip(share, 1e-3, 0.5))
    order = F.xxhash64("id")
    marked = known.filter("label = 1").select("id").distinct().orderBy(order, "id").limit(POSITIVES)
    others = texts.select("id").distinct().orderBy(order, "id").limit(UNLABELLED)
    chosen = marked.withColumn("marked", F.lit(True)).unionByName(others.withColumn("marked", F.lit(False)))

    @F.pandas_udf("array<string>")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(features(t)))

    found = storage.store(
        texts.join(F.broadcast(chosen), "id").select("marked", extract("text").alias("features")), "toxicity-features"
    )
    sizes = found.agg(F.count_if("marked").alias("p"), F.count_if(~F.col("marked")).alias("u")).first()
    if not sizes.p:
        return Model({}, float(np.log(prior / (1 - prior))))
    names = _choose(found, sizes.p, sizes.u, prior)
    positive, unlabelled = _presence(found, names)
    weights, bias = fit_pu(positive, unlabelled, prior)
    border = _border(positive @ weights + bias, unlabelled @ weights + bias, prior)
    return Model(dict(zip(names, weights.tolist())), bias - border)


def score(model: Model, text: str | F.Column) -> F.Column:
    """Toxicity of a text column, from 0 to 1; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return scores(text)
