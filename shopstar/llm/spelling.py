"""Spelling variants: words that differ in one character, grouped under their commonest form.

Two words that differ by one inserted, deleted or replaced character agree in their first or
last half.  Words are therefore compared within cells that share such a half.  A cell is held as
a bit-sliced index: for every position and letter, a set of the words that have the letter there,
64 words to a number.  A word is compared with 64 others at once by walking through its letters
and keeping, for each kind of error, the set of words that match so far with none or one of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage

#: Runs of Latin letters; upper-case A-Z is lower-cased first.
LETTERS = r"[a-zÀ-ÿ]"
#: Most words of a cell before it is divided into tiles that are compared pair by pair.
CELL_WORDS = 8_192
#: Words compared by one call of the index, on average.
BUCKET_WORDS = 50_000
#: Comparisons of a word with 64 others that are held in memory at once.
STRIPE = 1_000_000

_FOUND = "word string, n_near long, near_n long, near string"


def letter_words(docs: DataFrame, text_col: str = "text", least: int = 5) -> DataFrame:
    """One row for each maximal run of at least ``least`` letters, as ``word``; other columns stay."""
    lowered = F.translate(F.coalesce(text_col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{least},}}+"), 0)
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(runs).alias("word"))


def _cells(words: DataFrame, least: int) -> DataFrame:
    """Each word once for every cell in which it may meet a near word of at least ``least`` letters.

    A cell holds the words of a length and the next that begin (or end) with the same half of the
    shorter length.  Large cells are divided: a word then meets every tile of its cell.
    """
    size = F.length("word")

    def halves(shorter):
        half = F.shiftright(shorter, 1)
        first, last = F.substring("word", F.lit(1), half), F.substring("word", size - half + 1, half)
        return [F.struct(shorter.alias("short"), F.lit(side).alias("side"), part.alias("half")) for side, part in (("a", first), ("z", last))]

    keyed = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("cell"))
    keyed = keyed.filter((F.col("cell.short") >= least) & ((F.col("cell.side") == "a") | (F.col("cell.half") != "")))
    crowded = keyed.groupBy("cell").agg(F.count("*").alias("members")).filter(F.col("members") > CELL_WORDS)
    tiles = F.coalesce(F.ceil(F.col("members") / CELL_WORDS), F.lit(1)).cast("int")
    tiled = keyed.join(crowded, "cell", "left").select("word", "n", "cell", tiles.alias("tiles"))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.col("tile").alias("known"), t.alias("asked")))
    asking = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")),
        lambda t: F.struct(t.alias("known"), F.col("tile").alias("asked")),
    )
    met = tiled.select("word", "n", "cell", "tile", F.explode(F.concat(others, asking)).alias("pair"))
    return met.select(
        "word",
        "n",
        F.col("cell.short").alias("short"),
        (F.col("cell.side") == "z").alias("by_end"),
        F.concat_ws(":", "cell.side", "pair.known", "pair.asked", "cell.half").alias("cell"),
        (F.col("pair.known") == F.col("tile")).alias("known"),
        (F.col("pair.asked") == F.col("tile")).alias("asked"),
    )


class BitIndex:
    """Sets of words by position and letter, for the cells of one length.

    ``codes`` holds the words' characters, padded with zeros, ``cell`` their cells in ascending
    order.  Within a cell, earlier words take lower bits.
    """

    def __init__(self, codes: np.ndarray, cell: np.ndarray, cells: int):
        self.letters, coded = np.unique(codes, return_inverse=True)
        coded = coded.reshape(codes.shape)
        members = np.bincount(cell, minlength=cells)
        self.lanes = (members + 63) // 64
        self.first = np.cumsum(self.lanes) - self.lanes
        place = np.arange(len(cell)) - (np.cumsum(members) - members)[cell]
        self.lane, self.bit = self.first[cell] + place // 64, (place % 64).astype(np.uint64)
        width, total = codes.shape[1], int(self.lanes.sum())
        self.sets = np.zeros((width + 1, len(self.letters) + 1, total), np.uint64)
        flat, one = self.sets.reshape(-1), np.uint64(1) << self.bit
        for position in range(width):
            # Every word adds a bit of its own, so sums are unions.
            np.add.at(flat, (position * (len(self.letters) + 1) + coded[:, position]) * total + self.lane, one)
        self.word_at = np.zeros(total * 64, np.int64)
        self.word_at[self.lane * 64 + self.bit.astype(np.int64)] = np.arange(len(cell))
        self.longer = np.zeros(total, np.uint64)
        np.add.at(self.longer, self.lane, np.where(codes[:, -1] != 0, one, np.uint64(0)))
        self.filled = np.zeros(total, np.uint64)
        np.add.at(self.filled, self.lane, one)

    def near(self, codes: np.ndarray, size: int, lane: np.ndarray, skip: int) -> np.ndarray:
        """Which words of the given lanes differ by one error from the words of ``size`` letters.

        Words that agree in the first ``skip`` letters are left out, unless it is 0.
        """
        at = np.searchsorted(self.letters, codes)
        at = np.where(self.letters[np.minimum(at, len(self.letters) - 1)] == codes, at, len(self.letters))
        shorter_wanted = size == codes.shape[1]
        same = self.filled[lane]
        replaced, shifted, before = np.zeros_like(same), np.zeros_like(same), same
        for i in range(size):
            match = self.sets[i, at[:, i], lane]
            if shorter_wanted:
                # One letter more than the others have: the letters after it stand one place earlier.
                shifted = shifted & self.sets[i - 1, at[:, i], lane] | same if i else same
            else:
                replaced = replaced & match | same & ~match
                shifted = (shifted | same) & self.sets[i + 1, at[:, i], lane]
            same = same & match
            if i + 1 == skip:
                before = same
        short, longer = self.filled[lane] & ~self.longer[lane], self.longer[lane]
        found = shifted & short if shorter_wanted else replaced & short | (shifted | same) & longer
        return found & ~before if skip else found


def _compare(words: np.ndarray, n: np.ndarray, short: int, by_end: np.ndarray, cell: np.ndarray, known: np.ndarray, asked: np.ndarray) -> pd.DataFrame:
    """Near words of all asked words, in cells of one length; rows are ordered by cell, n and word."""
    codes = np.ascontiguousarray(words.astype(f"U{short + 1}")).view(np.uint32).reshape(len(words), short + 1)
    index = BitIndex(codes[known], cell[known], int(cell[-1]) + 1)
    targets = np.flatnonzero(known)
    sizes = np.where(codes[:, -1] != 0, short + 1, short)
    parts = []
    for size in (short, short + 1):
        for end in (False, True):
            rows = np.flatnonzero(asked & (sizes == size) & (by_end == end) & (index.lanes[cell] > 0))
            ends = np.cumsum(index.lanes[cell[rows]])
            cuts = np.searchsorted(ends, np.arange(STRIPE, ends[-1] if len(ends) else 0, STRIPE))
            for some in np.split(rows, np.unique(cuts)):
                if not len(some):
                    continue
                lanes = index.lanes[cell[some]]
                starts = np.cumsum(lanes) - lanes
                lane = np.repeat(index.first[cell[some]] - starts, lanes) + np.arange(lanes.sum())
                found = index.near(np.repeat(codes[some], lanes, axis=0), size, lane, short // 2 if end else 0)
                count = np.add.reduceat(np.bitwise_count(found).astype(np.int64), starts)
                first = np.minimum.reduceat(np.where(found != 0, np.arange(len(found)), len(found)), starts)
                hit = count > 0
                lowest = found[first[hit]]
                bit = np.bitwise_count((lowest & -lowest) - np.uint64(1)).astype(np.int64)
                best = targets[index.word_at[lane[first[hit]] * 64 + bit]]
                parts.append(pd.DataFrame({"word": words[some[hit]], "n_near": count[hit], "near_n": n[best], "near": words[best]}))
    return pd.concat(parts) if parts else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For the asked words of whole cells: how many near words each has there, and the commonest."""
    # Words alone in their cell have nothing to be compared with.
    rows = rows[rows.groupby(["short", "cell"])["word"].transform("size") > 1]
    rows = rows.assign(less=-rows["n"]).sort_values(["short", "cell", "less", "word"])
    found = []
    for short, part in rows.groupby("short"):
        column = lambda name: part[name].to_numpy()
        cell = np.cumsum(np.append(0, column("cell")[1:] != column("cell")[:-1]))
        found.append(_compare(column("word"), column("n"), int(short), column("by_end"), cell, column("known"), column("asked")))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last one reached by following forms.

    Each pass doubles the distance looked ahead, so the passes grow with the logarithm of the
    longest chain, and a chain is short since counts at least double along it.
    """
    reached = storage.store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while reached.filter("moved").limit(1).count():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = storage.store(
            reached.join(ahead, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "word-roots",
        )
    return reached.select("word", "root")


def group_variants(occurrences: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Count words and find the form that each is a variant of.

    ``occurrences`` has one row per occurrence of a ``word`` (null words don't count).  Words of at
    least ``least_letters`` characters and ``least_count`` occurrences are compared with each other.
    A word's form is its near word with the most occurrences (ties: the first in code-point order),
    if it has at least ``ratio`` times as many as the word itself.  Returns one row per word: word,
    form, root (the last form reached; the word itself if it has none), n, n_near and form_n.
    """
    counted = occurrences.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = storage.store(counted.filter(F.col("n") >= least_count), "words")
    buckets = max(1, 4 * words.count() // BUCKET_WORDS)
    cells = _cells(words, least_letters).withColumn("bucket", F.pmod(F.xxhash64("short", "cell"), F.lit(buckets)))
    found = cells.groupBy("bucket").applyInPandas(near_words, _FOUND)
    nothing = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:long,near:string>").alias("best"))
    # Ordered by falling count, then by word.
    best = F.struct((-F.col("near_n")).alias("less"), "near").alias("best")
    merged = nothing.unionByName(found.select("word", F.lit(None).cast("long").alias("n"), "n_near", best)).groupBy("word")
    judged = merged.agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = storage.store(
        judged.select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
