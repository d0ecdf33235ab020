"""Brown class-based language model, trained on and applied to a corpus.

Exchange clustering assigns every word to a class, so that the classes of neighbouring words
predict each other well.  It starts from the commonest words, whose classes are exchanged one
word at a time; then every word of the corpus moves, in parallel, to the class that makes its
own neighbours likeliest.  Only tables of classes are broadcast, never the vocabulary.  A text's
probability is the product of its class transitions and of each word's share of its class.

The texts are coded once with a dictionary per segment of documents.  Words then need one
shuffled row for each distinct word of a segment instead of one for each token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage
from shopstar.llm.words import one_list, segments, space_words

#: Commonest words, whose classes all other words are then placed by.
SEEDS = 1_000
#: A word may be a seed where it makes up this share of a segment's training tokens.
SEED_SHARE = 1 / 20_000
CLASSES = 50
#: Kinds of neighbours while words are placed: the classes, words that are no seeds, and the end of a text.
OTHER, END, NEIGHBOURS = CLASSES, CLASSES + 1, CLASSES + 2
#: A neighbour entry holds its kind above these bits and its count below.
COUNT_BITS = 40

CODED_SCHEMA = (
    "segment long, doc_ids array<long>, trained array<boolean>, doc_words array<int>, words array<string>, "
    "frequent array<string>, frequent_n array<int>, codes binary"
)
WORD_SCHEMA = "segment long, place int, word string, own long, near array<long>"
PLACED_SCHEMA = "segment long, place int, n long, class int, first boolean"
CLASSED_SCHEMA = (
    "doc_ids array<long>, trained array<boolean>, doc_words array<int>, n_known array<long>, "
    "base_score array<double>, emission array<double>, classes binary"
)
SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def code_texts(docs: DataFrame, id_col: str, text_col: str, train_col: str) -> DataFrame:
    """Store the texts as dictionary-coded segments, each with its frequent training words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, segment in segments(batches, space_words):
            training = [c for c, f in zip(segment.codes, segment.flags) if f] or [np.zeros(0, np.uint32)]
            counts = np.bincount(np.concatenate(training), minlength=len(segment.vocabulary)).astype(np.int32)
            words, often = segment.words(), np.flatnonzero(counts > counts.sum() * SEED_SHARE)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    one_list(pa.array(segment.ids, pa.int64())),
                    one_list(pa.array(segment.flags, pa.bool_())),
                    one_list(segment.lengths),
                    one_list(words),
                    one_list(words.take(pa.array(often))),
                    one_list(counts[often]),
                    pa.array([np.concatenate(segment.codes).astype("<u4").tobytes()], pa.binary()),
                ],
                names=["segment", "doc_ids", "trained", "doc_words", "words", "frequent", "frequent_n", "codes"],
            )

    narrow = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train_col, F.lit(False)).alias("f")
    )
    return storage.store(narrow.mapInArrow(code, CODED_SCHEMA), "coded-texts")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Number, dictionary, and the coded training texts with their lengths, segment by segment."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, words, codes, lengths, trained = (batch.column(c)[i] for c in ("segment", "words", "codes", "doc_words", "trained"))
            lengths, used = lengths.values.to_numpy(), np.array(trained.as_py(), bool)
            codes = np.frombuffer(codes.as_py(), "<u4")[np.repeat(used, lengths)]
            yield number.as_py(), words.values, codes, lengths[used]


def _units(words: pa.Array, seeds: list[str]) -> np.ndarray:
    """The number of each word among the seeds, ``SEEDS`` for others."""
    return pc.index_in(words, value_set=pa.array(seeds, pa.string())).fill_null(SEEDS).to_numpy(zero_copy_only=False)


def _sequence(units: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The units of all documents one after the other, each followed by ``end``."""
    return np.insert(units, np.cumsum(lengths), end)


def _transitions(line: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` units follows each other in a sequence that begins after an end."""
    return np.bincount(np.concatenate([[size - 1], line[:-1]]).astype(np.int64) * size + line, minlength=size * size)


def _summed(frame: DataFrame, size: int) -> np.ndarray:
    """A (pair, n) table, summed over all tasks, as a square matrix."""
    table = frame.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[table["pair"].to_numpy(np.int64)] = table["n"].to_numpy(float)
    return pairs.reshape(size, size)


def _pairs(sums: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sums[at], pa.int64())], names=["pair", "n"])


def cluster(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Exchange clustering of units by their bigram counts; returns each unit's class."""
    units = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    of = np.empty(units, np.int64)
    of[np.argsort(-weight, kind="stable")] = np.arange(units) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    f = lambda x: x * np.log(np.maximum(x, 1e-12))
    for _ in range(sweeps):
        moved = 0
        for unit in np.argsort(-weight, kind="stable"):
            if not weight[unit]:
                continue
            old, own = of[unit], pairs[unit, unit]
            after = np.bincount(of, pairs[unit], classes)
            before = np.bincount(of, pairs[:, unit], classes)
            table[old] -= after
            table[:, old] -= before
            table[old, old] += own
            after[old] -= own
            before[old] -= own
            rows = f(table + after).sum(axis=1) - f(table).sum(axis=1)
            columns = f(table + before[:, None]).sum(axis=0) - f(table).sum(axis=0)
            corner = np.diag(table)
            gain = rows - f(corner + after) + columns - f(corner + before) + f(corner)
            gain += f(corner + after + before + own)
            first, second = table.sum(axis=1) + before, table.sum(axis=0) + after
            gain -= f(first + after.sum() + own) - f(first) + f(second + before.sum() + own) - f(second)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[unit] = new
            moved += new != old
        if not moved:
            break
    return of


def seed_classes(coded: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The commonest words, their classes, and what each neighbour says for each class.

    The last is a table of log-likelihoods: rows are the kinds of neighbours before a word and
    then those after it, columns the classes that the word may belong to.
    """
    frequent = coded.select(F.explode(F.arrays_zip("frequent", "frequent_n")).alias("w"))
    top = frequent.groupBy("w.frequent").agg(F.sum("w.frequent_n").alias("n")).orderBy(F.desc("n"), "frequent").limit(SEEDS)
    seeds, size = [r.frequent for r in top.collect()], SEEDS + 2

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * size, np.int64)
        for _, words, codes, lengths in _lines(batches):
            if len(lengths):
                sums += _transitions(_sequence(_units(words, seeds)[codes], lengths, size - 1), size)
        yield _pairs(sums)

    columns = coded.select("segment", "words", "codes", "doc_words", "trained")
    pairs = _summed(columns.mapInArrow(bigrams, "pair long, n long"), size)
    classes = np.concatenate([cluster(pairs[:SEEDS, :SEEDS], CLASSES), [OTHER, END]])
    member = np.eye(NEIGHBOURS)[classes]
    moves = member.T @ pairs @ member + 0.5
    own = np.log(moves[:CLASSES].sum(axis=1))
    return seeds, classes, np.vstack([np.log(moves[:, :CLASSES]) - own, np.log(moves[:CLASSES]).T - own])


def neighbours(codes: np.ndarray, lengths: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a dictionary, how often which kind of neighbour stands before and after it.

    ``kinds`` holds the kind of each word.  Returns the word of each entry, ascending, and the
    entries; kinds after a word are numbered from ``NEIGHBOURS``.
    """
    line = np.concatenate([[END], _sequence(kinds[codes], lengths, END)])
    at = np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)
    found = [
        np.unique(codes.astype(np.int64) * (2 * NEIGHBOURS) + near, return_counts=True)
        for near in (line[at], line[at + 2] + NEIGHBOURS)
    ]
    pairs, counts = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    return pairs // (2 * NEIGHBOURS), (pairs % (2 * NEIGHBOURS) << COUNT_BITS) + counts


def place_words(coded: DataFrame) -> DataFrame:
    """The count and class of every word of every segment: (segment, place, n, class, first).

    ``n`` counts training tokens of the whole corpus, ``first`` marks one row of each word.  All
    rows of a word meet in one task, which adds them up as they arrive and keeps only the places
    that the answer goes to.  Words that no training text holds have class -1.
    """
    seeds, classes, gains = seed_classes(coded)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, words, codes, lengths in _lines(batches):
            size = len(words)
            owner, entries = neighbours(codes, lengths, classes[_units(words, seeds)])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))]).astype(np.int32)
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, number, np.int64)),
                    pa.array(np.arange(size, dtype=np.int32)),
                    words,
                    pa.array(np.bincount(codes, minlength=size), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(entries, pa.int64())),
                ],
                names=["segment", "place", "word", "own", "near"],
            )
            yield from (rows.slice(i, 20_000) for i in range(0, size, 20_000))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed(segment, place, word, n, near) -> pa.RecordBatch:
            best = np.where(n > 0, np.argmax(near @ gains, axis=1), -1).astype(np.int32)
            first = np.diff(word, prepend=-1) > 0
            columns = [pa.array(c) for c in (segment, place, n[word].astype(np.int64), best[word], first)]
            return pa.RecordBatch.from_arrays(columns, names=["segment", "place", "n", "class", "first"])

        # The last word of a batch waits, as the next batch may go on with it.
        last, width = None, 2 * NEIGHBOURS
        segment, place, n, near = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(1), np.zeros((1, width))
        for batch in batches:
            if not batch.num_rows:
                continue
            words, lists = batch.column("word"), batch.column("near")
            changes = pc.not_equal(words.slice(1), words.slice(0, len(words) - 1)).to_numpy(zero_copy_only=False)
            word = np.concatenate([[last is not None and words[0].as_py() != last], changes]).cumsum()
            size, entries = int(word[-1]) + 1, lists.flatten().to_numpy()
            owner = np.repeat(word, lists.value_lengths().to_numpy())
            sums = np.bincount(owner * width + (entries >> COUNT_BITS), entries & ((1 << COUNT_BITS) - 1), size * width)
            sums, counts = sums.reshape(size, width), np.bincount(word, batch.column("own").to_numpy(), size)
            sums[0] += near[0]
            counts[0] += n[0]
            word = np.concatenate([np.zeros(len(segment), np.int64), word])
            segment = np.concatenate([segment, batch.column("segment").to_numpy()])
            place = np.concatenate([place, batch.column("place").to_numpy()])
            cut = int(np.searchsorted(word, size - 1))
            if cut:
                yield placed(segment[:cut], place[:cut], word[:cut], counts[:-1], sums[:-1])
            last, segment, place, n, near = words[-1].as_py(), segment[cut:], place[cut:], counts[-1:], sums[-1:]
        if last is not None:
            yield placed(segment, place, np.zeros(len(segment), np.int64), n, near)

    rows = coded.select("segment", "words", "codes", "doc_words", "trained").mapInArrow(spread, WORD_SCHEMA)
    by_word = rows.repartition("word").sortWithinPartitions("word", "segment")
    return storage.store(by_word.mapInArrow(choose, PLACED_SCHEMA), "placed-words")


@dataclass
class Model:
    """Training tokens and words of the corpus and of each class; the end of a text is the last class."""

    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def words(self) -> int:
        return int(self.class_words.sum())

    @property
    def open_class(self) -> int:
        """The class of words never seen in training: that with the most words for its tokens."""
        return int(np.argmax(self.class_words[:-1] / (self.class_tokens[:-1] + 1)))


def fit(coded: DataFrame, placed: DataFrame) -> Model:
    """Add up the classes from coded texts and their placed words."""
    tokens, words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for r in placed.filter("first and n > 0").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r["class"]], words[r["class"]] = r.n, r.words
    tokens[-1] = coded.agg(F.sum(F.size(F.filter("trained", lambda t: t)))).first()[0] or 0
    words[-1] = tokens[-1] > 0
    return Model(tokens, words)


def _per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over the tokens of each document, its end included."""
    return np.add.reduceat(values, np.cumsum(lengths + 1) - lengths - 1)


def class_texts(coded: DataFrame, placed: DataFrame, model: Model) -> DataFrame:
    """Replace the words of each segment by their classes; add up what needs no transitions."""

    def replace(key, texts: pa.Table, lookup: pa.Table) -> pa.Table:
        row = {c: texts.column(c)[0] for c in texts.column_names}
        place = lookup.column("place").to_numpy()
        n, classes = np.zeros(len(place) + 1), np.full(len(place) + 1, CLASSES, np.int64)
        n[place], classes[place] = lookup.column("n").to_numpy(), lookup.column("class").to_numpy()
        n[-1] = model.class_tokens[-1]
        classes[classes < 0] = model.open_class
        lengths = row["doc_words"].values.to_numpy().astype(np.int64)
        line = _sequence(np.frombuffer(row["codes"].as_py(), "<u4").astype(np.int64), lengths, len(place))
        single = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        share = np.log10((n + 0.5) / (model.class_tokens + 0.5 * (model.class_words + 1))[classes])
        sums = [_per_document(v[line], lengths) for v in ((n > 0).astype(np.int64), single, share)]
        whole = [one_list(row[c].values) for c in ("doc_ids", "trained", "doc_words")] + [one_list(s) for s in sums]
        codes = pa.array([classes[line].astype(np.uint8).tobytes()], pa.binary())
        return pa.table([*whole, codes], names=["doc_ids", "trained", "doc_words", "n_known", "base_score", "emission", "classes"])

    texts = coded.select("segment", "doc_ids", "trained", "doc_words", "codes").groupBy("segment")
    lookup = placed.select("segment", "place", "n", "class").groupBy("segment")
    return storage.store(texts.cogroup(lookup).applyInArrow(replace, CLASSED_SCHEMA), "classed-texts")


def score(classed: DataFrame) -> DataFrame:
    """Log10 probabilities of every document, from the transitions between the classes of its words.

    ``base_score`` is that of smoothed single words, ``score`` that of the class model;
    ``n_tokens`` and ``n_known`` include the end of the text.
    """
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * size, np.int64)
        for batch in batches:
            for classes, lengths, trained in zip(*(batch.column(c) for c in ("classes", "doc_words", "trained"))):
                used = np.repeat(np.array(trained.as_py(), bool), lengths.values.to_numpy() + 1)
                if used.any():
                    sums += _transitions(np.frombuffer(classes.as_py(), np.uint8)[used], size)
        yield _pairs(sums)

    moves = _summed(classed.select("classes", "doc_words", "trained").mapInArrow(count, "pair long, n long"), size) + 0.5
    chances = np.log10(moves / moves.sum(axis=1, keepdims=True))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                line = np.frombuffer(row["classes"].as_py(), np.uint8)
                lengths = row["doc_words"].values.to_numpy().astype(np.int64)
                steps = _per_document(chances[np.concatenate([[CLASSES], line[:-1]]), line], lengths)
                same = [row[c].values for c in ("doc_ids", "trained")]
                sums = [row[c].values for c in ("n_known", "base_score")]
                columns = [*same, pa.array(lengths + 1), *sums, pa.array(row["emission"].values.to_numpy() + steps)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])

    return classed.mapInArrow(add, SCORE_SCHEMA)


def score_corpus(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where ``train_col`` is true and score all of them.

    Null and empty texts consist of their end only.  Adds the perplexity per token and the
    number of training tokens.
    """
    coded = code_texts(docs, id_col, text_col, train_col)
    placed = place_words(coded)
    model = fit(coded, placed)
    return score(class_texts(coded, placed, model)).select(
        "*",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
