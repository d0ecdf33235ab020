"""Near-duplicate grouping by SimHash fingerprints and tables of pivot distances.

Equal fingerprints are merged first.  Two fingerprints that differ in few bits agree in
whole blocks of bits, so they meet under the blocks they share.  There a table of Hamming
distances to reference fingerprints chooses the candidates: by the triangle inequality, close
fingerprints are about equally far from every reference.  Rows lie in the order of their
distance to the first one, so each is paired only with the rows that follow within the limit;
pairs that differ too much in another distance are discarded, and the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage
from shopstar.llm.components import connected_components
from shopstar.llm.words import space_words

#: Fingerprints under one key above which the key is divided into tiles.
TILE = 2048
#: Reference fingerprints of the pivot table.
PIVOTS = 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is 1 if more than half of its shingle hashes have it.

    Shingles are runs of ``shingle`` lower-cased words, repeats included; a shorter text is
    one shingle, and a null, empty or blank text has fingerprint 0.
    """
    words = space_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), seed) for r in runs], "<u8")
    bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text_col: str, name: str, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Add the fingerprint as a signed 64-bit column."""

    @F.pandas_udf("long")
    def prints(texts):
        return texts.map(lambda t: np.uint64(fingerprint(t, shingle, seed)).astype(np.int64)).astype("int64")

    return docs.withColumn(name, prints(F.col(text_col)))


def _blocks(max_bits: int) -> list[list[int]]:
    """Bit masks, one of which any two fingerprints within ``max_bits`` agree on.

    The 64 bits are cut into ``max_bits + 2`` blocks; at least two of them hold no
    differing bit, so every pair of blocks is one mask.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _pivots() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, dtype=np.uint64, endpoint=False)


def _first_distance(fp: Column) -> Column:
    """Hamming distance to the first reference fingerprint."""
    return F.bit_count(fp.bitwiseXOR(F.lit(_signed(int(_pivots()[0])))))


def _roots(parent: np.ndarray) -> np.ndarray:
    """Point every entry straight at its root."""
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _forest(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group that chains of close pairs connect.

    Rows are sorted by group and distance to the first reference.  Row i is paired with row
    i + step for growing steps, over all groups at once, until that distance has grown by more
    than ``max_bits``.  Pairs already connected are skipped, so a large group yields about as
    many links as it has members, not pairs.
    """
    table = np.stack([np.bitwise_count(prints ^ p) for p in _pivots()]).astype(np.int8)
    parent = np.arange(len(prints))
    last = np.searchsorted(groups, groups, side="right")
    rows, links, step = np.arange(len(prints)), [], 1
    while True:
        rows = rows[rows + step < last[rows]]
        rows = rows[table[0][rows + step] - table[0][rows] <= max_bits]
        if not len(rows):
            break
        left = rows[parent[rows] != parent[rows + step]]
        for distances in table[1:]:
            if not len(left):
                break
            left = left[np.abs(distances[left] - distances[left + step]) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        if len(left):
            for i in left.tolist():
                a, b = i, i + step
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((i, i + step))
            parent = _roots(parent)
        step += 1
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Every pair within the limit is connected by the links returned.  A block value shared by
    more than ``TILE`` fingerprints is divided into chunks, and each pair of chunks is
    compared in a group of its own, so no task holds all of a hot value.
    """
    fp = F.col("fp")
    keyed = prints.select(
        "fp",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("n"), fp.bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                    for i, mask in enumerate(_blocks(max_bits))
                )
            )
        ).alias("key"),
    )
    hot = keyed.groupBy("key").count().filter(F.col("count") > TILE)
    chunks = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    others = F.transform(F.sequence(F.lit(0), chunks - 1), lambda o: F.struct(F.least(own, o), F.greatest(own, o)))
    tile = F.when(F.col("count").isNull(), F.array(F.struct(F.lit(0), F.lit(0)))).otherwise(others)
    tiled = keyed.join(hot, "key", "left").select("fp", "key", F.explode(tile).alias("tile"))
    grouped = tiled.select("fp", F.xxhash64("key", "tile").alias("g")).repartition("g")
    grouped = grouped.sortWithinPartitions("g", _first_distance(fp), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_g, kept_fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(g: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            a, b = _forest(g, fp, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            g = np.concatenate([kept_g, batch.column(1).to_numpy()])
            fp = np.concatenate([kept_fp, batch.column(0).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(g, g[-1])) if len(g) else 0
            if cut:
                yield links(g[:cut], fp[:cut])
            kept_g, kept_fp = g[cut:], fp[cut:]
        if len(kept_g):
            yield links(kept_g, kept_fp)

    return grouped.mapInArrow(compare, "a long, b long")


def fingerprint_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(fp, root) for every distinct fingerprint: the group that chains of close links form."""
    distinct = prints.select("fp").distinct()
    roots = connected_components(close_links(distinct, max_bits))
    return distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", F.coalesce("root", "fp").alias("root")
    )


def group_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and the smallest id of its group.

    Null, empty and blank texts have fingerprint 0 and group together.  Documents without an
    id are grouped too, but do not name a group unless no member has one (then null).
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = storage.store(add_fingerprint(narrow, "text", "fp", shingle).select("doc_id", "fp"), "fingerprints")
    groups = storage.store(fingerprint_groups(prints, max_bits), "fingerprint-groups")
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    names = groups.join(lowest, "fp").groupBy("root").agg(F.min("id").alias("component_id"))
    of_print = groups.join(names, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """The documents without near copies: the row with the smallest id of each group stays.

    Exactly one row of a group stays, also where ids are null or repeat; columns are kept.
    """
    columns = docs.columns
    whole = storage.store(
        add_fingerprint(docs.select(F.struct(*columns).alias("doc")), f"doc.{text_col}", "fp", shingle).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "fingerprinted",
    )
    rows = whole.select("fp", "row", F.col(f"doc.{id_col}").alias("id"))
    groups = fingerprint_groups(rows, max_bits)
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    first = rows.groupBy("fp").agg(F.min(order).alias("first"))
    kept = groups.join(first, "fp").groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return whole.join(kept, "row", "left_semi").select("doc.*")
