"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import storage


def _state(links: DataFrame) -> tuple:
    """Row count and checksum of a link table: equal for equal tables."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``, long) to the smallest node it can reach.

    Returns (node, root) for all nodes that are not their own root.  Each step joins the
    links with the smallest neighbour of each node, which an aggregation finds; no list of
    neighbours is gathered, and the number of steps grows with the logarithm of the longest
    chain.  Steps are written to the shared folder.
    """
    links = storage.store(links.filter("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.selectExpr("b a", "a b"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.join(nearest, "a").filter("b > a").selectExpr("b a", "m b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").selectExpr("b a", "m b").unionByName(lowest.selectExpr("a", "m b"))
        links = storage.store(small.filter("a != b").distinct(), "links")
    return links.selectExpr("a node", "b root")
