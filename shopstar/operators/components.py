"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import store


def linked_groups(links: DataFrame) -> DataFrame:
    """Map each id in ``links`` (long columns ``a`` and ``b``) to the smallest id it can reach.

    Returns (id, root), the roots themselves left out.  Each round points every id at the
    smallest of its neighbours, first for the greater neighbours of an id and then for the
    smaller ones, so that long chains shorten by a factor in each round.  Neighbours are
    aggregated, never gathered, and each round is written out.  Rounds end when the links
    stay the same, which their number and checksum tell.
    """
    links = store(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    seen = None
    while True:
        summary = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if summary == seen:
            return links.selectExpr("a AS id", "b AS root")
        seen = summary
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        raised = both.join(smallest, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        smallest = raised.groupBy("a").agg(F.min("b").alias("m"))
        lowered = raised.join(smallest, "a").selectExpr("b AS a", "m AS b").unionByName(smallest.selectExpr("a", "m AS b"))
        links = store(lowered.where("a <> b").distinct(), "links")
