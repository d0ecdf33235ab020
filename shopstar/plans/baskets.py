"""Basket analysis over current product lines: co-purchase pairs, frequent itemsets, rules.

A basket is the set of distinct product ids of one order's current lines.  Rows are first
reduced to distinct (order, product) pairs, so repeated lines count once and a basket
never holds more products than the catalogue has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.scalars import with_global
from shopstar.session import store


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of current lines with both ids present."""
    return (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Orders containing both products, for every pair of products bought together.

    Pairs are produced by joining the distinct (order, product) rows with themselves on
    the order (product_a < product_b); the join is planned by Catalyst and adaptive
    execution splits an order whose basket is unusually large.  Pair counts are combined
    map-side before their shuffle.  Per-product basket counts and the basket total are
    aggregates joined back (the total is one row).
    """
    items = basket_items(lines)
    # Only baskets with two or more products can form a pair; the others skip the join.
    multi = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select("order_id")
    paired = items.join(multi, "order_id", "left_semi")
    a, b = paired.alias("a"), paired.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    counts = pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = items.agg(F.count_distinct("order_id").alias("n"))
    with_a = counts.join(per_product.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("na")), "product_a")
    with_b = with_a.join(per_product.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("nb")), "product_b")
    full = with_global(with_b, total)
    n = F.col("n").cast("double")
    return full.select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / n).alias("support"),
        (F.col("orders") / F.col("na")).alias("confidence_ab"),
        ((F.col("orders") / n) / ((F.col("na") / n) * (F.col("nb") / n))).alias("lift"),
    )


def _baskets(lines: DataFrame) -> DataFrame:
    """One row per order with its product set (bounded by the catalogue size)."""
    return basket_items(lines).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def _fit(baskets: DataFrame, min_support: float, min_confidence: float):
    """Fit FP-growth so that an itemset qualifies exactly when its count >= min_support * N.

    FP-growth compares counts with ceil(min_support * N) computed in floating point; the
    threshold is passed as (k - 0.5) / N with k the exact integer bound, so rounding can
    never move the cut.
    """
    n = baskets.count()
    if n == 0:
        return None, 0
    num, den = min_support.as_integer_ratio()
    k = max(1, -(-(num * n) // den))
    model = FPGrowth(itemsCol="items", minSupport=(k - 0.5) / n, minConfidence=min_confidence).fit(baskets)
    return model, n


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets contained in at least ``min_support`` of the baskets (FP-growth).

    FP-growth (parallel, in MLlib) counts items, keeps the frequent ones and mines each
    item's conditional baskets in its own task; it never enumerates all subsets of a basket.
    """
    baskets = store(_baskets(lines), "baskets")
    model, n = _fit(baskets, min_support, 0.0)
    spark = lines.sparkSession
    if model is None:
        return spark.createDataFrame([], "itemset array<bigint>, size bigint, orders bigint, support double")
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").cast("array<bigint>").alias("itemset"),
        F.size("items").cast("long").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from the frequent itemsets, with support, confidence, lift."""
    baskets = store(_baskets(lines), "baskets")
    model, n = _fit(baskets, min_support, min_confidence)
    spark = lines.sparkSession
    if model is None:
        return spark.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, support double, confidence double, lift double"
        )
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("long").alias("consequent"),
        "support",
        "confidence",
        "lift",
    )
