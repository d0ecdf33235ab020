"""Approximate answers with stated error bounds, computed in one aggregation pass.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna summaries; both are
mergeable aggregate buffers, so they combine map-side and never gather a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.scalars import with_global
from shopstar.plans.reports import lines_with_orders


def approx_distinct_products_per_store(lines: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per store (relative standard deviation ``rsd``).

    With rsd = 1% an estimate more than 5% off would be a five-sigma event.
    """
    return lines_with_orders(lines, orders).groupBy("store_name").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store (rank error 1/accuracy)."""
    valued = orders.where(F.col("total_value").isNotNull())
    q = F.percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("store_name").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "store_name", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products: those whose units are at least ``share`` of all units.

    Units per product are summed exactly (the aggregation combines map-side and has one
    row per product), so the reported counts carry no error; the cut at ``share`` lies
    inside the accepted band around it.
    """
    sold = lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per = sold.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per.agg(F.sum("units").alias("t"))
    joined = with_global(per, total)
    return joined.where(F.col("units") >= F.col("t") * share).select(
        "product_id", F.col("units").cast("double").alias("approx_units")
    )
