"""Does an order's value equal what its lines add up to?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.numbers import as_long, parse_amount
from shopstar.functions.text import clean_text
from shopstar.operators.dedup import pick_row
from shopstar.operators.pivot import pivot_latest

#: The two amounts whose sum is a line's value, by the type of the line, and their sign.
LINE_AMOUNTS = {
    "line_item": ("_line_total", "_line_tax", 1),
    "fee": ("_line_total", "_line_tax", 1),
    "shipping": ("cost", "total_tax", 1),
    "coupon": ("discount_amount", "discount_amount_tax", -1),
}
# One digit is kept free for each addition, so that none loses decimals.
_AMOUNT, _TOTAL = "decimal(36,10)", "decimal(37,10)"


def line_values(items: DataFrame, meta: DataFrame) -> DataFrame:
    """The latest row of every line of any type, with its value and whether all of it is known."""
    lines = pick_row(
        items.select(
            as_long(items, "order_item_id").alias("order_item_id"),
            as_long(items, "order_id").alias("order_id"),
            "order_item_type",
            "run_date",
            "line_no",
        ).where("order_item_id IS NOT NULL"),
        ["order_item_id"],
        [F.col("run_date"), -F.col("line_no")],
        ["order_id", "order_item_type"],
        largest=True,
    ).where("order_id IS NOT NULL")
    rows = meta.select(
        as_long(meta, "order_item_id").alias("order_item_id"), clean_text("meta_key").alias("k"), "meta_value", "run_date", "line_no"
    ).where("order_item_id IS NOT NULL AND meta_value IS NOT NULL")
    names = {key for first, second, _ in LINE_AMOUNTS.values() for key in (first, second)}
    raw = pivot_latest(rows, ["order_item_id"], "k", "meta_value", F.struct("run_date", "line_no"), {n: n for n in sorted(names)})
    joined = lines.join(raw, "order_item_id", "left")
    none = F.lit(0).cast(_AMOUNT)
    value, known = none.cast(_TOTAL), F.lit(False)
    for kind, (first, second, sign) in LINE_AMOUNTS.items():
        a, b = (parse_amount(name).cast(_AMOUNT) for name in (first, second))
        total = F.coalesce(a, none) + F.coalesce(b, none)
        own = F.col("order_item_type") == kind
        value = F.when(own, total if sign > 0 else -total).otherwise(value)
        known = F.when(own, a.isNotNull() & b.isNotNull()).otherwise(known)
    return joined.select("order_item_id", "order_id", value.alias("value"), known.alias("known"))


def reconcile_order_values(orders: DataFrame, items: DataFrame, meta: DataFrame) -> DataFrame:
    """Compare each order's value with the sum of its products, shipping and fees less its coupons.

    ``orders`` are the current orders.  An order without lines, or lines without an order, are
    listed too; ``status`` names the first reason why the two can't be compared, or the result.
    """
    sums = line_values(items, meta).groupBy("order_id").agg(
        F.sum("value").cast(_TOTAL).alias("lines"), F.bool_and("known").alias("known")
    )
    both = orders.select("order_id", F.col("total_value").cast(_TOTAL).alias("value"), F.lit(True).alias("ordered")).join(
        sums, "order_id", "full"
    )
    difference = F.col("value") - F.col("lines")
    status = (
        F.when(F.col("ordered").isNull(), "no_order")
        .when(F.col("lines").isNull(), "no_lines")
        .when(F.col("value").isNull(), "no_value")
        .when(~F.col("known"), "incomplete")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return both.select(
        "order_id",
        F.col("value").cast("double").alias("order_value"),
        F.col("lines").cast("double").alias("lines_value"),
        difference.cast("double").alias("difference"),
        status.alias("status"),
    )
