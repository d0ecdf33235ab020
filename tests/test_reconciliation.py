"""Order values against the sum of their lines, on made-up orders of every line type."""

from __future__ import annotations

import datetime as dt

from shopstar.plans.reconciliation import reconcile_order_values

DAY = dt.date(2025, 1, 1)
AMOUNTS = {
    "line_item": ("_line_total", "_line_tax"),
    "fee": ("_line_total", "_line_tax"),
    "shipping": ("cost", "total_tax"),
    "coupon": ("discount_amount", "discount_amount_tax"),
}


def test_lines_of_every_type_add_up(spark):
    lines = [
        (1, 1, "line_item", "1.000,10", "0,20"), (2, 1, "shipping", "5", "1"), (3, 1, "fee", "2", "0"), (4, 1, "coupon", "8", "0,30"),
        (5, 2, "line_item", "10", "0"), (6, 3, "line_item", "10", None), (7, 4, "gift", None, None), (8, 5, "line_item", "1", "1"),
        (9, 9, "line_item", "3", "0"), (10, None, "line_item", "3", "0"),
    ]
    items = spark.createDataFrame(
        [(DAY, i, i, order, kind) for i, order, kind, _, _ in lines],
        "run_date date, line_no long, order_item_id long, order_id long, order_item_type string",
    )
    entries = [(i, key, value) for i, _, kind, *values in lines for key, value in zip(AMOUNTS.get(kind, ()), values)]
    meta = spark.createDataFrame(
        [(DAY, n, *entry) for n, entry in enumerate(entries)],
        "run_date date, line_no long, order_item_id long, meta_key string, meta_value string",
    )
    orders = spark.createDataFrame(
        [(1, 1000.0), (2, 12.5), (3, 10.0), (4, 0.0), (5, None), (6, 7.0)], "order_id long, total_value double"
    )
    found = {r.order_id: (r.lines_value, r.difference, r.status) for r in reconcile_order_values(orders, items, meta).collect()}
    assert found == {
        1: (1000.0, 0.0, "equal"),
        2: (10.0, 2.5, "different"),
        3: (10.0, 0.0, "incomplete"),
        4: (0.0, 0.0, "incomplete"),
        5: (2.0, None, "no_value"),
        6: (None, None, "no_lines"),
        9: (3.0, None, "no_order"),
    }
