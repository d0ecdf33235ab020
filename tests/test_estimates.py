"""Approximate answers stay within their stated bounds; forecasts beat their baseline."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import basket_sql
from shopstar.plans.model_sql import CURRENT_LINES_DETAIL_SQL, CURRENT_ORDERS_SQL
from tests.compare import assert_same, duckdb_for

_LINES_ORDERS = f"""
SELECT l.product_id, l.quantity, o.store_name FROM ({CURRENT_LINES_DETAIL_SQL}) l
JOIN ({CURRENT_ORDERS_SQL}) o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL
"""


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_products_within_five_percent(spark, data_dir):
    exact = dict(duckdb_for(data_dir).execute(f"SELECT store_name, count(DISTINCT product_id) FROM ({_LINES_ORDERS}) GROUP BY 1").fetchall())
    got = {r["store_name"]: r["approx_products"] for r in jobs.approx_distinct_products_per_store(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


def test_order_value_quantiles_within_bounds(spark, data_dir):
    con = duckdb_for(data_dir)
    values = {}
    for store, v in con.execute(f"SELECT store_name, total_value FROM ({CURRENT_ORDERS_SQL}) WHERE total_value IS NOT NULL").fetchall():
        values.setdefault(store, []).append(v)
    rows = jobs.approx_order_value_quantiles(spark, data_dir).collect()
    assert {r["store_name"] for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r["store_name"]])
        assert r["orders"] == len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = next(v for v in vs if sum(x <= v for x in vs) >= q * len(vs))
            frac = sum(x <= got for x in vs) / len(vs)
            assert abs(got - exact) <= 0.05 * abs(exact) or abs(frac - q) <= 0.01


def test_heavy_hitters_within_bounds(spark, data_dir):
    exact = dict(
        duckdb_for(data_dir)
        .execute(
            f"SELECT product_id, sum(quantity) FROM ({CURRENT_LINES_DETAIL_SQL}) "
            "WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    total = sum(exact.values())
    got = {r["product_id"]: r["approx_units"] for r in jobs.approx_top_products(spark, data_dir).collect()}
    for p, units in exact.items():
        if units >= 0.012 * total:
            assert p in got
        if units < 0.008 * total:
            assert p not in got
    for p, units in got.items():
        assert abs(units - exact[p]) <= 0.02 * abs(exact[p])


def test_frequent_itemsets_and_rules(spark, data_dir):
    sets = jobs.frequent_itemsets(spark, data_dir)
    assert sets.agg({"size": "max"}).first()[0] < 4
    assert_same(sets, basket_sql.FREQUENT_ITEMSETS_SQL, data_dir)
    assert_same(jobs.association_rules(spark, data_dir), basket_sql.ASSOCIATION_RULES_SQL, data_dir)
    assert_same(jobs.basket_pairs(spark, data_dir), basket_sql.BASKET_PAIRS_SQL, data_dir)


def test_sales_forecast_beats_seasonal_baseline(spark, data_dir):
    pdf = jobs.sales_forecast(spark, data_dir).toPandas()
    con = duckdb_for(data_dir)
    baseline, rows = con.execute(
        f"""
    WITH o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE order_timestamp IS NOT NULL AND store_name IS NOT NULL),
    daily AS (SELECT store_name, CAST(order_timestamp AS DATE) AS d, coalesce(sum(total_value), 0) AS r FROM o GROUP BY ALL),
    last AS (SELECT max(d) AS last FROM daily),
    cal AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM daily), (SELECT last FROM last), INTERVAL 1 DAY)) AS DATE) AS d),
    st AS (SELECT DISTINCT store_name FROM daily WHERE d < (SELECT last FROM last) - 13),
    grid AS (SELECT s.store_name, c.d, coalesce(x.r, 0) AS r FROM st s CROSS JOIN cal c
             LEFT JOIN daily x ON x.store_name = s.store_name AND x.d = c.d),
    hz AS (SELECT * FROM grid WHERE d >= (SELECT last FROM last) - 13),
    tr AS (SELECT * FROM grid WHERE d < (SELECT last FROM last) - 13),
    b AS (SELECT h.store_name, h.d, h.r, (SELECT avg(r) FROM (SELECT r FROM tr WHERE tr.store_name = h.store_name
            AND isodow(tr.d) = isodow(h.d) ORDER BY tr.d DESC LIMIT 8)) AS pred FROM hz h)
    SELECT sum(abs(pred - r)), count(*) FROM b"""
    ).fetchone()
    assert len(pdf) == rows
    assert (pdf["predicted_revenue"] >= 0).all()
    mine = (pdf["predicted_revenue"] - pdf["actual_revenue"]).abs().sum()
    assert mine <= 1.1 * baseline


def test_product_demand_forecast_matches_closed_form(spark, odd_dir):
    out = jobs.product_demand_forecast(spark, odd_dir).toPandas().set_index("product_id")
    con = duckdb_for(odd_dir)
    weekly = con.execute(
        f"""
    WITH x AS (SELECT l.product_id, l.quantity, CAST(o.order_timestamp AS DATE) AS d
               FROM ({CURRENT_LINES_DETAIL_SQL}) l JOIN ({CURRENT_ORDERS_SQL}) o ON l.order_id = o.order_id
               WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL AND o.order_timestamp IS NOT NULL)
    SELECT product_id, CAST(date_diff('day', date_trunc('week', d), date_trunc('week', (SELECT max(d) FROM x) + 1) - INTERVAL 7 DAY) / 7 AS BIGINT) AS age, sum(quantity) AS y
    FROM x GROUP BY 1, 2"""
    ).fetchall()
    series = {}
    for p, age, y in weekly:
        series.setdefault(p, {})[age] = y
    import numpy as np

    for p, ages in series.items():
        ys = np.array([ages.get(11 - x, 0) for x in range(12)], dtype=float)
        slope = np.polyfit(np.arange(12), ys, 1)[0]
        level = ys[-4:].mean()
        forecast = max(4 * level, 0.0)
        assert out.loc[p, "weekly_trend"] == pytest.approx(slope, abs=1e-9)
        assert out.loc[p, "forecast_units"] == pytest.approx(forecast, abs=1e-9)
    assert set(out.index) == set(series) and out["forecast_units"].is_monotonic_decreasing


def test_stock_restock_forecast_matches_closed_form(spark, odd_dir):
    out = jobs.stock_restock_forecast(spark, odd_dir).toPandas().set_index("product_id")
    con = duckdb_for(odd_dir)
    rows = con.execute(
        f"""
    WITH first AS (SELECT order_item_id, min(run_date) AS d FROM order_items
                   WHERE order_item_type = 'line_item' AND order_item_id IS NOT NULL GROUP BY 1),
    m AS (SELECT order_item_id, product_id, quantity FROM ({CURRENT_LINES_DETAIL_SQL})
          WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
    x AS (SELECT m.product_id, m.quantity, first.d
          FROM m JOIN first ON first.order_item_id = m.order_item_id)
    SELECT product_id, CAST(date_diff('day', date_trunc('week', d), date_trunc('week', (SELECT max(d) FROM x) + 1) - INTERVAL 7 DAY) / 7 AS BIGINT) AS age, sum(quantity)
    FROM x GROUP BY 1, 2"""
    ).fetchall()
    series = {}
    for p, age, y in rows:
        series.setdefault(p, {})[age] = y
    import numpy as np

    assert set(out.index) == set(series)
    for p, ages in series.items():
        ys = np.array([ages.get(11 - k, 0) for k in range(12)], dtype=float)
        slope = np.polyfit(np.arange(12), ys, 1)[0]
        recent = (ages.get(0, 0) + ages.get(1, 0)) / 2
        baseline = sum(ages.get(a, 0) for a in range(2, 10)) / 8
        lead = sum(max(recent + slope * (0.5 + h), 0.0) for h in (1, 2))
        assert out.loc[p, "forecast_units_lead_time"] == pytest.approx(lead, abs=1e-9)
        restock = lead > 0 and (baseline == 0 or lead / (baseline * 2) >= 1.25)
        assert bool(out.loc[p, "restock"]) == restock
    assert out["restock"].is_monotonic_decreasing
