"""Customer, refund and stock reports agree with their SQL statements; models are judged on later data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shopstar import jobs
from shopstar.plans import customer_sql
from tests.compare import assert_same

CASES = [
    (jobs.current_order_details, customer_sql.CURRENT_ORDER_DETAILS_SQL),
    (jobs.customer_identity, customer_sql.CUSTOMER_IDENTITY_SQL),
    (jobs.dim_customer, customer_sql.DIM_CUSTOMER_SQL),
    (jobs.cohort_retention, customer_sql.COHORT_RETENTION_SQL),
    (jobs.refund_lines, customer_sql.REFUND_LINES_SQL),
    (jobs.store_staff_matrix, customer_sql.STORE_STAFF_MATRIX_SQL),
    (jobs.sales_cube, customer_sql.SALES_CUBE_SQL),
    (jobs.order_time_fallback, customer_sql.ORDER_TIME_FALLBACK_SQL),
    (jobs.stockout_periods, customer_sql.STOCKOUT_PERIODS_SQL),
    (jobs.store_restock_plan, customer_sql.STORE_RESTOCK_PLAN_SQL),
    (jobs.product_margin, customer_sql.PRODUCT_MARGIN_SQL),
    (jobs.discount_response, customer_sql.DISCOUNT_RESPONSE_SQL),
    (jobs.reconcile_order_values, customer_sql.RECONCILE_ORDER_VALUES_SQL),
    (jobs.stock_turnover, customer_sql.STOCK_TURNOVER_SQL),
]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def ranking_quality(rows, score) -> float:
    """Area under the ROC curve: how often a buyer scores above a non-buyer, ties counting half."""
    frame = pd.DataFrame({"score": [score(r) for r in rows], "bought": [r.bought for r in rows]})
    ranks, buyers = frame.score.rank(), int(frame.bought.sum())
    return (ranks[frame.bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(frame) - buyers))


def test_propensity_ranks_buyers_no_worse_than_their_order_count(spark, medium_dir):
    rows = jobs.purchase_propensity(spark, medium_dir).collect()
    assert all(0 <= r.probability <= 1 and r.past_orders > 0 for r in rows)
    assert ranking_quality(rows, lambda r: r.probability) >= ranking_quality(rows, lambda r: r.past_orders)


def test_segments_are_tight_and_ordered_by_value(spark, medium_dir):
    rows = jobs.customer_segments(spark, medium_dir).toPandas()
    points = np.column_stack([np.log1p(rows.orders), np.log1p(rows.lifetime_value.clip(lower=0)), rows.idle_days])
    points = (points - points.mean(0)) / points.std(0)
    means = np.array([points[rows.segment == s].mean(0) for s in range(1, 6)])
    distance = ((points[:, None] - means[None]) ** 2).sum(2)
    own = distance[np.arange(len(rows)), rows.segment - 1]
    assert (distance.min(1) < own - 1e-9).mean() <= 0.01
    rng = np.random.default_rng(0)
    best = min(lloyd(points, points[rng.choice(len(points), 5, replace=False)]) for _ in range(60))
    assert own.sum() <= 1.1 * best
    assert rows.groupby("segment").lifetime_value.mean().is_monotonic_decreasing


def lloyd(points, means) -> float:
    """Cost of plain k-means from the given starting means."""
    for _ in range(50):
        nearest = ((points[:, None] - means[None]) ** 2).sum(2).argmin(1)
        means = np.array([points[nearest == k].mean(0) if (nearest == k).any() else means[k] for k in range(len(means))])
    return ((points[:, None] - means[None]) ** 2).sum(2).min(1).sum()
