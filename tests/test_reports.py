"""Business reports agree with their SQL statements on real and odd rows."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import report_sql
from tests.compare import assert_same

CASES = [
    (jobs.store_revenue, report_sql.STORE_REVENUE_SQL),
    (jobs.staff_workload, report_sql.STAFF_WORKLOAD_SQL),
    (jobs.peak_hours, report_sql.PEAK_HOURS_SQL),
    (jobs.weekday_profile, report_sql.WEEKDAY_PROFILE_SQL),
    (jobs.staff_peak_hours, report_sql.STAFF_PEAK_HOURS_SQL),
    (jobs.store_trend, report_sql.STORE_TREND_SQL),
    (jobs.sales_by_period, report_sql.SALES_BY_PERIOD_SQL),
    (jobs.average_order_value, report_sql.AVERAGE_ORDER_VALUE_SQL),
    (jobs.refund_rate, report_sql.REFUND_RATE_SQL),
    (jobs.virtual_vs_physical, report_sql.VIRTUAL_VS_PHYSICAL_SQL),
    (jobs.top_products, report_sql.TOP_PRODUCTS_SQL),
    (jobs.size_colour_sales, report_sql.SIZE_COLOUR_SALES_SQL),
    (jobs.product_mix_by_store, report_sql.PRODUCT_MIX_BY_STORE_SQL),
    (jobs.sales_velocity, report_sql.SALES_VELOCITY_SQL),
    (jobs.product_trend, report_sql.PRODUCT_TREND_SQL),
    (jobs.seasonality_index, report_sql.SEASONALITY_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_scale(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0
