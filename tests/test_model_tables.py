"""Silver, Gold and current tables agree with their SQL statements on real and odd rows."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import model_sql
from tests.compare import assert_same

CASES = [
    (jobs.silver_order_items, model_sql.SILVER_ORDER_ITEMS_SQL),
    (jobs.silver_order_itemmeta, model_sql.SILVER_ORDER_ITEMMETA_SQL),
    (jobs.silver_staff_assignment, model_sql.SILVER_STAFF_ASSIGNMENT_SQL),
    (jobs.silver_posts, model_sql.SILVER_POSTS_SQL),
    (jobs.dim_order, model_sql.DIM_ORDER_SQL),
    (jobs.dim_time, model_sql.DIM_TIME_SQL),
    (jobs.dim_time_orders_only, model_sql.DIM_TIME_ORDERS_ONLY_SQL),
    (jobs.dim_staff, model_sql.DIM_STAFF_SQL),
    (jobs.fact_order_items, model_sql.FACT_ORDER_ITEMS_SQL),
    (jobs.fact_orders_time, model_sql.FACT_ORDERS_TIME_SQL),
    (jobs.fact_staff_orders, model_sql.FACT_STAFF_ORDERS_SQL),
    (jobs.order_snapshot_merge, model_sql.ORDER_SNAPSHOT_MERGE_SQL),
    (jobs.current_lines, model_sql.CURRENT_LINES_SQL),
    (jobs.dim_product, model_sql.DIM_PRODUCT_SQL),
    (jobs.order_status_history, model_sql.ORDER_STATUS_HISTORY_SQL),
    (jobs.clean_text_values, model_sql.CLEAN_TEXT_VALUES_SQL),
    (jobs.clean_amounts, model_sql.CLEAN_AMOUNTS_SQL),
    (jobs.coerce_types, model_sql.COERCE_TYPES_SQL),
    (jobs.split_descriptor_parts, model_sql.SPLIT_DESCRIPTOR_SQL),
    (jobs.title_case_names, model_sql.TITLE_CASE_NAMES_SQL),
    (jobs.calendar_attributes, model_sql.CALENDAR_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_scale(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0
