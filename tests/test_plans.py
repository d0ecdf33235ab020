"""Physical plan checks: built-in expressions only, pushed filters, one pivot shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopstar import jobs
from shopstar.plans import audit
from shopstar.plans.model import schema_from_feeds
from shopstar.sources import ingest
from shopstar.streaming import first_arrivals
from shopstar.tables import Feeds

TABLE_JOBS = [
    jobs.silver_order_items, jobs.silver_order_itemmeta, jobs.silver_staff_assignment, jobs.silver_posts,
    jobs.dim_order, jobs.dim_time, jobs.dim_staff, jobs.fact_order_items, jobs.fact_orders_time,
    jobs.fact_staff_orders, jobs.order_snapshot_merge, jobs.current_lines, jobs.dim_product,
    jobs.store_revenue, jobs.sales_by_period, jobs.product_mix_by_store, jobs.product_trend,
    jobs.seasonality_index, jobs.basket_pairs, jobs.meta_rewrite_counts, jobs.late_arrivals,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", TABLE_JOBS, ids=[j.__name__ for j in TABLE_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_shop_order_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(jobs.silver_posts(spark, small_dir))
    assert "EqualTo(post_type,shop_order)" in plan
    assert "post_content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_pivot_shuffles_once_on_its_key(spark, small_dir):
    plan = plan_text(jobs.silver_order_itemmeta(spark, small_dir))
    hashed = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    keyed = [line for line in hashed if "order_item_id" in line and "line_no" not in line]
    assert len(keyed) == 1


def test_order_line_audits_leave_the_metadata_unread(spark, small_dir):
    for report in (jobs.orphan_rows, jobs.null_keys):
        plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "order_itemmeta.parquet" not in plan


def test_pivoted_metadata_is_aggregated_without_a_sort(spark, small_dir):
    plan = plan_text(jobs.silver_order_itemmeta(spark, small_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_metadata_values_are_cleaned_once_before_parsing(spark, small_dir):
    plan = jobs.silver_order_itemmeta(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The cleaning rule itself refers to a text three times.
    assert plan.count("translate(meta_value") == 3


def test_stored_metadata_is_counted_without_pivoting_it_again(spark, small_dir):
    model = schema_from_feeds(Feeds(spark, small_dir))
    from_feed = audit.table_completeness(model)
    stored = audit.table_completeness(model, stored=True)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, from_feed.collect()))
    model.__dict__["silver_order_itemmeta"] = model.silver_order_itemmeta.limit(0)
    found = audit.table_completeness(model, stored=True).where("table_name = 'silver_order_itemmeta'")
    assert {r.row_count for r in found.collect()} == {0}


def test_run_dates_of_exports_are_not_computed_per_row(spark, tmp_path):
    folder = tmp_path / "2025" / "03" / "01"
    folder.mkdir(parents=True)
    (folder / "order_items.csv").write_text("order_item_id\n1\n2\n")
    rows = ingest.read_dataset_files(spark, [str(folder / "order_items.csv")]).where("run_date = DATE'2025-03-01'")
    assert [(r.order_item_id, r.line_no) for r in rows.orderBy("line_no").collect()] == [("1", 1), ("2", 2)]
    assert "regexp" not in plan_text(rows).lower() and "rlike" not in plan_text(rows).lower()


def test_rewritten_keys_are_counted_in_tasks_by_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(audit, "GROUPS_PER_TASK", 1)
    rows = [(1, "2025-03-01", "size"), (1, "2025-03-01", " size"), (1, "2025-03-02", "size"), (2, "2025-03-01", "size")]
    counts = audit.meta_rewrite_counts(spark.createDataFrame(rows, "order_item_id long, run_date string, meta_key string"))
    assert [tuple(r) for r in counts.collect()] == [(1, 3, 2, 2, 1)]
    assert re.search(r"hashpartitioning\(order_item_id#\w+, run_date#\w+, k#\w+, 5\)", plan_text(counts))


def test_contributions_of_a_batch_are_not_aggregated_in_one_task(spark):
    new = spark.createDataFrame([], "order_timestamp timestamp, num_items long, total_value decimal(18,2), store_name string")
    for name in first_arrivals.RESULTS:
        assert "Coalesce" not in plan_text(first_arrivals.FirstArrivalTables(spark, "unused").contributions(name, new))
