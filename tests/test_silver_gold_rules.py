"""Silver and Gold rules on small hand-built feeds, including odd rows.

The rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopstar.plans import gold, silver
from shopstar.plans.model import StarSchema
from shopstar.plans import audit

D1 = dt.date(2025, 3, 2)
D2 = dt.date(2025, 3, 3)

STAFF_SCHEMA = (
    "order_id_x long, order_id_y long, order_id long, ID string, store_name string, staff_id long, "
    "staff_name string, num_items string, total_value string, fecha string, post_date string, post_author string, "
    "post_title string, post_content string, post_status string, post_type string, is_virtual string, "
    "run_date date, line_no long"
)


def staff_row(line_no, order_id, fecha, store="Madrid  Goya", staff_id=1, name=" ana ", post_date=None, x=None, day=D1):
    return (x, None, order_id, None, store, staff_id, name, "2", "10,50", fecha, post_date, None, None, None,
            "wc-processing", "shop_order", "no", day, line_no)


def test_itemmeta_latest_value_wins_before_parsing(spark):
    rows = [
        (3, 7, "_qty", "1", D1, 1),
        (2, 7, "_qty", "2", D1, 2),
        (1, 8, "_qty", "2", D1, 1),
        (1, 8, " _qty\t", "x", D1, 2),
        (5, 9, "_unknown", "3", D1, 1),
        (6, None, "_qty", "3", D1, 1),
        (7, 10, "_qty", None, D1, 1),
    ]
    meta = spark.createDataFrame(rows, "meta_id long, order_item_id long, meta_key string, meta_value string, run_date date, line_no long")
    out = {r["order_item_id"]: r for r in silver.silver_order_itemmeta(meta).collect()}
    assert out[7]["quantity"] == 2
    assert out[8]["quantity"] is None
    assert set(out) == {7, 8}
    assert out[7]["line_tax"] is None


def test_staff_silver_names_missing_columns(spark):
    df = spark.createDataFrame([(1, D1, 1)], "order_id long, run_date date, line_no long")
    with pytest.raises(ValueError, match="fecha"):
        silver.silver_staff_assignment(df)


def test_dim_order_gate_fails_whole_date(spark):
    rows = [
        staff_row(1, 100, "2025-03-02 10:00:00"),
        staff_row(2, 101, "bad time"),
        staff_row(3, 101, "2025-03-02 11:00:00"),
        staff_row(1, 200, "2025-03-03 09:00:00", day=D2),
        staff_row(2, 200, "bad", day=D2),
    ]
    staff = silver.silver_staff_assignment(spark.createDataFrame(rows, STAFF_SCHEMA))
    out = gold.dim_order(staff).collect()
    assert [(r["run_date"], r["order_id"], r["time_id"]) for r in out] == [(D2, 200, 2025030309)]


def test_dim_time_first_post_time_wins(spark):
    posts = spark.createDataFrame(
        [(D1, 1, 5, "2025-03-02 10:40:00"), (D1, 2, 6, "2025-03-02 10:05:00")],
        "run_date date, line_no long, order_id long, order_timestamp string",
    ).selectExpr("run_date", "line_no", "order_id", "cast(order_timestamp as timestamp_ntz) as order_timestamp")
    staff = spark.createDataFrame(
        [(D1, 1, "2025-03-02 10:01:00")], "run_date date, line_no long, assignment_timestamp string"
    ).selectExpr("run_date", "line_no", "cast(assignment_timestamp as timestamp_ntz) as assignment_timestamp")
    out = gold.dim_time(posts, staff).collect()
    assert len(out) == 1 and out[0]["ts"] == dt.datetime(2025, 3, 2, 10, 40)


def test_dim_staff_first_row_and_activity_range(spark):
    rows = [
        staff_row(1, 1, "2025-03-02 10:00:00", store=None, name="maría  o'neil", post_date="2025-03-02 12:00:00"),
        staff_row(2, 2, "2025-03-02 10:00:00", store="Valencia", name="x", post_date="2025-03-02 08:00:00"),
        staff_row(3, 3, "2025-03-02 10:00:00", staff_id=None),
    ]
    staff = silver.silver_staff_assignment(spark.createDataFrame(rows, STAFF_SCHEMA))
    out = gold.dim_staff(staff).collect()
    assert len(out) == 1
    r = out[0]
    assert r["store_name"] is None and r["staff_name"] == "maría o'neil" and r["staff_name_clean"] == "María O'Neil"
    assert r["first_seen_date"] == dt.datetime(2025, 3, 2, 8) and r["last_seen_date"] == dt.datetime(2025, 3, 2, 12)


def test_orphans_count_null_keys(spark):
    fact = spark.createDataFrame([(D1, 1), (D1, 9), (D1, 9), (D1, None)], "run_date date, order_id long")
    dim = spark.createDataFrame([(D1, 1)], "run_date date, order_id long")
    from shopstar.operators.integrity import orphan_rows

    assert orphan_rows(fact, "order_id", dim, "order_id").count() == 3


def test_id_agreement_null_equals_null(spark):
    rows = [staff_row(1, None, "2025-03-02 10:00:00", x=None), staff_row(2, None, "2025-03-02 10:00:00", x=1),
            staff_row(3, 2, "2025-03-02 10:00:00", x=1)]
    r = audit.id_agreement(spark.createDataFrame(rows, STAFF_SCHEMA)).first()
    assert (r["rows"], r["mismatch_x"]) == (3, 2)


def test_results_survive_repartitioning(spark, odd_dir):
    from shopstar.tables import Feeds
    from tests.compare import normalised_rows

    f = Feeds(spark, odd_dir)
    base = StarSchema(f.posts, f.staff, f.items, f.meta)
    shuffled = StarSchema(
        f.posts.repartition(7), f.staff.repartition(5), f.items.repartition(3), f.meta.repartition(11)
    )
    for name in ("dim_order", "dim_time", "dim_staff", "silver_order_itemmeta", "fact_order_items"):
        assert normalised_rows(base.table(name).collect()) == normalised_rows(shuffled.table(name).collect())


def test_line_fact_keeps_line_count(spark, odd_dir):
    from shopstar.tables import Feeds

    f = Feeds(spark, odd_dir)
    model = StarSchema(f.posts, f.staff, f.items, f.meta)
    assert model.fact_order_items.count() == model.silver_order_items.count() == f.items.count()


def test_staff_hours_close_assignment_orphans(spark, odd_dir):
    from shopstar.tables import Feeds

    f = Feeds(spark, odd_dir)
    model = StarSchema(f.posts, f.staff, f.items, f.meta)
    out = audit.assignment_hours_outside_orders(model).collect()
    nulls = {
        r["run_date"]: r["n"]
        for r in model.fact_staff_orders.where("assignment_time_id is null").groupBy("run_date").count().withColumnRenamed("count", "n").collect()
    }
    for r in out:
        assert r["orphans_full"] == nulls.get(r["run_date"], 0)
        assert r["orphans"] >= r["orphans_full"]


def test_quarantine_passes_good_rows_on(spark, odd_dir):
    from shopstar.tables import Feeds

    staff = Feeds(spark, odd_dir).staff
    kept, reasons = audit.quarantine(staff)
    bad = {(r["run_date"], r["line_no"]) for r in reasons.select("run_date", "line_no").collect()}
    good = {(r["run_date"], r["line_no"]) for r in kept.select("run_date", "line_no").collect()}
    everything = {(r["run_date"], r["line_no"]) for r in staff.select("run_date", "line_no").collect()}
    assert good | bad == everything and not good & bad
    assert kept.columns == staff.columns


def test_order_snapshot_merge_is_incremental(spark, odd_dir):
    from pyspark.sql import functions as F

    from shopstar.plans import current
    from shopstar.tables import Feeds
    from tests.compare import normalised_rows

    staff = Feeds(spark, odd_dir).staff
    dates = sorted(r[0] for r in staff.select("run_date").distinct().collect())
    cuts = [dates[0], dates[len(dates) // 3], dates[2 * len(dates) // 3], dates[-1]]
    state = None
    for lo, hi in zip(cuts, cuts[1:]):
        chunk = staff.where((F.col("run_date") >= lo) & (F.col("run_date") <= hi))
        state = current.merge_order_snapshot(state, chunk)
    again = current.merge_order_snapshot(state, staff.where(F.col("run_date") == cuts[1]))
    at_once = current.merge_order_state(current.order_snapshot_state(staff))
    one_by_one = normalised_rows(current.current_orders_detail(state).collect())
    assert one_by_one == normalised_rows(current.current_orders_detail(at_once).collect())
    assert normalised_rows(current.current_orders_detail(again).collect()) == one_by_one
