"""The sales star and the drift report: against their SQL, by their laws, and on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import audit_sql, customer_sql, drift, sales_star
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
@pytest.mark.parametrize(
    "job,sql", [(jobs.sales_star, customer_sql.SALES_STAR_SQL), (jobs.feed_drift, audit_sql.FEED_DRIFT_SQL)], ids=["star", "drift"]
)
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


@pytest.fixture(scope="module")
def star(spark):
    """Made-up lines: complete, without a product, without a variation, of a missing order and of none."""
    day, noon = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 12, 30)
    lines = [(1, 10, 5, 6), (2, 10, None, 6), (3, 11, 5, None), (4, 99, 5, 6), (5, None, 5, 6)]
    lines = spark.createDataFrame(
        [(*line, "Shirt - Red - M", 2, 4.0, 1.0) for line in lines],
        "order_item_id long, order_id long, product_id long, variation_id long, raw_name string, quantity long, line_total double, line_tax double",
    )
    orders = spark.createDataFrame(
        [(10, day, 3, "ana  diaz", noon), (11, day, None, None, None), (12, day, 3, None, noon + dt.timedelta(hours=1))],
        "order_id long, run_date date, staff_id long, staff_name string, order_timestamp timestamp_ntz",
    )
    identity = spark.createDataFrame([(10, 10), (99, 99)], "order_id long, customer_id long")
    return sales_star.sales_star(lines, orders, identity, spark.createDataFrame([(10, "leon")], "customer_id long, city string"))


def test_unknown_keys(star):
    found = {r.order_item_id: tuple(r)[1:7] for r in star["fact_sales"].collect()}
    assert found == {
        1: (10, 5, 6, 10, 3, 2025010212),
        2: (10, -1, -1, 10, 3, 2025010212),
        3: (11, 5, -1, -1, -1, -1),
        4: (-1, 5, 6, -1, -1, -1),
        5: (-1, 5, 6, -1, -1, -1),
    }
    assert sorted(r.time_id for r in star["dim_time"].collect()) == [-1, 2025010212]
    joined = star["fact_sales"]
    for name, keys in sales_star.DIMENSIONS.items():
        joined = joined.join(star[name].select(*keys), list(keys))
    assert joined.agg(F.count("*"), F.sum("quantity")).first()[:] == (5, 10)


def test_readers_keep_the_last_sound_build(spark, star, tmp_path):
    folder = str(tmp_path)
    sales_star.publish(spark, star, folder)
    broken = star | {"dim_staff": star["dim_staff"].where("staff_id = -1")}
    with pytest.raises(ValueError, match="dim_staff"):
        sales_star.publish(spark, broken, folder)
    assert sales_star.read_published(spark, folder, "dim_staff").count() == 2
    sales_star.publish(spark, star | {"fact_sales": star["fact_sales"].where("order_item_id < 3")}, folder)
    assert sales_star.read_published(spark, folder, "fact_sales").count() == 2


def test_drift_of_made_up_days(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    values = [["2025-01-01", "2025-02-03"], ["1999-1-1", "2000-1-1"], ["03/04/2025", "2025-01-03"], [None, "é x Y"]]
    feed = spark.createDataFrame([(d, n, v) for d, vs in zip(days, values) for n, v in enumerate(vs)], "run_date date, line_no long, c string")
    found = {r.run_date: (r.rows, r.nulls, r.drift) for r in drift.column_drift(feed).collect()}
    assert found == {days[0]: (2, 0, None), days[1]: (2, 0, 0.0), days[2]: (2, 0, 0.5), days[3]: (2, 1, 1.0)}
    assert {r[0] for r in feed.select(drift.value_form(F.col("c"))).collect()} == {"9-9-9", "9/9/9", None, "a"}
