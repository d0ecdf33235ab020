"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the raw feeds as Parquet datasets (see :mod:`shopstar.tables`).
Jobs only describe the plan; the caller decides the action (write, collect, count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.calendar import calendar_columns, parse_wall_clock
from shopstar.functions.numbers import as_long, parse_amount
from shopstar.functions.text import clean_text, split_descriptor, title_case
from shopstar.plans import audit, current, gold, reports, silver
from shopstar.plans.model import StarSchema, schema_from_feeds
from shopstar.plans import baskets, customers, daily, drift, forecast, reconciliation, sketches, stock
from shopstar.plans import sales_star as star
from shopstar.session import new_workspace, store
from shopstar.sources import manifest
from shopstar.sources.snapshots import Lake
from shopstar.tables import Feeds


# ---------------------------------------------------------------- Silver

def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_order_items(Feeds(spark, data_dir).items)


def silver_order_itemmeta(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_order_itemmeta(Feeds(spark, data_dir).meta)


def silver_staff_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_staff_assignment(Feeds(spark, data_dir).staff)


def silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_posts(Feeds(spark, data_dir).posts)


# ---------------------------------------------------------------- Gold

def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_order(silver.silver_staff_assignment(Feeds(spark, data_dir).staff))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return gold.dim_time(silver.silver_posts(f.posts), silver.silver_staff_assignment(f.staff))


def dim_time_orders_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_time(silver.silver_posts(Feeds(spark, data_dir).posts))


def dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_staff(silver.silver_staff_assignment(Feeds(spark, data_dir).staff))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return gold.fact_order_items(silver.silver_order_items(f.items), silver.silver_order_itemmeta(f.meta))


def fact_orders_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_orders_time(silver.silver_posts(Feeds(spark, data_dir).posts))


def fact_staff_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_staff_orders(silver.silver_staff_assignment(Feeds(spark, data_dir).staff))


# ---------------------------------------------------------------- current tables

def order_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.order_snapshot_merge(Feeds(spark, data_dir).staff)


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return current.current_lines(f.items, f.meta)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return current.dim_product(current.current_lines_detail(f.items, f.meta))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.order_status_history(silver.silver_posts(Feeds(spark, data_dir).posts))


# ---------------------------------------------------------------- cleaning views

def clean_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw store and staff names with their whitespace-cleaned form."""
    staff = Feeds(spark, data_dir).staff
    raw = staff.select(
        F.explode(
            F.array(
                F.struct(F.lit("store_name").alias("column_name"), F.col("store_name").alias("raw_value")),
                F.struct(F.lit("staff_name").alias("column_name"), F.col("staff_name").alias("raw_value")),
            )
        ).alias("v")
    ).select("v.*")
    distinct = raw.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("column_name", "raw_value", clean_text("raw_value").alias("clean_value"))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = Feeds(spark, data_dir).staff
    return staff.select("run_date", "line_no", parse_amount("total_value").alias("total_value"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = Feeds(spark, data_dir).staff
    return staff.select(
        "run_date",
        "line_no",
        as_long(staff, "num_items").alias("num_items"),
        parse_wall_clock("fecha").alias("order_timestamp"),
        parse_wall_clock("post_date").alias("assignment_timestamp"),
    )


def split_descriptor_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = Feeds(spark, data_dir).items
    names = items.select("order_item_name").where(F.col("order_item_name").isNotNull()).distinct()
    name, colour, size = split_descriptor("order_item_name")
    return names.select("order_item_name", name.alias("name"), colour.alias("colour"), size.alias("size"))


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = Feeds(spark, data_dir).staff
    names = staff.select(clean_text("staff_name").alias("staff_name")).where(F.col("staff_name").isNotNull()).distinct()
    return names.select("staff_name", title_case("staff_name").alias("staff_name_clean"))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = Feeds(spark, data_dir).staff
    ts = staff.select(parse_wall_clock("fecha").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", *[c.alias(n) for n, c in calendar_columns("ts").items()])


# ---------------------------------------------------------------- reports

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_orders(Feeds(spark, data_dir).staff)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return current.current_lines_detail(f.items, f.meta)


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_revenue(_orders(spark, data_dir))


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staff_workload(_orders(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hours(_orders(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_profile(_orders(spark, data_dir))


def staff_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staff_peak_hours(_orders(spark, data_dir))


def store_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_trend(_orders(spark, data_dir))


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_period(_orders(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_order_value(_orders(spark, data_dir))


def refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.refund_rate(_orders(spark, data_dir))


def virtual_vs_physical(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.virtual_vs_physical(_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_lines(spark, data_dir))


def size_colour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_colour_sales(_lines(spark, data_dir))


def product_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_mix_by_store(_lines(spark, data_dir), _orders(spark, data_dir))


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_velocity(_lines(spark, data_dir), _orders(spark, data_dir))


def product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_trend(_lines(spark, data_dir), _orders(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonality_index(_lines(spark, data_dir), _orders(spark, data_dir))


def store_staff_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_staff_matrix(_orders(spark, data_dir))


def refund_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return reports.refund_lines(f.posts, f.order_meta, _orders(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_cube(_orders(spark, data_dir), current_order_details(spark, data_dir))


# ---------------------------------------------------------------- customers

def current_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_details(Feeds(spark, data_dir).order_meta)


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_identity(current_order_details(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension, written to a fresh folder and read again."""
    details = current_order_details(spark, data_dir)
    built = customers.dim_customer(
        customers.customer_identity(details), _orders(spark, data_dir), refund_lines(spark, data_dir), details
    )
    return store(built, "dim-customer")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(customer_identity(spark, data_dir), _orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(dim_customer(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each customer buying again; the fitted model is saved under the checkpoint root."""
    return customers.purchase_propensity(
        customer_identity(spark, data_dir), _orders(spark, data_dir), model_path=new_workspace(spark, "propensity-model")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    discounted = customers.discounted_orders(f.items, f.meta)
    return customers.discount_response(customer_identity(spark, data_dir), _orders(spark, data_dir), discounted)


def reconcile_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return reconciliation.reconcile_order_values(_orders(spark, data_dir), f.items, f.meta)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, published with its dimensions in a fresh folder and read again."""
    f, folder = Feeds(spark, data_dir), new_workspace(spark, "sales-star")
    orders = store(current.order_snapshot_merge(f.staff), "orders")
    lines = store(current.current_lines_detail(f.items, f.meta), "lines")
    details = store(customers.order_details(f.order_meta), "order-details")
    identity = store(customers.customer_identity(details), "identity")
    buyers = customers.dim_customer(identity, orders, refund_lines(spark, data_dir), details)
    star.publish(spark, star.sales_star(lines, orders, identity, buyers), folder)
    return star.read_published(spark, folder, "fact_sales")


# ---------------------------------------------------------------- stock and margins

def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stockout_periods(Feeds(spark, data_dir).stock)


def store_restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return stock.restock_plan(f.stock, f.products, current_lines(spark, data_dir), _orders(spark, data_dir))


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return stock.stock_turnover(f.stock, f.products, current_lines(spark, data_dir), _orders(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.product_margin(Feeds(spark, data_dir).products, current_lines(spark, data_dir))


# ---------------------------------------------------------------- audits

def _model(spark: SparkSession, data_dir: str) -> StarSchema:
    """The star schema of a data folder."""
    return schema_from_feeds(Feeds(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_key_rows(_model(spark, data_dir))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missing_keys(_model(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_keys(_model(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.range_violations(_model(spark, data_dir))


def null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_keys(_model(spark, data_dir))


def id_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.id_agreement(Feeds(spark, data_dir).staff)


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.integrity_summary(_model(spark, data_dir))


def table_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_completeness(_model(spark, data_dir))


def run_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.run_verdict(_model(spark, data_dir))


def line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.line_rules(_model(spark, data_dir))


def staff_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.staff_rules(_model(spark, data_dir))


def time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.time_rules(_model(spark, data_dir))


def dim_order_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.dim_order_time_audit(_model(spark, data_dir))


def assignment_hours_outside_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.assignment_hours_outside_orders(_model(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the good staff rows and the quarantined ones as two tables; list the latter's reasons."""
    good, bad = audit.quarantine(Feeds(spark, data_dir).staff)
    store(good, "staff-accepted")
    return store(bad, "staff-quarantined").select(
        "run_date", "line_no", F.explode("reasons").alias("reason"), F.col("order_id").cast("long").alias("order_id")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return audit.late_arrivals(f.staff, f.items)


def cross_snapshot_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return audit.cross_snapshot_repeats(f.posts, f.staff, f.items)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a column of an export looks different from all days before."""
    f = Feeds(spark, data_dir)
    return drift.feed_drift(
        {"wp_posts": f.posts, "staff_assignments": f.staff, "order_items": f.items, "order_itemmeta": f.meta}
    )


def meta_rewrite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.meta_rewrite_counts(Feeds(spark, data_dir).meta)


# ---------------------------------------------------------------- lake and daily build

def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = Feeds(spark, data_dir).source_files
    return manifest.source_manifest(listing).select("file_path", "run_date", "dataset", "is_csv", "selected")


def _feeds(spark: SparkSession, data_dir: str) -> dict:
    f = Feeds(spark, data_dir)
    return daily.feeds_for(f.posts, f.staff, f.items, f.meta)


def daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole daily job for every run date of the feeds into a fresh lake folder.

    The lake is created under the session's checkpoint folder; the result lists, per date
    and table, whether it was written and its row count.
    """
    feeds = _feeds(spark, data_dir)
    lake = Lake(spark, new_workspace(spark, "daily-build"))
    report = daily.build_dates(spark, lake, feeds, daily.dates_with_rows(feeds))
    return spark.createDataFrame(report, daily.REPORT_SCHEMA)


def order_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order dimension with post times where the staff feed has none, date by date.

    Orders without any time go to ``orders_without_time``; the rest of their date is kept.
    """
    f = Feeds(spark, data_dir)
    built = store(gold.order_times_with_fallback(silver.silver_staff_assignment(f.staff), silver.silver_posts(f.posts)), "order-times")
    lake = Lake(spark, new_workspace(spark, "order-time-fallback"))
    dates = [r.run_date for r in built.select("run_date").distinct().collect()]
    lake.write(built.where("time_source IS NULL"), "audit", "orders_without_time", dates)
    lake.write(built.where("time_source IS NOT NULL"), "gold", "dim_order", dates, sort_by=("order_id",))
    return lake.read("gold", "dim_order", dates).select(*built.columns)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every date between the feeds' first and last run date; one summary row per date."""
    feeds = _feeds(spark, data_dir)
    dates = daily.dates_with_rows(feeds)
    lake = Lake(spark, new_workspace(spark, "backfill"))
    daily.backfill(spark, lake, feeds, dates[0], dates[-1])
    return daily.backfill_summary(lake, dates)


# ---------------------------------------------------------------- baskets, sketches, forecasts

def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_pairs(_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_lines(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(_lines(spark, data_dir))


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_per_store(_lines(spark, data_dir), _orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_orders(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(_lines(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue forecast per store; the fitted model is saved under the checkpoint root."""
    model_path = new_workspace(spark, "sales-forecast-model")
    return forecast.sales_forecast(_orders(spark, data_dir), model_path=model_path)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(_lines(spark, data_dir), _orders(spark, data_dir))


def stock_restock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return forecast.stock_restock_forecast(f.items, f.meta)
