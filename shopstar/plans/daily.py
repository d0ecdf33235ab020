"""The daily job: Bronze, Silver, Gold and the audit for a set of run dates.

``build_dates`` runs the whole pipeline for any number of dates in one pass per table:
every table is computed for all the dates together (``run_date`` is part of every key)
and written with date-scoped overwrite.  Each step reads back what the previous step
wrote, which cuts the lineage and lets every consumer reuse one materialised copy.

Order of work (per batch of dates): Bronze copies of the feeds; the four Silver tables;
``dim_staff`` and ``dim_time``; the hour-key gate of ``dim_order``, evaluated on the
written Silver before ``dim_order`` and the three facts are written (a failed date gets
none of these four tables); the integrity audit, completeness report and verdict; and,
last, the completion markers.  Staff rows that cannot feed the star schema are listed
with their reasons in the audit's quarantine table.  A batch that stops part-way leaves its dates unmarked, so a
resumed backfill rebuilds exactly those dates from scratch and skips marked ones.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.assertions import assert_unique
from shopstar.plans import audit, gold, lineage, silver
from shopstar.plans.model import BRONZE_DATASETS, GATED_TABLES, GOLD_TABLES, SILVER_TABLES, StarSchema
from shopstar.session import at_once
from shopstar.sources.snapshots import Lake, date_range, parse_run_date
from shopstar.sources.versions import VersionedLake

log = logging.getLogger(__name__)

BUILT_TABLES = (*SILVER_TABLES, *GOLD_TABLES)


def bronze_rows(feed: DataFrame) -> DataFrame:
    """A feed as Bronze: every source column as nullable text, plus run_date and line_no."""
    keep = ("run_date", "line_no")
    return feed.select(
        *[F.col(c) if c == "ingestion_timestamp" else F.col(c).cast("string").alias(c) for c in feed.columns if c not in keep],
        F.col("run_date").cast("date").alias("run_date"),
        F.col("line_no").cast("long").alias("line_no"),
    )


def _published_model(spark: SparkSession, bronze: Mapping[str, DataFrame], silver_read: Mapping[str, DataFrame],
                     gold_read: Mapping[str, DataFrame], dates, failed: set) -> StarSchema:
    """A StarSchema whose tables are the written Bronze, Silver and Gold of ``dates``."""
    model = StarSchema(
        posts=bronze["post_with_hours"],
        staff=bronze["orders_with_staff_assignment"],
        items=bronze["order_items"],
        meta=bronze["order_itemmeta"],
    )
    for name, df in {**silver_read, **gold_read}.items():
        model.__dict__[name] = df
    model.__dict__["failed_dates"] = spark.createDataFrame([(d,) for d in sorted(failed)], "run_date date")
    model.__dict__["run_dates"] = spark.createDataFrame([(d,) for d in sorted(dates)], "run_date date")
    return model


# Tables whose files are sorted, and by what.
SORTED_BY = {"dim_order": ("order_id",)}
# Tables that have a row for a row of one dated table: the tasks that read its files write theirs.
ROW_BY_ROW = ("silver_order_items", "silver_staff_assignment", "silver_posts", "fact_staff_orders")


def _write_at_once(
    lake: Lake, layer: str, tables: Mapping[str, DataFrame], dates: Sequence, on_written: Callable[[str, str], None] | None = None
) -> None:
    """Replace ``dates`` of several tables at the same time, then report each."""

    def write(name: str) -> str:
        lake.write(lineage.stored(tables[name]), layer, name, dates, sort_by=SORTED_BY.get(name, ()), by_date=name in ROW_BY_ROW)
        return name

    for name in at_once(lake.spark, [partial(write, name) for name in tables]):
        if on_written is not None:
            on_written(layer, name)


def build_dates(
    spark: SparkSession,
    lake: Lake,
    feeds: Mapping[str, DataFrame],
    dates: Sequence,
    on_written: Callable[[str, str], None] | None = None,
    write_bronze: bool = True,
) -> list[tuple]:
    """Build every layer for ``dates`` and return (run_date, table_name, written, row_count).

    ``feeds`` maps each Bronze dataset name (``order_items``, ``order_itemmeta``,
    ``orders_with_staff_assignment``, ``post_with_hours``) to its rows with ``run_date``
    and ``line_no``.  Tables that don't depend on each other are written at the same time;
    ``on_written(layer, table)`` is called after each table write, for progress reporting.  With ``write_bronze`` off, ``feeds`` are taken to be the lake's
    own Bronze tables (already ingested) and are not copied again.  If Bronze tells the source file
    and load time of its rows, so do all Silver and Gold tables.
    """
    dates = sorted({parse_run_date(d) for d in dates})
    run_id = uuid.uuid4().hex
    lake.mark_started(dates, run_id)

    def written(layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Write tables that don't depend on each other, at the same time."""
        _write_at_once(lake, layer, tables, dates, on_written)

    if write_bronze:
        written("bronze", {ds: bronze_rows(feeds[ds]) for ds in BRONZE_DATASETS})
    bronze = {ds: lineage.with_origin(lake.read("bronze", ds, dates)) for ds in BRONZE_DATASETS}

    staff_in, agreement = silver.observe_id_agreement(bronze["orders_with_staff_assignment"])
    silver_tables = {
        "silver_order_items": silver.silver_order_items(bronze["order_items"]),
        "silver_order_itemmeta": silver.silver_order_itemmeta(bronze["order_itemmeta"]),
        "silver_staff_assignment": silver.silver_staff_assignment(staff_in),
        "silver_posts": silver.silver_posts(bronze["post_with_hours"]),
    }
    written("silver", silver_tables)
    silver.warn_id_agreement(agreement)
    s = {name: lineage.with_origin(lake.read("silver", name, dates)) for name in SILVER_TABLES}

    staff = s["silver_staff_assignment"]
    written("gold", {"dim_staff": gold.dim_staff(staff), "dim_time": gold.dim_time(s["silver_posts"], staff)})

    # The gate is evaluated on the written Silver, before anything it guards is written.
    candidates = gold.dim_order_candidates(staff)
    failed = {r["run_date"] for r in gold.failed_order_dates(candidates).collect()}
    if failed:
        log.warning("dim_order gate failed (null hour key) for %d date(s): %s", len(failed), sorted(failed)[:10])
    failed_df = spark.createDataFrame([(d,) for d in sorted(failed)], "run_date date")

    def gated(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(failed_df), "run_date", "left_anti")

    gate = spark.createDataFrame([(d, d not in failed) for d in dates], "run_date date, passed_gate boolean")
    written("audit", {"order_gate": gate})
    gated_tables = {
        "dim_order": candidates,
        "fact_order_items": gold.fact_order_items(s["silver_order_items"], s["silver_order_itemmeta"]),
        "fact_orders_time": gold.fact_orders_time(s["silver_posts"]),
        "fact_staff_orders": gold.fact_staff_orders(staff),
    }
    written("gold", {name: gated(df) for name, df in gated_tables.items()})
    assert_unique(lake.read("gold", "dim_order", dates), ["run_date", "order_id"], "dim_order")

    g = {name: lake.read("gold", name, dates) for name in GOLD_TABLES}
    model = _published_model(spark, bronze, s, g, dates, failed)
    # The two audit reports are small (a few rows per date); they are cached so that the
    # verdict is derived from the same rows that are written.
    integrity = audit.integrity_summary(model).cache()
    completeness = audit.table_completeness(model, stored=True).cache()
    quarantine = audit.quarantine_reasons(bronze["orders_with_staff_assignment"])
    written("audit", {"integrity_summary": integrity, "table_completeness": completeness, "quarantine": quarantine})
    written("audit", {"run_verdict": audit.verdict_from_reports(completeness, integrity)})
    integrity.unpersist()

    lake.mark_complete(dates, run_id)

    counts = {}
    for row in completeness.where(F.col("layer") != "bronze").collect():
        counts.setdefault(row["table_name"], {})[row["run_date"]] = row["row_count"]
    completeness.unpersist()
    report = []
    for d in dates:
        for name in BUILT_TABLES:
            is_written = not (name in GATED_TABLES and d in failed)
            report.append((d, name, is_written, counts.get(name, {}).get(d, 0) if is_written else None))
    return report


def build_lines(lake: Lake, dates: Sequence) -> None:
    """Build only Silver and the line fact of ``dates`` from the lake's Bronze, without gate or audit.

    For line reports that are wanted before the day's staff export is complete.
    """
    bronze = {ds: lineage.with_origin(lake.read("bronze", ds, dates)) for ds in BRONZE_DATASETS}
    silver_tables = {
        "silver_order_items": silver.silver_order_items(bronze["order_items"]),
        "silver_order_itemmeta": silver.silver_order_itemmeta(bronze["order_itemmeta"]),
        "silver_staff_assignment": silver.silver_staff_assignment(bronze["orders_with_staff_assignment"]),
        "silver_posts": silver.silver_posts(bronze["post_with_hours"]),
    }
    _write_at_once(lake, "silver", silver_tables, dates)
    lines, meta = (lineage.with_origin(lake.read("silver", name, dates)) for name in ("silver_order_items", "silver_order_itemmeta"))
    lake.write(lineage.stored(gold.fact_order_items(lines, meta)), "gold", "fact_order_items", dates)


def publish_dates(
    spark: SparkSession,
    lake: VersionedLake,
    feeds: Mapping[str, DataFrame],
    dates: Sequence,
    on_written: Callable[[str, str], None] | None = None,
) -> list[dt.date]:
    """Build ``dates`` aside and publish those whose ten tables are all written; returns them.

    A date that fails the order gate keeps the version it has, and so do all dates if the build
    stops part-way.
    """
    build = lake.new_build()
    missing = {day for day, _, written, _ in build_dates(spark, build, feeds, dates, on_written) if not written}
    whole = sorted({parse_run_date(d) for d in dates} - missing)
    lake.publish(build, whole)
    return whole


REPORT_SCHEMA = "run_date date, table_name string, written boolean, row_count bigint"


def feeds_for(posts: DataFrame, staff: DataFrame, items: DataFrame, meta: DataFrame) -> dict:
    """Map the four raw feeds to their Bronze dataset names."""
    return {
        "order_items": items,
        "order_itemmeta": meta,
        "orders_with_staff_assignment": staff,
        "post_with_hours": posts,
    }


def dates_with_rows(feeds: Mapping[str, DataFrame], first=None, last=None) -> list[dt.date]:
    """Run dates that have rows in any feed (optionally within a range); one row per day."""
    frames = [df.select("run_date") for df in feeds.values()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    if first is not None:
        union = union.where(F.col("run_date") >= F.lit(parse_run_date(first)))
    if last is not None:
        union = union.where(F.col("run_date") <= F.lit(parse_run_date(last)))
    return sorted(r["run_date"] for r in union.distinct().collect())


def backfill(
    spark: SparkSession,
    lake: Lake,
    feeds: Mapping[str, DataFrame],
    first,
    last,
    batch_days: int | None = None,
    resume: bool = False,
    on_written: Callable[[str, str], None] | None = None,
    write_bronze: bool = True,
) -> list[dt.date]:
    """Rebuild every date of [first, last], each date from its own rows only.

    Dates are built in batches of ``batch_days`` (default: all at once); each batch is
    marked complete only after all its tables are written.  With ``resume``, dates already
    marked complete are skipped and every other date is rebuilt from scratch, which
    replaces any partial output of an interrupted run.  Every calendar date of the range
    is rebuilt, so a date whose rows disappeared becomes empty.  Returns the dates built.
    """
    todo = date_range(first, last)
    if resume:
        done = lake.completed_dates()
        todo = [d for d in todo if d not in done]
    size = batch_days or max(1, len(todo))
    for i in range(0, len(todo), size):
        build_dates(spark, lake, feeds, todo[i : i + size], on_written=on_written, write_bronze=write_bronze)
    return todo


def backfill_summary(lake: Lake, dates: Sequence[dt.date]) -> DataFrame:
    """One row per date: dim_order rows, line fact rows, hour rows and the verdict.

    Orders and lines are null for a date that failed its order gate.
    """
    spark = lake.spark
    wanted = [parse_run_date(d) for d in dates]
    verdict = lake.read("audit", "run_verdict", wanted).select("run_date", "passed")
    gate = lake.read("audit", "order_gate", wanted)
    orders = lake.read("gold", "dim_order", wanted).groupBy("run_date").agg(F.count(F.lit(1)).alias("orders"))
    lines = lake.read("gold", "fact_order_items", wanted).groupBy("run_date").agg(F.count(F.lit(1)).alias("lines"))
    hours = lake.read("gold", "dim_time", wanted).groupBy("run_date").agg(F.count(F.lit(1)).alias("hours"))
    base = spark.createDataFrame([(d,) for d in wanted], "run_date date")
    joined = (
        base.join(verdict, "run_date", "left")
        .join(gate, "run_date", "left")
        .join(orders, "run_date", "left")
        .join(lines, "run_date", "left")
        .join(hours, "run_date", "left")
    )
    passed_gate = F.coalesce("passed_gate", F.lit(False))
    return joined.select(
        "run_date",
        F.when(passed_gate, F.coalesce("orders", F.lit(0))).cast("long").alias("orders"),
        F.when(passed_gate, F.coalesce("lines", F.lit(0))).cast("long").alias("lines"),
        F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        F.coalesce("passed", F.lit(False)).alias("passed"),
    )
