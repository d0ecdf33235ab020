"""Gold star schema: order, hour and staff dimensions and three facts, per run date.

Every table carries ``run_date`` and is keyed within it, so all days are built by one
set of jobs: aggregations group by (run_date, key) and joins match on both.  Where Silver rows
carry their origin (see :mod:`shopstar.plans.lineage`), each Gold row takes over that of the row
it comes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import calendar_columns, hour_key
from shopstar.functions.measures import total_with_tax, unit_price
from shopstar.functions.text import title_case
from shopstar.operators.dedup import pick_row

DIM_TIME_COLUMNS = (
    "run_date", "time_id", "ts", "order_date", "order_year", "order_month", "order_month_name",
    "order_day", "order_hour", "order_hour_bucket", "order_weekday", "order_weekday_name", "is_weekend",
)


# Columns of Silver order lines and metadata that the line fact names itself.
_LINE_COLUMNS = {
    "run_date", "line_no", "order_item_id", "order_id", "order_item_name", "order_item_color", "order_item_size", "_origin",
}


def _origin(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c == "_origin"]


def dim_order_candidates(silver_staff: DataFrame) -> DataFrame:
    """The first staff row (smallest ``line_no``) of each order per day, before the gate."""
    first = pick_row(
        silver_staff.where(F.col("order_id").isNotNull()),
        ["run_date", "order_id"],
        [F.col("line_no")],
        ["fecha", "store_name", "num_items", "total_value", *_origin(silver_staff)],
    )
    return first.select(
        "run_date",
        "order_id",
        F.col("fecha").alias("order_timestamp"),
        F.col("fecha").cast("date").alias("order_date"),
        hour_key("fecha").alias("time_id"),
        "store_name",
        "num_items",
        "total_value",
        *_origin(silver_staff),
    )


def failed_order_dates(candidates: DataFrame) -> DataFrame:
    """Run dates where a kept order row has no hour key: the whole date fails its gate.

    The result has at most one row per calendar day, so it stays small at any data size.
    """
    return candidates.where(F.col("time_id").isNull()).select("run_date").distinct()


def gate_dim_order(candidates: DataFrame) -> DataFrame:
    """Drop every date that failed the hour-key gate; the other dates pass whole."""
    return candidates.join(failed_order_dates(candidates), "run_date", "left_anti")


def dim_order(silver_staff: DataFrame) -> DataFrame:
    """Order dimension: first staff row per order, timed by its order time, gated per date."""
    return gate_dim_order(dim_order_candidates(silver_staff))


def order_times_with_fallback(silver_staff: DataFrame, silver_posts: DataFrame) -> DataFrame:
    """Order dimension in which an order without a valid staff-feed time takes its post's time.

    ``time_source`` tells where the time comes from; it is null for orders with neither time,
    which the caller sets aside instead of failing their date.
    """
    posted = pick_row(
        silver_posts.where("order_timestamp IS NOT NULL AND order_id IS NOT NULL").withColumnRenamed("order_timestamp", "posted"),
        ["run_date", "order_id"],
        [F.col("line_no")],
        ["posted"],
    )
    joined = dim_order_candidates(silver_staff).join(posted, ["run_date", "order_id"], "left")
    source = F.when(F.col("order_timestamp").isNotNull(), "staff").when(F.col("posted").isNotNull(), "post")
    timed = joined.withColumn("time_source", source).withColumn("order_timestamp", F.coalesce("order_timestamp", "posted"))
    return timed.select(
        "run_date",
        "order_id",
        "order_timestamp",
        F.col("order_timestamp").cast("date").alias("order_date"),
        hour_key("order_timestamp").alias("time_id"),
        "store_name",
        "num_items",
        "total_value",
        "time_source",
    )


def _hour_rows(candidates: DataFrame) -> DataFrame:
    """One row per (run_date, hour key): the first candidate time of that hour, with attributes.

    ``candidates`` has run_date, ts and an ordering struct ``pos``.  The chosen ``ts`` is the
    first one seen in the hour (by ``pos``), not the minimum and not the start of the hour.
    """
    first = [F.min_by(c, "pos").alias(c) for c in ("ts", *_origin(candidates))]
    hours = candidates.where(F.col("ts").isNotNull()).groupBy("run_date", hour_key("ts").alias("time_id")).agg(*first)
    attrs = calendar_columns("ts")
    attrs.pop("time_id")
    return hours.select("run_date", "time_id", "ts", *[c.alias(n) for n, c in attrs.items()], *_origin(candidates))


def dim_time(silver_posts: DataFrame, silver_staff: DataFrame | None = None) -> DataFrame:
    """Hour dimension over order times (posts) and, when given, assignment times (staff).

    All post times come before all staff times; within each source, file order decides.
    No missing hours are filled in.
    """
    cands = silver_posts.select(
        "run_date",
        F.col("order_timestamp").alias("ts"),
        F.struct(F.lit(0).alias("src"), "line_no").alias("pos"),
        *_origin(silver_posts),
    )
    if silver_staff is not None:
        cands = cands.unionByName(
            silver_staff.select(
                "run_date",
                F.col("assignment_timestamp").alias("ts"),
                F.struct(F.lit(1).alias("src"), "line_no").alias("pos"),
                *_origin(silver_staff),
            )
        )
    return _hour_rows(cands)


def dim_staff(silver_staff: DataFrame) -> DataFrame:
    """Staff dimension: name and store of each person's first row, activity range of all rows.

    One aggregation computes the first row and the range together (no join back).  Title
    case is applied after the aggregation, to one row per person.
    """
    staff = (
        silver_staff.where(F.col("staff_id").isNotNull())
        .groupBy("run_date", "staff_id")
        .agg(
            F.min_by(F.struct("staff_name", "store_name", *_origin(silver_staff)), "line_no").alias("first"),
            F.min("assignment_timestamp").alias("first_seen_date"),
            F.max("assignment_timestamp").alias("last_seen_date"),
        )
    )
    return staff.select(
        "run_date",
        "staff_id",
        F.col("first.staff_name").alias("staff_name"),
        F.col("first.store_name").alias("store_name"),
        title_case("first.staff_name").alias("staff_name_clean"),
        "first_seen_date",
        "last_seen_date",
        *[f"first.{c}" for c in _origin(silver_staff)],
    )


def fact_order_items(silver_items: DataFrame, silver_meta: DataFrame) -> DataFrame:
    """Every Silver line of a day with that day's pivoted metadata, unit price and total with tax.

    The metadata side is unique per (run_date, order_item_id), so the left join keeps the
    line count.  Both sides are fact-sized, so no broadcast is hinted.  Columns that the exports
    have gained stay as Silver holds them.
    """
    taken = {"unit_price", "total_with_tax", *(c for c in silver_meta.columns if c not in _LINE_COLUMNS)}
    new = {c: f"source_{c}" if c.lower() in taken else c for c in silver_items.columns if c not in _LINE_COLUMNS}
    lines = silver_items.withColumnsRenamed(new)
    joined = lines.join(silver_meta.drop("_origin"), ["run_date", "order_item_id"], "left")
    return joined.select(
        "run_date",
        "line_no",
        "order_item_id",
        "order_id",
        "product_id",
        "variation_id",
        "order_item_name",
        "order_item_color",
        "order_item_size",
        "quantity",
        "line_total",
        "line_tax",
        "line_subtotal",
        "line_subtotal_tax",
        unit_price("line_total", "quantity").alias("unit_price"),
        total_with_tax("line_total", "line_tax").alias("total_with_tax"),
        *[f"`{c}`" for c in new.values()],
        *_origin(silver_items),
    )


def fact_orders_time(silver_posts: DataFrame) -> DataFrame:
    """Distinct (order, order time) pairs per day, nulls kept, with the hour key."""
    key = ["run_date", "order_id", "order_timestamp"]
    first = [F.min_by(c, "line_no").alias(c) for c in _origin(silver_posts)]
    pairs = silver_posts.groupBy(*key).agg(*first) if first else silver_posts.select(*key).distinct()
    return pairs.select(*key, hour_key("order_timestamp").alias("time_id"), *_origin(silver_posts))


def fact_staff_orders(silver_staff: DataFrame) -> DataFrame:
    """One row per staff assignment row with its hour key and a unit measure."""
    return silver_staff.select(
        "run_date",
        "line_no",
        "order_id",
        "staff_id",
        "assignment_timestamp",
        "num_items",
        "total_value",
        hour_key("assignment_timestamp").alias("assignment_time_id"),
        F.lit(1).cast("long").alias("orders_handled"),
        *_origin(silver_staff),
    )
