"""Data-quality reports: integrity, keys, ranges, completeness, verdicts and rule checks.

Each report is a DataFrame (raising is left to callers).  Reports are computed for all run
dates at once; per-date counts come from aggregations keyed by ``run_date``, and "zero
counts shown" rows come from joining those counts onto the (small) list of run dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstar.functions.calendar import hour_key, parse_wall_clock
from shopstar.functions.numbers import as_long, parse_amount
from shopstar.functions.text import clean_text
from shopstar.operators.integrity import count_by_date, duplicate_key_rows, missing_foreign_keys, orphan_rows
from shopstar.plans.silver import is_line_metadata
from shopstar.plans.model import BRONZE_DATASETS, GATED_TABLES, GOLD_TABLES, RELATIONSHIPS, SILVER_TABLES, StarSchema

# Distinct keys that one task counts at a time (some 100 MB of memory).
GROUPS_PER_TASK = 500_000


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _dates_times(dates: DataFrame, labels: list[str], column: str) -> DataFrame:
    """Every (run_date, label) pair: the dates exploded over a fixed list of labels."""
    return dates.select("run_date", F.explode(F.array(*[F.lit(x) for x in labels])).alias(column))


def _key_counts(model: StarSchema, fact: str, key: str) -> DataFrame:
    """Rows per (run_date, key value) of a fact, for the dates that passed the order gate.

    Order lines keep their ids and rows when metadata is joined to them, so the Silver lines
    stand in for their fact and the metadata isn't read.
    """
    rows = model.silver_order_items if fact == "fact_order_items" else model.table(fact)
    counts = rows.groupBy("run_date", F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(model.failed_dates, "run_date", "left_anti")


def orphan_key_rows(model: StarSchema) -> DataFrame:
    """One row per (run_date, relationship, orphan key) with the orphan row count.

    Facts are counted per key first, so a key with many rows joins as one.
    """
    frames = []
    for label, fact, fk, dim, pk in RELATIONSHIPS:
        o = orphan_rows(_key_counts(model, fact, fk), "key_value", model.table(dim), pk)
        frames.append(o.select("run_date", F.lit(label).alias("relationship"), "key_value", "rows"))
    return _union_all(frames)


def integrity_summary(model: StarSchema) -> DataFrame:
    """Orphan fact rows per run date and relationship; six rows per passed date, zeros shown."""
    counts = orphan_key_rows(model).groupBy("run_date", "relationship").agg(F.sum("rows").alias("orphans"))
    grid = _dates_times(model.passed_dates, [r[0] for r in RELATIONSHIPS], "relationship")
    return grid.join(counts, ["run_date", "relationship"], "left").select(
        "run_date", "relationship", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans")
    )


def missing_keys(model: StarSchema, sample_size: int = 5) -> DataFrame:
    """Distinct missing non-null foreign keys per run date and relationship, with a sample.

    The sample is the ``sample_size`` smallest keys; a per-group row limit keeps at most
    that many keys per group before they are gathered, so no group is collected whole.
    """
    frames = []
    for label, fact, fk, dim, pk in RELATIONSHIPS:
        m = missing_foreign_keys(_key_counts(model, fact, fk), "key_value", model.table(dim), pk)
        frames.append(m.select("run_date", F.lit(label).alias("relationship"), "key_value"))
    keys = _union_all(frames)
    counts = keys.groupBy("run_date", "relationship").agg(F.count(F.lit(1)).alias("missing"))
    w = Window.partitionBy("run_date", "relationship").orderBy("key_value")
    sample = (
        keys.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= sample_size)
        .groupBy("run_date", "relationship")
        .agg(F.array_sort(F.collect_list("key_value")).alias("sample"))
    )
    grid = _dates_times(model.passed_dates, [r[0] for r in RELATIONSHIPS], "relationship")
    return (
        grid.join(counts, ["run_date", "relationship"], "left")
        .join(sample, ["run_date", "relationship"], "left")
        .select(
            "run_date",
            "relationship",
            F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
            F.coalesce("sample", F.array().cast("array<bigint>")).alias("sample"),
        )
    )


def duplicate_keys(model: StarSchema) -> DataFrame:
    """Keys repeated within a run date in Silver posts, staff assignments and order lines."""
    checks = [
        ("silver_posts", model.silver_posts, "order_id"),
        ("silver_staff_assignment", model.silver_staff_assignment, "order_id"),
        ("silver_order_items", model.silver_order_items, "order_item_id"),
    ]
    return _union_all(
        [
            duplicate_key_rows(df, key).select("run_date", F.lit(name).alias("table_name"), "key_value", "rows")
            for name, df, key in checks
        ]
    )


def _outside(c: Column, low=None, high=None) -> Column:
    """True for a non-null, non-NaN value outside the inclusive range."""
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < low)
    if high is not None:
        bad = bad | (c > high)
    return c.isNotNull() & ~F.isnan(c) & bad


def range_violations(model: StarSchema) -> DataFrame:
    """Values outside inclusive valid ranges per run date; nulls and NaN never violate."""
    items = count_by_date(
        model.fact_order_items,
        {
            "fact_order_items.quantity": _outside(F.col("quantity").cast("double"), low=1),
            "fact_order_items.line_total": _outside(F.col("line_total"), low=0),
            "fact_order_items.line_tax": _outside(F.col("line_tax"), low=0),
        },
    )
    staff = count_by_date(
        model.fact_staff_orders,
        {
            "fact_staff_orders.num_items": _outside(F.col("num_items").cast("double"), low=1),
            "fact_staff_orders.total_value": _outside(F.col("total_value"), low=0),
        },
    )
    return _union_all([items, staff]).select("run_date", "rule", F.col("failing").alias("violations"))


def null_keys(model: StarSchema) -> DataFrame:
    """Null key values per run date in the Gold key columns (the order gate column included)."""
    frames = []
    for table, df, cols in [
        ("dim_order", model.dim_order_candidates, ["time_id"]),
        ("fact_order_items", model.silver_order_items, ["order_id"]),
        ("fact_orders_time", model.fact_orders_time, ["time_id"]),
        ("fact_staff_orders", model.fact_staff_orders, ["staff_id", "assignment_time_id"]),
    ]:
        counted = count_by_date(df, {f"{table}.{c}": F.col(c).isNull() for c in cols})
        frames.append(counted.select("run_date", F.col("rule").alias("column_name"), F.col("failing").alias("nulls")))
    return _union_all(frames)


def id_agreement(staff: DataFrame) -> DataFrame:
    """Rows per run date whose redundant order id copies differ from order_id (null = null)."""

    def differs(copy: str) -> Column:
        if copy not in staff.columns:
            return F.lit(0).cast("long")
        return F.count_if(~as_long(staff, copy).eqNullSafe(as_long(staff, "order_id")))

    return staff.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), differs("order_id_x").alias("mismatch_x"), differs("order_id_y").alias("mismatch_y")
    )


def _count_per_date(df: DataFrame, label_cols: dict) -> DataFrame:
    return df.groupBy("run_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        "run_date", *[F.lit(v).alias(k) for k, v in label_cols.items()], "row_count"
    )


def _metadata_counts(meta: DataFrame) -> DataFrame:
    """Raw and pivoted metadata rows per date, from one aggregation of the feed."""
    lines = meta.groupBy("run_date", "order_item_id").agg(
        F.count(F.lit(1)).alias("raw"), F.max(is_line_metadata(meta).cast("int")).alias("kept")
    )
    per_date = lines.groupBy("run_date").agg(F.sum("raw").alias("raw"), F.sum("kept").cast("long").alias("kept"))
    layers = "stack(2, 'bronze', 'order_itemmeta', raw, 'silver', 'silver_order_itemmeta', kept)"
    return per_date.select("run_date", F.expr(f"{layers} as (layer, table_name, row_count)"))


def table_completeness(model: StarSchema, stored: bool = False) -> DataFrame:
    """Per run date, whether each Bronze table exists and each Silver and Gold table has rows.

    Where the tables are ``stored``, the pivoted metadata is counted in its table.  Otherwise its rows
    are counted from the feed, which is cheaper than building them.
    """
    apart = set() if stored else {"order_itemmeta", "silver_order_itemmeta"}
    counts = [] if stored else [_metadata_counts(model.meta)]
    for name in BRONZE_DATASETS.keys() - apart:
        counts.append(_count_per_date(model.feed(name), {"layer": "bronze", "table_name": name}))
    for name in set(SILVER_TABLES) - apart:
        counts.append(_count_per_date(model.table(name), {"layer": "silver", "table_name": name}))
    for name in GOLD_TABLES:
        df = model.silver_order_items if name == "fact_order_items" else model.table(name)
        if name in GATED_TABLES:
            df = df.join(model.failed_dates, "run_date", "left_anti")
        counts.append(_count_per_date(df, {"layer": "gold", "table_name": name}))
    listed = [("bronze", n) for n in BRONZE_DATASETS] + [("silver", n) for n in SILVER_TABLES] + [
        ("gold", n) for n in GOLD_TABLES
    ]
    grid = model.run_dates.select(
        "run_date",
        F.explode(
            F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(n).alias("table_name")) for layer, n in listed])
        ).alias("t"),
    ).select("run_date", "t.layer", "t.table_name")
    joined = grid.join(_union_all(counts), ["run_date", "layer", "table_name"], "left")
    row_count = F.coalesce("row_count", F.lit(0)).cast("long")
    return joined.select("run_date", "layer", "table_name", row_count.alias("row_count"), (row_count > 0).alias("passed"))


def verdict_from_reports(completeness: DataFrame, integrity: DataFrame) -> DataFrame:
    """The run verdict from a completeness report and an integrity summary.

    The audit passes when the date passed the order gate (it then has integrity rows),
    every orphan count is zero, and each audited dimension (orders, hours, staff) has rows
    that date: a relationship whose dimension is missing counts as failed.
    """
    dims = [r[3] for r in RELATIONSHIPS]
    layers = completeness.groupBy("run_date").agg(
        F.bool_and(F.when(F.col("layer") == "bronze", F.col("passed"))).alias("bronze_ok"),
        F.bool_and(F.when(F.col("layer") == "silver", F.col("passed"))).alias("silver_ok"),
        F.bool_and(F.when(F.col("layer") == "gold", F.col("passed"))).alias("gold_ok"),
        F.bool_and(
            F.when((F.col("layer") == "gold") & F.col("table_name").isin(dims), F.col("passed"))
        ).alias("_dims"),
    )
    clean = integrity.groupBy("run_date").agg(F.bool_and(F.col("orphans") == 0).alias("_clean"))
    joined = layers.join(clean, "run_date", "left")
    audit_ok = F.coalesce(F.col("_clean"), F.lit(False)) & F.coalesce(F.col("_dims"), F.lit(False))
    return joined.select(
        "run_date",
        "bronze_ok",
        "silver_ok",
        "gold_ok",
        audit_ok.alias("audit_ok"),
        (F.col("bronze_ok") & F.col("silver_ok") & F.col("gold_ok") & audit_ok).alias("passed"),
    )


def run_verdict(model: StarSchema) -> DataFrame:
    """One pass/fail verdict per run date from the layer checks and the orphan audit."""
    return verdict_from_reports(table_completeness(model), integrity_summary(model))


def _rule_report(
    df: DataFrame, checks: dict[str, Column], unique: dict[str, list[str]] | None = None
) -> DataFrame:
    """(run_date, rule, failing, checked) for row rules and key-uniqueness rules.

    A uniqueness rule fails every row whose (null-safe) key occurs more than once that
    day.  It is counted from per-key row counts (an aggregation with a map-side combine)
    rather than a window, so a key holding a large share of the rows is never gathered
    into one task.
    """
    checked = df.groupBy("run_date").agg(F.count(F.lit(1)).alias("checked"))
    frames = []
    if checks:
        frames.append(count_by_date(df, checks).select("run_date", "rule", "failing", "checked"))
    for rule, keys in (unique or {}).items():
        per_key = df.groupBy("run_date", *keys).agg(F.count(F.lit(1)).alias("n"))
        failing = per_key.where(F.col("n") > 1).groupBy("run_date").agg(F.sum("n").alias("failing"))
        frames.append(
            checked.join(failing, "run_date", "left").select(
                "run_date", F.lit(rule).alias("rule"), F.coalesce("failing", F.lit(0)).alias("failing"), "checked"
            )
        )
    return _union_all(frames).select(
        "run_date", "rule", F.col("failing").cast("long").alias("failing"), F.col("checked").cast("long").alias("checked")
    )


def _any_below_zero(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.col(c) < 0, F.lit(False))
    return out


def line_rules(model: StarSchema) -> DataFrame:
    """Documented order-line rules over the line fact of each run date."""
    return _rule_report(
        model.fact_order_items,
        {
            "quantity_at_least_1": F.col("quantity") < 1,
            "amounts_not_negative": _any_below_zero(["line_total", "line_tax", "line_subtotal", "line_subtotal_tax"]),
            "product_id_present": F.col("product_id").isNull(),
        },
        {"unique_order_item_id": ["order_item_id"]},
    )


def staff_rules(model: StarSchema) -> DataFrame:
    """Documented staff-feed rules over the Silver staff assignments of each run date."""
    return _rule_report(
        model.silver_staff_assignment,
        {
            "staff_id_present": F.col("staff_id").isNull(),
            "order_id_present": F.col("order_id").isNull(),
            "assignment_time_present": F.col("assignment_timestamp").isNull(),
            "total_value_not_negative": F.col("total_value") < 0,
            "num_items_at_least_1": F.col("num_items") < 1,
            "staff_name_not_empty": F.col("staff_name").isNull() | (F.col("staff_name") == ""),
        },
        {"unique_assignment": ["order_id", "staff_id"]},
    )


def time_rules(model: StarSchema) -> DataFrame:
    """Hour and order dimension checks: unique keys, valid parts, hour key matches its time."""
    invalid = (
        ~F.col("order_month").between(1, 12)
        | ~F.col("order_day").between(1, 31)
        | ~F.col("order_hour").between(0, 23)
        | ~F.col("order_weekday").between(0, 6)
    )
    on_time = _rule_report(
        model.dim_time,
        {"valid_parts": invalid, "time_id_matches_ts": ~F.col("time_id").eqNullSafe(hour_key("ts"))},
        {"unique_time_id": ["time_id"]},
    )
    on_order = _rule_report(
        model.dim_order,
        {"order_time_id_matches": ~F.col("time_id").eqNullSafe(hour_key("order_timestamp"))},
        {"unique_order_id": ["order_id"]},
    )
    return on_time.unionByName(on_order)


def dim_order_time_audit(model: StarSchema) -> DataFrame:
    """Order hour keys checked against the hour dimension, for dates that passed the gate."""
    orders = model.dim_order.groupBy("run_date").agg(F.count(F.lit(1)).alias("orders"))
    orphans = (
        orphan_rows(model.dim_order, "time_id", model.dim_time, "time_id")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("orphans"))
    )
    return (
        model.passed_dates.join(orders, "run_date", "left")
        .join(orphans, "run_date", "left")
        .select(
            "run_date",
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
        )
    )


def assignment_hours_outside_orders(model: StarSchema) -> DataFrame:
    """Assignment rows whose hour is missing from the orders-only and the full hour dimension."""
    facts = model.fact_staff_orders
    dates = facts.select("run_date").distinct()
    only = orphan_rows(facts, "assignment_time_id", model.dim_time_orders_only, "time_id").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("orphans")
    )
    full = orphan_rows(facts, "assignment_time_id", model.dim_time, "time_id").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("orphans_full")
    )
    return dates.join(only, "run_date", "left").join(full, "run_date", "left").select(
        "run_date",
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
        F.coalesce("orphans_full", F.lit(0)).cast("long").alias("orphans_full"),
    )


def _row_faults(staff: DataFrame) -> Column:
    """The reasons why a raw staff row cannot feed the star schema; an empty array for a good row."""
    order_id = as_long(staff, "order_id")
    total = F.col("total_value")

    def copy_differs(copy: str) -> Column:
        if copy not in staff.columns:
            return F.lit(False)
        return ~as_long(staff, copy).eqNullSafe(order_id)

    reasons = [
        ("null_order_id", order_id.isNull()),
        ("bad_order_time", parse_wall_clock(F.col("fecha")).isNull()),
        ("bad_total_value", total.isNotNull() & parse_amount(total).isNull()),
        ("null_staff_id", F.col("staff_id").isNull()),
        ("id_mismatch", copy_differs("order_id_x") | copy_differs("order_id_y")),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]))


def quarantine_reasons(staff: DataFrame) -> DataFrame:
    """Every reason a raw staff row cannot feed the star schema, one row per (row, reason)."""
    return staff.select(
        "run_date", "line_no", F.explode(_row_faults(staff)).alias("reason"), as_long(staff, "order_id").alias("order_id")
    )


def quarantine(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw staff rows into the rows that can feed the star schema, unchanged, and the
    others, each whole with its array of ``reasons``."""
    good = F.size(_row_faults(staff)) == 0
    return staff.where(good), staff.where(~good).withColumn("reasons", _row_faults(staff))


def late_arrivals(staff: DataFrame, items: DataFrame) -> DataFrame:
    """Days between an order and each staff row's export, and between an order's first
    staff export and each of its lines' exports."""
    order_time = parse_wall_clock(F.col("fecha"))
    staff_lag = (
        staff.where(order_time.isNotNull())
        .select(F.datediff("run_date", order_time.cast("date")).cast("long").alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("staff_assignments").alias("feed"), "lag_days", "rows")
    )
    first_seen = (
        staff.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").cast("long").alias("order_id"))
        .agg(F.min("run_date").alias("first_run"))
    )
    item_lag = (
        items.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").cast("long").alias("order_id"), "run_date")
        .join(first_seen, "order_id")
        .groupBy(F.datediff("run_date", "first_run").cast("long").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("order_items").alias("feed"), "lag_days", "rows")
    )
    return staff_lag.unionByName(item_lag)


def cross_snapshot_repeats(posts: DataFrame, staff: DataFrame, items: DataFrame) -> DataFrame:
    """Per feed: distinct keys, rows, keys repeated within one export and across exports.

    Rows are first reduced to (key, run_date) counts with a map-side combine, so a key
    repeated on many rows is counted without moving its rows.
    """
    frames = []
    for feed, df, key in [("wp_posts", posts, "ID"), ("staff_assignments", staff, "order_id"), ("order_items", items, "order_item_id")]:
        per_day = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k"), "run_date").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_day.groupBy("k").agg(
            F.sum("n").alias("rows"), F.max("n").alias("max_day"), F.count(F.lit(1)).alias("dates")
        )
        frames.append(
            per_key.agg(
                F.count(F.lit(1)).alias("keys"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                F.count_if(F.col("max_day") >= 2).alias("within_date"),
                F.count_if(F.col("dates") >= 2).alias("across_dates"),
            ).select(F.lit(feed).alias("feed"), "keys", "rows", "within_date", "across_dates")
        )
    return _union_all(frames)


def meta_rewrite_counts(meta: DataFrame) -> DataFrame:
    """Line items whose metadata keys are written more than once in a day (the hot keys).

    Rows are dealt out by (item, run_date, key), which spreads the skewed item over all tasks.
    Almost every row is a group of its own there, so the number of tasks follows the number of rows
    to keep each task's table of groups small.
    """
    written = meta.where(F.col("order_item_id").isNotNull()).select("order_item_id", "run_date", clean_text("meta_key").alias("k"))
    n_tasks = 1 + meta.count() // GROUPS_PER_TASK
    pair = ["order_item_id", "run_date", "k"]
    per_pair = written.repartition(n_tasks, *pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    per_date = per_pair.groupBy("order_item_id", "run_date").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_keys"))
    per_item = per_date.groupBy("order_item_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count("run_date").alias("dates"), F.sum("n_keys").alias("pairs")
    )
    return per_item.withColumn("rewrites", F.col("rows") - F.col("pairs")).where(F.col("rewrites") > 0)
