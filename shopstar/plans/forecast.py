"""Forecasts over the current orders and lines.

Daily store revenue: several simple seasonal and level predictors are scored on the last
two training weeks (history before them only), the best one is refitted on all training
days and predicts the horizon.  Everything is computed on per-(store, day) aggregates,
whose size is stores x days, never on raw rows.

Product demand: weekly units per product with a least-squares trend over recent weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstar.functions.calendar import week_start
from shopstar.operators.scalars import with_global
from shopstar.plans.reports import lines_with_orders

# Candidate daily-revenue predictors: (name, weekday-specific?, statistic, days of history).
METHODS = [
    ("same_weekday_mean_8", True, "mean", 8),
    ("same_weekday_median_8", True, "median", 8),
    ("same_weekday_mean_12", True, "mean", 12),
    ("recent_mean_28", False, "mean", 28),
    ("recent_median_28", False, "median", 28),
    ("recent_mean_56", False, "mean", 56),
]


def daily_store_grid(orders: DataFrame) -> DataFrame:
    """Revenue and orders per store and calendar day from the first to the last order day.

    Rows: stores x days (a small grid); days without orders get zeros.
    """
    valid = orders.where(F.col("order_timestamp").isNotNull() & F.col("store_name").isNotNull())
    daily = valid.groupBy("store_name", F.col("order_timestamp").cast("date").alias("d")).agg(
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    span = daily.agg(F.min("d").alias("first"), F.max("d").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("d"))
    stores = daily.select("store_name").distinct()
    grid = with_global(stores, days.agg(F.collect_list("d").alias("days"))).select(
        "store_name", F.explode("days").alias("d")
    )
    return grid.join(daily, ["store_name", "d"], "left").select(
        "store_name",
        "d",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def _predictions(history: DataFrame, targets: DataFrame, method: tuple) -> DataFrame:
    """Predicted revenue of each (store, target day) from the history rows of one method."""
    _, by_weekday, stat, depth = method
    keys = ["store_name", "wd"] if by_weekday else ["store_name"]
    hist = history.withColumn("wd", F.weekday("d"))
    recent = hist.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("d").desc()))).where(
        F.col("_r") <= depth
    )
    agg = F.avg("revenue") if stat == "mean" else F.median("revenue")
    level = recent.groupBy(*keys).agg(agg.alias("level"))
    t = targets.withColumn("wd", F.weekday("d"))
    return t.join(level, keys, "left").select(
        "store_name", "d", "revenue", F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0)).alias("predicted")
    )


def sales_forecast(orders: DataFrame, horizon_days: int = 14, model_path: str | None = None) -> DataFrame:
    """Daily revenue per store for the last ``horizon_days`` days, predicted from earlier days.

    Training days are those before the horizon.  The method is chosen by its absolute
    error on the last ``horizon_days`` training days, predicted from the days before them.
    When ``model_path`` is given, the fitted levels and the chosen method are saved there.
    """
    grid = daily_store_grid(orders)
    last = grid.agg(F.max("d").alias("last"))
    marked = with_global(grid, last).withColumn("cutoff", F.date_sub("last", horizon_days - 1))
    train = marked.where(F.col("d") < F.col("cutoff"))
    cutoff = last.select(F.date_sub("last", horizon_days - 1).alias("cutoff"))
    trained_stores = (
        with_global(grid.where(F.col("orders") > 0).select("store_name", "d"), cutoff)
        .where(F.col("d") < F.col("cutoff"))
        .select("store_name")
        .distinct()
    )
    train = train.join(trained_stores, "store_name")
    horizon = marked.where(F.col("d") >= F.col("cutoff")).join(trained_stores, "store_name")

    val_start = F.date_sub("cutoff", horizon_days)
    val_hist = train.where(F.col("d") < val_start).select("store_name", "d", "revenue")
    val_targets = train.where(F.col("d") >= val_start).select("store_name", "d", "revenue")
    scores = None
    for m in METHODS:
        err = _predictions(val_hist, val_targets, m).agg(F.sum(F.abs(F.col("predicted") - F.col("revenue"))).alias("mae"))
        err = err.select(F.lit(m[0]).alias("method"), "mae")
        scores = err if scores is None else scores.unionByName(err)
    ranked = scores.orderBy(F.col("mae").asc_nulls_last(), F.col("method")).collect()
    chosen = next((m for m in METHODS if ranked and m[0] == ranked[0]["method"]), METHODS[0])

    fitted = _predictions(train.select("store_name", "d", "revenue"), horizon.select("store_name", "d", "revenue"), chosen)
    if model_path is not None:
        fitted.select("store_name", F.weekday("d").alias("weekday"), "predicted").distinct().withColumn(
            "method", F.lit(chosen[0])
        ).write.mode("overwrite").parquet(model_path)
    return fitted.select(
        "store_name",
        F.col("d").alias("order_date"),
        F.col("predicted").alias("predicted_revenue"),
        F.col("revenue").alias("actual_revenue"),
    )


def last_complete_week(dated: DataFrame) -> DataFrame:
    """Monday (``w1``) of the last week whose Sunday the data reaches, from its ``day`` column."""
    return dated.agg(F.date_sub(week_start(F.date_add(F.max("day"), 1)), 7).alias("w1"))


def product_demand_forecast(
    lines: DataFrame, orders: DataFrame, weeks_ahead: int = 4, trend_weeks: int = 12, level_weeks: int = 4
) -> DataFrame:
    """Expected units per product over the next ``weeks_ahead`` weeks, ranked.

    The forecast repeats the mean weekly units of the last ``level_weeks`` complete weeks
    (from Monday); a week that the data ends within is left out.  ``weekly_trend`` is the
    least-squares slope over the last ``trend_weeks`` weeks, for information: projecting it
    made forecasts of later weeks worse.  Every product sold so far has a row, sorted by
    forecast; one without recent sales has a forecast of 0.
    """
    dated = (
        lines_with_orders(lines.where(F.col("quantity").isNotNull()), orders)
        .where(F.col("order_timestamp").isNotNull())
        .select("product_id", "quantity", F.col("order_timestamp").cast("date").alias("day"))
        .withColumn("wk", week_start("day"))
    )
    span = last_complete_week(dated)
    weekly = with_global(dated.groupBy("product_id", "wk").agg(F.sum("quantity").alias("y")), span).withColumn(
        "age", (F.datediff("w1", "wk") / 7).cast("long")
    )
    n = float(trend_weeks)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    recent = F.col("age").between(0, trend_weeks - 1)
    units = lambda used, value: F.sum(F.when(used, value).otherwise(0)).cast("double")
    per = weekly.groupBy("product_id").agg(
        units(recent, F.col("y")).alias("sy"),
        units(recent, (F.lit(trend_weeks - 1) - F.col("age")) * F.col("y")).alias("sxy"),
        units(F.col("age").between(0, level_weeks - 1), F.col("y")).alias("level_units"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    level = F.col("level_units") / level_weeks
    return per.select(
        "product_id",
        level.alias("recent_weekly_units"),
        slope.alias("weekly_trend"),
        F.greatest(level * weeks_ahead, F.lit(0.0)).alias("forecast_units"),
    ).orderBy(F.desc("forecast_units"), "product_id")


def line_sale_weeks(items: DataFrame, meta: DataFrame) -> DataFrame:
    """Current product lines with their units and the week their line was first exported.

    Only the two line feeds are used: a line's first export date stands in for its sale
    date (lines are exported on the day of their order, some a few days late).
    """
    from shopstar.plans.current import current_line_meta

    first_seen = (
        items.where((F.col("order_item_type") == "line_item") & F.col("order_item_id").isNotNull())
        .groupBy(F.col("order_item_id").cast("long").alias("order_item_id"))
        .agg(F.min("run_date").alias("first_export"))
    )
    units = current_line_meta(meta).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    return first_seen.join(units, "order_item_id").select(
        "product_id", "quantity", F.col("first_export").alias("day"), week_start("first_export").alias("wk")
    )


def stock_restock_forecast(
    items: DataFrame,
    meta: DataFrame,
    lead_weeks: int = 2,
    recent_weeks: int = 2,
    baseline_weeks: int = 8,
    trend_weeks: int = 12,
    surge: float = 1.25,
    stockout: float = 1.5,
) -> DataFrame:
    """Products to restock first, from the trend of their complete weeks' units, most urgent first.

    Per product: the mean weekly units of the last ``recent_weeks`` weeks, of the
    ``baseline_weeks`` weeks before them, and a least-squares slope over the last
    ``trend_weeks`` weeks.  The units expected over the next ``lead_weeks`` weeks project
    the recent level along the slope (floored at zero).  ``restock`` is set when that
    demand is at least ``surge`` times the baseline demand over the same number of weeks
    (or there was no baseline demand), ``stockout_risk`` when the recent level is at least
    ``stockout`` times the baseline level.  Without stock levels this ranks demand
    pressure, not stock on hand.
    """
    dated = line_sale_weeks(items, meta)
    span = last_complete_week(dated)
    weekly = with_global(dated.groupBy("product_id", "wk").agg(F.sum("quantity").alias("y")), span).withColumn(
        "age", (F.datediff("w1", "wk") / 7).cast("long")
    )
    n = float(trend_weeks)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    x = F.lit(trend_weeks - 1) - F.col("age")
    in_trend = F.col("age").between(0, trend_weeks - 1)
    per = weekly.groupBy("product_id").agg(
        F.sum(F.when(in_trend, F.col("y")).otherwise(0)).cast("double").alias("sy"),
        F.sum(F.when(in_trend, x * F.col("y")).otherwise(0)).cast("double").alias("sxy"),
        F.sum(F.when(F.col("age").between(0, recent_weeks - 1), F.col("y")).otherwise(0)).cast("double").alias("recent_units"),
        F.sum(
            F.when((F.col("age") >= recent_weeks) & (F.col("age") < recent_weeks + baseline_weeks), F.col("y")).otherwise(0)
        ).cast("double").alias("baseline_units"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    recent = F.col("recent_units") / recent_weeks
    baseline = F.col("baseline_units") / baseline_weeks
    centre = (recent_weeks - 1) / 2.0
    lead = None
    for h in range(1, lead_weeks + 1):
        step = F.greatest(recent + slope * F.lit(centre + h), F.lit(0.0))
        lead = step if lead is None else lead + step
    scored = per.select(
        "product_id",
        baseline.alias("baseline_weekly_units"),
        recent.alias("recent_weekly_units"),
        slope.alias("weekly_trend"),
        lead.alias("forecast_units_lead_time"),
    ).withColumn(
        "demand_ratio",
        F.when(F.col("baseline_weekly_units") > 0, F.col("forecast_units_lead_time") / (F.col("baseline_weekly_units") * lead_weeks)),
    )
    flagged = scored.withColumn(
        "restock",
        (F.col("forecast_units_lead_time") > 0)
        & F.coalesce(F.col("demand_ratio") >= surge, F.col("baseline_weekly_units") == 0),
    ).withColumn(
        "stockout_risk",
        (F.col("recent_weekly_units") > 0) & (F.col("recent_weekly_units") >= F.col("baseline_weekly_units") * stockout),
    )
    return flagged.orderBy(F.desc("restock"), F.desc("stockout_risk"), F.desc("forecast_units_lead_time"), "product_id")
