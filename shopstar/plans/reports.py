"""Business reports over the current order and line tables.

Inputs are the cleaned current tables of :mod:`shopstar.plans.current`:
``orders`` (one row per order, from ``current_orders``) and ``lines`` (one row per product
line, from ``current_lines_detail``).  Every report aggregates first; ranks, shares and
other cross-group figures are computed on the aggregated rows, whose count is bounded by
the number of groups (stores, staff members, hours, products), never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstar.functions.calendar import hour_bucket, month_start, parse_wall_clock, week_start, weekday_name
from shopstar.functions.measures import MONEY, money_sum
from shopstar.functions.numbers import as_long, parse_amount
from shopstar.functions.text import clean_text, split_descriptor
from shopstar.operators.dedup import pick_row
from shopstar.operators.pivot import pivot_latest
from shopstar.operators.scalars import with_global
from shopstar.plans.customers import clean_order_meta


def _revenue(col: str = "total_value"):
    """Exact sum of non-null amounts as a double, 0 when there are none."""
    return F.coalesce(money_sum(col).cast("double"), F.lit(0.0))


def _revenue_exact(col: str = "total_value"):
    """Exact sum of non-null amounts as a decimal, 0 when there are none (for re-summing)."""
    return F.coalesce(money_sum(col), F.lit(0).cast(MONEY))


def _global_rank(df: DataFrame, *order) -> DataFrame:
    """Position 1..n over the whole (aggregated, small) DataFrame in the given order."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def store_revenue(orders: DataFrame) -> DataFrame:
    """Order count and revenue per store (null store as one group), ranked by revenue."""
    per_store = orders.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_value").cast("double").alias("revenue")
    )
    return _global_rank(per_store, F.col("revenue").desc_nulls_last(), F.col("store_name").asc_nulls_first())


def staff_workload(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct stores per staff member, ranked by orders."""
    per_staff = (
        orders.where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _revenue().alias("revenue"),
            F.count_distinct("store_name").alias("stores"),
        )
    )
    return _global_rank(per_staff, F.col("orders").desc(), F.col("staff_id").asc())


def peak_hours(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of all orders per wall-clock hour of day."""
    timed = orders.where(F.col("order_timestamp").isNotNull())
    per_hour = timed.groupBy(F.hour("order_timestamp").cast("long").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )
    total = per_hour.agg(F.sum("orders").alias("_all"))
    return with_global(per_hour, total).select(
        "order_hour",
        hour_bucket("order_hour").alias("order_hour_bucket"),
        "orders",
        "revenue",
        (F.col("orders") / F.col("_all")).alias("share"),
    )


def weekday_profile(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average orders per calendar day for each weekday.

    The number of calendar days of each weekday in the covered date span is computed
    arithmetically from the span's first day and length, not by generating the dates.
    """
    per_day = (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(F.col("order_timestamp").cast("date").alias("d"))
        .agg(F.count(F.lit(1)).alias("orders"), _revenue_exact().alias("revenue"))
    )
    span = per_day.agg(F.min("d").alias("first"), F.max("d").alias("last"))
    per_weekday = per_day.groupBy(F.weekday("d").cast("long").alias("order_weekday")).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("double").alias("revenue")
    )
    total_days = F.datediff("last", "first") + 1
    offset = F.pmod(F.col("order_weekday") - F.weekday("first"), F.lit(7))
    days = (F.floor(total_days / 7) + F.when(offset < total_days % 7, 1).otherwise(0)).cast("long")
    return with_global(per_weekday, span).select(
        "order_weekday",
        weekday_name("order_weekday").alias("order_weekday_name"),
        F.col("orders").cast("long").alias("orders"),
        "revenue",
        days.alias("days"),
        (F.col("orders") / days).alias("avg_orders_per_day"),
    )


def staff_peak_hours(orders: DataFrame, peaks: int = 3) -> DataFrame:
    """Staff members ranked by orders handled in the busiest hours of day."""
    timed = orders.where(F.col("order_timestamp").isNotNull()).select(
        "staff_id", F.hour("order_timestamp").alias("hour")
    )
    per_staff_hour = timed.groupBy("staff_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_staff_hour.groupBy("hour").agg(F.sum("n").alias("n"))
    top = per_hour.withColumn("r", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("hour").asc()))).where(
        F.col("r") <= peaks
    )
    flagged = per_staff_hour.where(F.col("staff_id").isNotNull()).join(
        F.broadcast(top.select("hour", F.lit(True).alias("peak"))), "hour", "left"
    )
    per_staff = flagged.groupBy("staff_id").agg(
        F.sum(F.when(F.col("peak"), F.col("n")).otherwise(0)).cast("long").alias("peak_orders"),
        F.sum("n").cast("long").alias("all_orders"),
    ).where(F.col("peak_orders") > 0)
    ranked = _global_rank(per_staff, F.col("peak_orders").desc(), F.col("staff_id").asc())
    return ranked.select(
        "staff_id", "peak_orders", "all_orders", (F.col("peak_orders") / F.col("all_orders")).alias("peak_share"), "rank"
    )


def store_trend(orders: DataFrame) -> DataFrame:
    """Monthly revenue per store with the previous calendar month's revenue and the growth."""
    monthly = (
        orders.where(F.col("order_timestamp").isNotNull() & F.col("store_name").isNotNull())
        .groupBy("store_name", month_start(F.col("order_timestamp").cast("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))
    )
    prev = monthly.select(
        "store_name", F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(prev, ["store_name", "month"], "left")
    return joined.select(
        "store_name",
        "month",
        "orders",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"),
    )


def sales_by_period(orders: DataFrame) -> DataFrame:
    """Orders, revenue and items per day, week (from Monday) and month of the order date.

    One aggregation per day is computed first; weeks and months roll up from the days.
    """
    per_day = (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(F.col("order_timestamp").cast("date").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _revenue_exact().alias("revenue"),
            F.coalesce(F.sum("num_items"), F.lit(0)).alias("items"),
        )
    )
    grains = F.explode(
        F.array(
            F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
            F.struct(F.lit("week").alias("grain"), week_start("d").alias("period_start")),
            F.struct(F.lit("month").alias("grain"), month_start("d").alias("period_start")),
        )
    )
    return (
        per_day.select(grains.alias("g"), "orders", "revenue", "items")
        .groupBy("g.grain", "g.period_start")
        .agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("items").cast("long").alias("items"),
        )
    )


def average_order_value(orders: DataFrame) -> DataFrame:
    """Average order value per month and store, and per month over all stores (one rollup)."""
    valued = orders.where(F.col("order_timestamp").isNotNull() & F.col("total_value").isNotNull()).select(
        month_start(F.col("order_timestamp").cast("date")).alias("month"), "store_name", "total_value"
    )
    rolled = valued.rollup("month", "store_name").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_value").cast("double").alias("revenue"),
        F.grouping("store_name").alias("g_store"),
        F.grouping("month").alias("g_month"),
    )
    return rolled.where(F.col("g_month") == 0).select(
        "month",
        F.when(F.col("g_store") == 0, "store").otherwise("all").alias("scope"),
        "store_name",
        "orders",
        "revenue",
        (F.col("revenue") / F.col("orders")).alias("aov"),
    )


def refund_rate(orders: DataFrame) -> DataFrame:
    """Share of current orders per store whose status ended refunded or cancelled."""
    per_store = orders.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "wc-refunded").alias("refunded"),
        F.count_if(F.col("status") == "wc-cancelled").alias("cancelled"),
    )
    return per_store.select(
        "store_name",
        "orders",
        "refunded",
        "cancelled",
        (F.col("refunded") / F.col("orders")).alias("refund_rate"),
        (F.col("cancelled") / F.col("orders")).alias("cancel_rate"),
    )


def virtual_vs_physical(orders: DataFrame) -> DataFrame:
    """Orders and revenue per virtual flag (virtual, physical or unknown)."""
    flag = F.lower(clean_text("is_virtual"))
    kind = F.when(flag == "yes", "virtual").when(flag == "no", "physical").otherwise("unknown")
    return orders.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))


# ---------------------------------------------------------------- product reports

def top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest line revenue (ties by product id)."""
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _revenue("line_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    ranked = _global_rank(top, F.col("revenue").desc(), F.col("product_id").asc())
    return ranked.select("rank", "product_id", "revenue", "units", "lines")


def size_colour_sales(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per (colour, size) of the product descriptor."""
    _, colour, size = split_descriptor("raw_name")
    return lines.groupBy(colour.alias("colour"), size.alias("size")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        _revenue("line_total").alias("revenue"),
    )


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Product lines joined to their current order (lines whose order is absent are dropped)."""
    return lines.where(F.col("product_id").isNotNull()).join(
        orders.select("order_id", "store_name", "order_timestamp"), "order_id", "inner"
    )


def product_mix_by_store(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue and revenue share of each product within each store."""
    per = lines_with_orders(lines, orders).groupBy("store_name", "product_id").agg(
        F.sum("quantity").alias("units"), money_sum("line_total").alias("revenue")
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_name"))
    return per.select(
        "store_name",
        "product_id",
        "units",
        F.col("revenue").cast("double").alias("revenue"),
        F.when(store_total != 0, F.col("revenue").cast("double") / store_total.cast("double")).alias("share"),
    )


def _dated_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        lines_with_orders(lines.where(F.col("quantity").isNotNull()), orders)
        .where(F.col("order_timestamp").isNotNull())
        .select("product_id", "quantity", F.col("order_timestamp").cast("date").alias("d"))
    )


def sales_velocity(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per day per product between its first and last sale date (inclusive)."""
    per = _dated_units(lines, orders).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.count_distinct("d").alias("active_days"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )
    return per.withColumn("units_per_day", F.col("units") / (F.datediff("last_day", "first_day") + 1))


def product_trend(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Least-squares slope of weekly units on week index per product, zero weeks included.

    Weeks without sales contribute zero to every sum, so the slope comes from closed-form
    sums over the sold weeks and the number of weeks, without generating a product-by-week
    grid: slope = (W*Sxy - Sx*Sy) / (W*Sxx - Sx^2) with x = 0..W-1.
    """
    dated = _dated_units(lines, orders).withColumn("wk", week_start("d"))
    span = dated.agg(F.min("wk").alias("w0"), F.max("wk").alias("w1"))
    weekly = dated.groupBy("product_id", "wk").agg(F.sum("quantity").alias("y"))
    with_idx = with_global(weekly, span).withColumn("x", (F.datediff("wk", "w0") / 7).cast("long")).withColumn(
        "weeks", (F.datediff("w1", "w0") / 7 + 1).cast("long")
    )
    per = with_idx.groupBy("product_id").agg(
        F.sum("y").cast("long").alias("units"),
        F.first("weeks").alias("weeks"),
        F.sum(F.col("x") * F.col("y")).cast("double").alias("sxy"),
    )
    w = F.col("weeks").cast("double")
    sx = w * (w - 1) / 2
    sxx = (w - 1) * w * (2 * w - 1) / 6
    denom = w * sxx - sx * sx
    slope = F.when(denom != 0, (w * F.col("sxy") - sx * F.col("units")) / denom)
    return per.select("product_id", "units", "weeks", slope.alias("slope"), (slope < 0).alias("declining"))


def seasonality_index(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly units per product relative to the product's average month, with its spread.

    The month list is the distinct order months of the input (a small, calendar-bounded
    set); every product gets every month, with zero units where it sold nothing.
    """
    dated = _dated_units(lines, orders).withColumn("month", month_start("d"))
    months = dated.agg(F.array_sort(F.collect_set("month")).alias("months"))
    per = dated.groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    totals = per.groupBy("product_id").agg(F.sum("units").alias("total"))
    grid = with_global(totals, months).select(
        "product_id", "total", F.size("months").alias("m"), F.explode("months").alias("month")
    )
    full = grid.join(per, ["product_id", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    index = F.when(F.col("total") != 0, F.col("units") / (F.col("total") / F.col("m")))
    with_index = full.select("product_id", "month", "units", index.alias("index"))
    wp = Window.partitionBy("product_id")
    return with_index.withColumn("strength", F.max("index").over(wp) - F.min("index").over(wp))


def refund_lines(posts: DataFrame, order_meta: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds with their order's store, the amount and the days since the order, summed per store.

    Refunds of unknown orders stay, as part of the group without a store.
    """
    refunds = pick_row(
        posts.where(F.col("post_type") == "shop_order_refund").withColumn("refund_id", as_long(posts, "ID")),
        ["refund_id"],
        [F.col("run_date"), -F.col("line_no")],
        ["post_parent", "post_date"],
        largest=True,
    )
    amounts = pivot_latest(
        clean_order_meta(order_meta), ["order_id"], "meta_key", "meta_value",
        F.struct("run_date", "line_no"), {"_refund_amount": "amount"},
    ).select(F.col("order_id").alias("refund_id"), parse_amount("amount").alias("amount"))
    days = F.datediff(parse_wall_clock("post_date").cast("date"), F.col("order_timestamp").cast("date"))
    linked = (
        refunds.withColumn("order_id", as_long(refunds, "post_parent"))
        .join(amounts, "refund_id", "left")
        .join(orders.select("order_id", "store_name", "order_timestamp"), "order_id", "left")
        .select("refund_id", "order_id", "store_name", "amount", days.cast("long").alias("days_to_refund"))
    )
    per_store = linked.groupBy(F.col("store_name").alias("_store")).agg(
        _revenue("amount").alias("store_amount"), F.avg("days_to_refund").alias("store_days")
    )
    return linked.join(per_store, F.col("store_name").eqNullSafe(F.col("_store"))).drop("_store")


def store_staff_matrix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per store and staff member, with each store's share of the member's orders."""
    pairs = (
        orders.where(F.col("staff_id").isNotNull())
        .groupBy(F.lower("store_name").alias("store_name"), "staff_id")
        .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))
    )
    member = Window.partitionBy("staff_id")
    return pairs.select(
        "*",
        (F.col("orders") / F.sum("orders").over(member)).alias("share"),
        F.count("store_name").over(member).alias("stores"),
    )


def sales_cube(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders and revenue by store, month, city and channel, with all 16 kinds of subtotals.

    A dimension is null where a row covers all its values; missing values are ``(none)``.
    Orders are summed per combination first, so the subtotals repeat only those sums.
    """
    known = [F.coalesce(c, F.lit("(none)")).alias(c) for c in ("store_name", "city", "channel")]
    dated = orders.where(F.col("order_timestamp").isNotNull())
    cells = (
        dated.join(details.select("order_id", "city", "channel"), "order_id", "left")
        .select(*known, month_start("order_timestamp").alias("month"), "total_value")
        .groupBy("store_name", "month", "city", "channel")
        .agg(F.count(F.lit(1)).alias("orders"), _revenue_exact().alias("revenue"))
    )
    return cells.cube("store_name", "month", "city", "channel").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("double").alias("revenue")
    )
