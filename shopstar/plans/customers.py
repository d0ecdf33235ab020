"""Who buys: order details, customers across accounts and addresses, and their behaviour.

The order metadata feed names an order's account, email and city as key-value rows.  A
customer is the set of orders that share an account or an email, also through other orders.
``details`` below is the result of :func:`order_details`, ``identity`` that of
:func:`customer_identity`, and ``orders`` that of ``current_orders``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstar.functions.calendar import month_start
from shopstar.functions.measures import MONEY, money_sum
from shopstar.functions.numbers import as_long, parse_amount, parse_integer
from shopstar.functions.text import clean_text
from shopstar.operators.components import linked_groups
from shopstar.operators.pivot import latest_entries, merge_entries, pivot_latest
from shopstar.operators.scalars import with_global
from shopstar.plans.current import merge_lines
from shopstar.session import store

ORDER_KEYS = {
    "_customer_user": "account",
    "_billing_email": "email",
    "_billing_city": "city",
    "_payment_method": "payment_method",
    "_sales_channel": "channel",
}


def _total(name: str) -> Column:
    """Exact sum of exact amounts, 0 when there are none."""
    return F.coalesce(F.sum(name).cast(MONEY), F.lit(0).cast(MONEY)).alias(name)


def clean_order_meta(meta: DataFrame) -> DataFrame:
    """Order metadata rows with a post and a value, key and value whitespace-cleaned."""
    return meta.select(
        as_long(meta, "post_id").alias("order_id"),
        clean_text("meta_key").alias("meta_key"),
        clean_text("meta_value").alias("meta_value"),
        "run_date",
        "line_no",
    ).where("order_id IS NOT NULL AND meta_value IS NOT NULL")


def merge_order_details(current: DataFrame | None, meta: DataFrame) -> DataFrame:
    """Merge days of order metadata into the detail state: each key's latest value per order."""
    new = latest_entries(
        clean_order_meta(meta), ["order_id"], "meta_key", "meta_value", ["run_date", "line_no"], ORDER_KEYS
    )
    return new if current is None else merge_entries(current, new, ["order_id"])


def details_from_state(state: DataFrame) -> DataFrame:
    """One row per order: account (null when not logged in), email, city, payment method, channel."""

    def text(name: str) -> Column:
        return F.nullif(F.col(f"{name}.value"), F.lit(""))

    account = parse_integer("account.value")
    return state.select(
        "order_id",
        F.when(account > 0, account).alias("account"),
        F.lower(text("email")).alias("email"),
        F.lower(text("city")).alias("city"),
        text("payment_method").alias("payment_method"),
        text("channel").alias("channel"),
    )


def order_details(meta: DataFrame) -> DataFrame:
    """The current details of every order, from all days of the metadata feed."""
    return details_from_state(merge_order_details(None, meta))


def customer_identity(details: DataFrame) -> DataFrame:
    """The customer of every order with an account or email: the smallest order id of the customer.

    Orders are linked to the first order of their account and of their email, so an address
    shared by very many orders gives one link for each, not one for each pair.
    """
    named = store(details.where("account IS NOT NULL OR email IS NOT NULL").select("order_id", "account", "email"), "named")
    links = []
    for name in ("account", "email"):
        first = named.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("order_id").alias("b"))
        links.append(named.join(first, name).select(F.col("order_id").alias("a"), "b"))
    groups = linked_groups(links[0].unionByName(links[1])).withColumnRenamed("id", "order_id")
    return named.join(groups, "order_id", "left").select("order_id", F.coalesce("root", "order_id").alias("customer_id"))


def dim_customer(identity: DataFrame, orders: DataFrame, refunds: DataFrame, details: DataFrame) -> DataFrame:
    """One row per customer: orders, revenue, refunds, lifetime value, activity range and home city.

    ``refunds`` has one row per refund (``order_id``, ``amount``).  The home city is the most
    frequent one, the alphabetically first of equals.
    """
    refunded = refunds.groupBy("order_id").agg(money_sum("amount").alias("refunded"))
    bought = (
        identity.join(orders.select("order_id", "total_value", "order_timestamp"), "order_id")
        .join(refunded, "order_id", "left")
        .join(details.select("order_id", "city"), "order_id", "left")
    )
    # By city first: the parts of a customer are few however many orders there are.
    parts = bought.groupBy("customer_id", "city").agg(
        F.count("*").alias("orders"),
        money_sum("total_value").alias("revenue"),
        F.sum("refunded").alias("refunded"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )
    home = F.when(F.col("city").isNotNull(), F.struct(-F.col("orders"), F.col("city")))
    whole = parts.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        _total("revenue"),
        _total("refunded"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.min_by("city", home).alias("city"),
    )
    return whole.select(
        "customer_id",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("refunded").cast("double").alias("refunded"),
        (F.col("revenue") - F.col("refunded")).cast("double").alias("lifetime_value"),
        "first_order",
        "last_order",
        "city",
    )


def _timed(identity: DataFrame, orders: DataFrame) -> DataFrame:
    return identity.join(orders.where("order_timestamp IS NOT NULL"), "order_id").select(
        "customer_id", "total_value", F.col("order_timestamp").cast("date").alias("day")
    )


def cohort_retention(identity: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month of first order and months since then."""
    monthly = (
        _timed(identity, orders)
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(F.count("*").alias("orders"), money_sum("total_value").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    groups = monthly.groupBy("cohort", months.cast("long").alias("month_no")).agg(
        F.count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    first_month = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return groups.withColumn("retention", F.col("customers") / first_month)


def customer_segments(customers: DataFrame, segments: int = 5, starts: int = 8) -> DataFrame:
    """Split customers into segments by how often, how much and how recently they bought.

    K-means on the standardised logarithms of orders and lifetime value and on the days since
    the last order, the best of several starts.  Customers with equal features are one
    weighted point.  Segment 1 has the highest mean lifetime value.
    """
    dated = customers.where("last_order IS NOT NULL").withColumn("day", F.col("last_order").cast("date"))
    idle = F.datediff("latest", "day").cast("long")
    raw = with_global(dated, dated.agg(F.max("day").alias("latest"))).select(
        "customer_id",
        "orders",
        "lifetime_value",
        idle.alias("idle_days"),
        F.log1p("orders").alias("f0"),
        F.log1p(F.greatest("lifetime_value", F.lit(0.0))).alias("f1"),
        idle.cast("double").alias("f2"),
    )
    names = ["f0", "f1", "f2"]
    base = store(raw, "customer-features")
    spread = base.agg(*[f(c).alias(f"{c}_{n}") for c in names for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    if spread["f0_mean"] is None:
        return base.select("customer_id", "orders", "lifetime_value", "idle_days", F.lit(1).cast("long").alias("segment"))
    scaled = [((F.col(c) - spread[f"{c}_mean"]) / (spread[f"{c}_dev"] or 1.0)).alias(c) for c in names]
    features = VectorAssembler(inputCols=names, outputCol="features")
    points = features.transform(base.groupBy(*names).agg(F.count("*").cast("double").alias("weight")).select(*scaled, "weight"))
    points = points.persist()
    fits = [KMeans(k=segments, seed=seed, maxIter=60, tol=1e-5, weightCol="weight").fit(points) for seed in range(starts)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    points.unpersist()
    assigned = best.transform(features.transform(base.select("customer_id", "orders", "lifetime_value", "idle_days", *scaled)))
    order = Window.orderBy(F.desc("value"), "prediction")  # a handful of segments
    ranks = assigned.groupBy("prediction").agg(F.avg("lifetime_value").alias("value"))
    ranks = ranks.select("prediction", F.row_number().over(order).cast("long").alias("segment"))
    return assigned.join(F.broadcast(ranks), "prediction").select(
        "customer_id", "orders", "lifetime_value", "idle_days", "segment"
    )


def _history(daily: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    """Per customer, buying habits before ``cutoff`` and whether the horizon from it has an order."""
    before, within = F.col("day") < cutoff, F.col("day").between(cutoff, F.date_add(cutoff, horizon - 1))
    count = F.coalesce(F.sum(F.when(before, F.col("orders"))), F.lit(0)).alias("past_orders")
    seen = daily.groupBy("customer_id", cutoff.alias("cutoff")).agg(
        count,
        F.min(F.when(before, F.col("day"))).alias("first"),
        F.max(F.when(before, F.col("day"))).alias("last"),
        F.max(within).alias("bought"),
    ).where("past_orders > 0")
    tenure, idle = F.datediff("cutoff", "first"), F.datediff("cutoff", "last")
    return seen.select(
        "customer_id",
        "past_orders",
        "bought",
        F.log("past_orders").alias("frequency"),
        (F.col("past_orders") / (tenure + 2 * horizon)).alias("rate"),
        F.log1p(idle.cast("double")).alias("idle"),
    )


def purchase_propensity(
    identity: DataFrame, orders: DataFrame, horizon: int = 60, model_path: str | None = None, past_horizons: int = 3
) -> DataFrame:
    """The probability that each customer buys again in the last ``horizon`` days of the data.

    A logistic regression on the number, rate and recency of a customer's orders learns from
    the ``past_horizons`` horizons before the last one; nothing of the last one reaches it.
    Where those show only one outcome, its share of customers is everyone's probability.
    """
    daily = store(_timed(identity, orders).groupBy("customer_id", "day").agg(F.count("*").alias("orders")), "order-days")
    last = daily.agg(F.max("day").alias("last"))
    dated = with_global(daily, last)
    start = [F.date_sub("last", horizon * (n + 1) - 1) for n in range(past_horizons + 1)]
    names = ["frequency", "rate", "idle"]
    features = VectorAssembler(inputCols=names, outputCol="features")
    now = _history(dated, start[0], horizon)
    earlier = dated.where(F.col("day") < start[0])
    past = reduce(DataFrame.unionByName, [_history(earlier, s, horizon) for s in start[1:]])
    past = store(past.withColumn("label", F.col("bought").cast("double")), "past-horizons")
    outcome = past.agg(F.avg("label")).first()[0]
    if outcome is None or outcome in (0.0, 1.0):
        return now.select("customer_id", "past_orders", F.lit(outcome or 0.0).alias("probability"), "bought")
    model = LogisticRegression(regParam=0.001).fit(features.transform(past))
    if model_path is not None:
        model.write().overwrite().save(model_path)
    # The fitted weights as plain numbers: no model object has to reach the tasks.
    odds = sum((F.col(name) * float(weight) for name, weight in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", "past_orders", (1 / (1 + F.exp(-odds))).alias("probability"), "bought")


def discounted_orders(items: DataFrame, meta: DataFrame) -> DataFrame:
    """The orders that were reduced: by a coupon, or on a line that cost less than its subtotal."""
    rows = meta.select(
        as_long(meta, "order_item_id").alias("order_item_id"), clean_text("meta_key").alias("k"), "meta_value", "run_date", "line_no"
    ).where("order_item_id IS NOT NULL AND meta_value IS NOT NULL")
    names = {"_line_total": "total", "_line_subtotal": "subtotal"}
    amounts = pivot_latest(rows, ["order_item_id"], "k", "meta_value", F.struct("run_date", "line_no"), names)
    reduced = amounts.where(parse_amount("total") < parse_amount("subtotal")).select("order_item_id")
    coupons = items.where("order_item_type = 'coupon'").select(as_long(items, "order_id").alias("order_id"))
    return merge_lines(None, items).join(reduced, "order_item_id").select("order_id").unionByName(coupons).distinct()


def discount_response(identity: DataFrame, orders: DataFrame, discounted: DataFrame) -> DataFrame:
    """What each customer spends per order with a discount and without, and the ratio of the two."""
    bought = identity.join(orders.where("total_value IS NOT NULL").select("order_id", "total_value"), "order_id").join(
        discounted.select("order_id", F.lit(True).alias("reduced")), "order_id", "left"
    )
    reduced = F.col("reduced").isNotNull()
    mean = lambda chosen: money_sum(F.when(chosen, F.col("total_value"))).cast("double") / F.nullif(F.count_if(chosen), F.lit(0))
    spent = bought.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(reduced).alias("discounted_orders"),
        mean(reduced).alias("value_discounted"),
        mean(~reduced).alias("value_full"),
    )
    return spent.withColumn("response", F.when(F.col("value_full") != 0, F.col("value_discounted") / F.col("value_full")))
