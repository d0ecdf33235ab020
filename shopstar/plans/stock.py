"""Stock on the shelves and what products earn.

``stock`` holds a level per shelf (location, product and variation) and run date; ``lines``
are the current product lines, ``orders`` the current orders and ``products`` the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstar.functions.measures import money_sum
from shopstar.functions.numbers import as_amount
from shopstar.functions.text import clean_text
from shopstar.operators.dedup import pick_row
from shopstar.operators.scalars import with_global

SHELF = ["location_id", "product_id", "variation_id"]


def stockout_periods(stock: DataFrame) -> DataFrame:
    """Every unbroken period in which a shelf had no stock; ``to_day`` is null while it lasts.

    A day without a level keeps that of the day before.  Windows cover one shelf's days.
    """
    daily = stock.where("stock_quantity IS NOT NULL").groupBy(*SHELF, "run_date").agg(
        F.max_by("stock_quantity", "line_no").alias("level")
    )
    days = Window.partitionBy(*SHELF).orderBy("run_date")
    marked = daily.withColumn("out", F.col("level") <= 0)
    changes = marked.withColumn("was_out", F.lag("out", 1, False).over(days)).where("out <> was_out")
    periods = changes.withColumn("to_day", F.lead("run_date").over(days)).where("out")
    latest = stock.agg(F.max("run_date").alias("latest"))
    length = F.coalesce(F.datediff("to_day", "run_date"), F.datediff("latest", "run_date") + 1)
    return with_global(periods, latest).select(
        *SHELF, F.col("run_date").alias("from_day"), "to_day", length.cast("long").alias("days")
    )


def restock_plan(stock: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame, days: int = 28) -> DataFrame:
    """Stock, recent sales, days of cover and units to order per store and product.

    Sales are those of the last ``days`` days up to the latest stock date.  The order covers
    the sales expected within the supplier's lead time, less the stock.
    """
    newest = [F.col("run_date"), F.col("line_no")]
    store = F.lower(clean_text("store_name")).alias("store_name")
    stores = pick_row(stock.where("store_name IS NOT NULL"), ["location_id"], newest, ["store_name"], largest=True)
    shelves = pick_row(stock.where("stock_quantity IS NOT NULL"), SHELF, newest, ["stock_quantity"], largest=True)
    held = (
        shelves.groupBy("location_id", "product_id")
        .agg(F.sum("stock_quantity").alias("stock"))
        .join(stores.select("location_id", store), "location_id")
        .groupBy("store_name", "product_id")
        .agg(F.sum("stock").alias("stock"))
    )
    dated = with_global(orders.select("order_id", store, F.col("order_timestamp").cast("date").alias("day")),
                        stock.agg(F.max("run_date").alias("latest")))
    recent = dated.where(F.col("day").between(F.date_sub("latest", days - 1), F.col("latest")))
    sold = lines.join(recent, "order_id").groupBy("store_name", "product_id").agg(F.sum("quantity").alias("sold"))
    joined = held.join(sold, ["store_name", "product_id"], "left").join(products.select("product_id", "lead_days"), "product_id", "left")
    joined = joined.withColumn("sold", F.coalesce("sold", F.lit(0)))
    # Whole numbers throughout, so that rounding up is exact.
    lacking = F.greatest(F.col("sold") * F.col("lead_days") - days * F.col("stock"), F.lit(0)) + (days - 1)
    return joined.select(
        "store_name",
        "product_id",
        "stock",
        "sold",
        F.when(F.col("sold") > 0, F.col("stock") / (F.col("sold") / days)).alias("cover_days"),
        F.when(F.col("lead_days").isNotNull(), ((lacking - lacking % days) / days).cast("long")).alias("to_order"),
    )


def product_margin(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue and margin per product sold, ranked by unit margin within its category."""
    sold = (
        lines.where("product_id IS NOT NULL AND quantity IS NOT NULL AND line_total IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), money_sum("line_total").cast("decimal(30,8)").alias("revenue"))
        .where("units > 0")
    )
    costs = products.select(
        "product_id", clean_text("category").alias("category"), as_amount(products, "unit_cost").cast("decimal(18,8)").alias("cost")
    ).where("cost IS NOT NULL")
    margins = sold.join(costs, "product_id").withColumn(
        "margin", (F.col("revenue") - F.col("units").cast("decimal(18,0)") * F.col("cost")).cast("decimal(24,8)")
    )
    unit_margin = F.col("margin") / F.col("units").cast("decimal(14,0)")
    # Products of one category: bounded by the catalogue.
    best_first = Window.partitionBy("category").orderBy(unit_margin.desc(), "product_id")
    return margins.select(
        "product_id",
        "category",
        "units",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("margin").cast("double").alias("margin"),
        unit_margin.cast("double").alias("unit_margin"),
        F.row_number().over(best_first).cast("long").alias("category_rank"),
    )


def stock_turnover(stock: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How fast each product turns over: mean stock, units sold, last sale and money tied up.

    A shelf keeps its level until the next one, so each level counts for the days that it lasted;
    levels below zero count as zero.  The period is that of the stock table.
    """
    levels = stock.where("stock_quantity IS NOT NULL").groupBy(*SHELF, "run_date").agg(
        F.greatest(F.max_by("stock_quantity", "line_no"), F.lit(0)).alias("level")
    )
    period = stock.agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("latest"))
    following = F.lead("run_date").over(Window.partitionBy(*SHELF).orderBy("run_date"))
    lasting = with_global(levels.withColumn("next_day", following), period)
    lasted = F.datediff(F.coalesce("next_day", F.date_add("latest", 1)), "run_date")
    held = lasting.groupBy("product_id").agg(
        (F.sum(F.col("level") * lasted) / F.first(F.datediff("latest", "first_day") + 1)).alias("mean_stock"),
        F.sum(F.when(F.col("next_day").isNull(), F.col("level")).otherwise(0)).cast("long").alias("last_stock"),
    )
    day = F.col("order_timestamp").cast("date")
    dated = with_global(orders.select("order_id", day.alias("day")), period).where("day BETWEEN first_day AND latest")
    sold = lines.join(dated, "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("sold"), F.max(F.when(F.col("quantity") > 0, F.col("day"))).alias("last_sale")
    )
    costs = products.select("product_id", as_amount(products, "unit_cost").alias("cost"))
    joined = held.join(sold, "product_id", "left").join(costs, "product_id", "left")
    units = F.coalesce("sold", F.lit(0)).cast("long")
    return joined.select(
        "product_id",
        "mean_stock",
        "last_stock",
        units.alias("sold"),
        "last_sale",
        F.when(F.col("mean_stock") != 0, units / F.col("mean_stock")).alias("turnover"),
        (F.col("last_stock") * F.col("cost")).alias("tied_up"),
    )
