"""Erasing customers' personal data from the stored order metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import clean_text
from shopstar.plans.customers import customer_identity, order_details
from shopstar.session import store, temporary_tables
from shopstar.sources.snapshots import Lake

# Metadata keys whose values tell who bought.
PERSONAL_KEYS = ("_customer_user", "_billing_email", "_billing_city")


def erase_customers(lake: Lake, table: str, accounts: DataFrame) -> DataFrame:
    """Set the personal values of the customers with these ``accounts`` to null, on all run dates.

    A request covers every order of the customer, those bought without logging in included.
    Orders are found first; then only the run dates that hold their data are written anew, with
    ``erased`` true for the rows covered.  Asking again changes nothing.  Intermediate tables
    name accounts and emails, so they are deleted at the end.  Returns the whole stored table.
    """
    with temporary_tables(lake.spark):
        _erase(lake, table, accounts)
    return _with_mark(lake.read("bronze", table))


def _erase(lake: Lake, table: str, accounts: DataFrame) -> None:
    stored = lake.read("bronze", table)
    details = order_details(stored)
    identity = store(customer_identity(details), "identity")
    asked = details.join(accounts.select("account"), "account", "left_semi").join(identity, "order_id").select("customer_id")
    orders = store(identity.join(asked, "customer_id", "left_semi").select(F.col("order_id").alias("post_id")), "orders-to-erase")
    personal = F.coalesce(clean_text("meta_key").isin(*PERSONAL_KEYS), F.lit(False))
    held = stored.where(personal).join(orders, "post_id", "left_semi")
    dates = [r.run_date for r in held.select("run_date").distinct().collect()]
    if dates:
        days = _with_mark(lake.read("bronze", table, dates))
        covered = personal & F.coalesce("asked", F.lit(False))
        cleared = days.join(orders.withColumn("asked", F.lit(True)), "post_id", "left").select(
            *[F.when(~covered, F.col(c)).alias(c) if c == "meta_value" else c for c in days.columns if c != "erased"],
            (F.col("erased") | covered).alias("erased"),
        )
        # Written aside first: the dates being replaced are also the ones being read.
        lake.write(store(cleared, "erased-days"), "bronze", table, dates)


def _with_mark(rows: DataFrame) -> DataFrame:
    """The rows with ``erased`` filled in; dates never written anew lack the column."""
    mark = F.coalesce("erased", F.lit(False)) if "erased" in rows.columns else F.lit(False)
    return rows.withColumn("erased", mark)
