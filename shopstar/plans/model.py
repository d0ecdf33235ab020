"""The whole star schema of a set of run dates, built lazily from the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shopstar.plans import gold, silver

# The audited relationships: label, fact table, fact key, dimension table, dimension key.
RELATIONSHIPS = [
    ("fact_order_items.order_id -> dim_order.order_id", "fact_order_items", "order_id", "dim_order", "order_id"),
    ("fact_orders_time.order_id -> dim_order.order_id", "fact_orders_time", "order_id", "dim_order", "order_id"),
    ("fact_staff_orders.order_id -> dim_order.order_id", "fact_staff_orders", "order_id", "dim_order", "order_id"),
    ("fact_orders_time.time_id -> dim_time.time_id", "fact_orders_time", "time_id", "dim_time", "time_id"),
    (
        "fact_staff_orders.assignment_time_id -> dim_time.time_id",
        "fact_staff_orders",
        "assignment_time_id",
        "dim_time",
        "time_id",
    ),
    ("fact_staff_orders.staff_id -> dim_staff.staff_id", "fact_staff_orders", "staff_id", "dim_staff", "staff_id"),
]

SILVER_TABLES = ("silver_order_items", "silver_order_itemmeta", "silver_staff_assignment", "silver_posts")
GOLD_TABLES = ("dim_order", "dim_time", "dim_staff", "fact_order_items", "fact_orders_time", "fact_staff_orders")
# Gold tables that are not written for a date whose order dimension fails its gate.
GATED_TABLES = ("dim_order", "fact_order_items", "fact_orders_time", "fact_staff_orders")
# Bronze datasets and the feed each is loaded from.
BRONZE_DATASETS = {
    "order_items": "items",
    "order_itemmeta": "meta",
    "orders_with_staff_assignment": "staff",
    "post_with_hours": "posts",
}


@dataclass
class StarSchema:
    """Raw feeds of any number of run dates and every table derived from them.

    Gold facts here are built for every date; :attr:`passed_dates` and :meth:`gated`
    give the dates (and rows) that a daily build would publish after the order gate.
    """

    posts: DataFrame
    staff: DataFrame
    items: DataFrame
    meta: DataFrame

    @cached_property
    def silver_posts(self) -> DataFrame:
        return silver.silver_posts(self.posts)

    @cached_property
    def silver_staff_assignment(self) -> DataFrame:
        return silver.silver_staff_assignment(self.staff)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(self.items)

    @cached_property
    def silver_order_itemmeta(self) -> DataFrame:
        return silver.silver_order_itemmeta(self.meta)

    @cached_property
    def dim_order_candidates(self) -> DataFrame:
        return gold.dim_order_candidates(self.silver_staff_assignment)

    @cached_property
    def failed_dates(self) -> DataFrame:
        return gold.failed_order_dates(self.dim_order_candidates)

    @cached_property
    def dim_order(self) -> DataFrame:
        return self.dim_order_candidates.join(self.failed_dates, "run_date", "left_anti")

    @cached_property
    def dim_time(self) -> DataFrame:
        return gold.dim_time(self.silver_posts, self.silver_staff_assignment)

    @cached_property
    def dim_time_orders_only(self) -> DataFrame:
        return gold.dim_time(self.silver_posts)

    @cached_property
    def dim_staff(self) -> DataFrame:
        return gold.dim_staff(self.silver_staff_assignment)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.silver_order_items, self.silver_order_itemmeta)

    @cached_property
    def fact_orders_time(self) -> DataFrame:
        return gold.fact_orders_time(self.silver_posts)

    @cached_property
    def fact_staff_orders(self) -> DataFrame:
        return gold.fact_staff_orders(self.silver_staff_assignment)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def feed(self, dataset: str) -> DataFrame:
        return getattr(self, BRONZE_DATASETS[dataset])

    @cached_property
    def run_dates(self) -> DataFrame:
        """Every run date present in any feed (one row per calendar day: small)."""
        dates = [df.select("run_date") for df in (self.posts, self.staff, self.items, self.meta)]
        out = dates[0]
        for d in dates[1:]:
            out = out.unionByName(d)
        return out.distinct()

    @cached_property
    def passed_dates(self) -> DataFrame:
        """Run dates whose order dimension passed its hour-key gate."""
        return self.run_dates.join(self.failed_dates, "run_date", "left_anti")

    def gated(self, name: str) -> DataFrame:
        """A Gold table as published: gated tables lose the dates that failed the gate."""
        df = self.table(name)
        if name in GATED_TABLES and name != "dim_order":
            return df.join(self.failed_dates, "run_date", "left_anti")
        return df


def schema_from_feeds(feeds) -> StarSchema:
    """A :class:`StarSchema` over a :class:`shopstar.tables.Feeds`."""
    return StarSchema(posts=feeds.posts, staff=feeds.staff, items=feeds.items, meta=feeds.meta)

