"""One sales fact over all run dates with its dimensions, published together for BI tools.

A line whose order, product, customer, staff member or hour isn't known points at the row -1 of
that dimension, so joining the dimensions never drops or repeats a line.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.calendar import calendar_columns, hour_key
from shopstar.functions.text import title_case
from shopstar.operators.assertions import assert_keys_found, assert_unique
from shopstar.plans.current import dim_product

UNKNOWN = -1
#: The key columns of each dimension, which the fact has too.
DIMENSIONS = {
    "dim_order": ("order_id",),
    "dim_product": ("product_id", "variation_id"),
    "dim_customer": ("customer_id",),
    "dim_staff": ("staff_id",),
    "dim_time": ("time_id",),
}


def _with_unknown(dim: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The dimension with a row for unknown keys; a row that already has that key gives way to it."""
    unknown = [F.lit(UNKNOWN).cast("long").alias(k) for k in keys]
    taken = F.struct(*keys) == F.struct(*unknown)
    return dim.where(~taken).unionByName(dim.sparkSession.range(1).select(*unknown), allowMissingColumns=True)


def sales_star(lines: DataFrame, orders: DataFrame, identity: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """``fact_sales`` and its five dimensions, by name.

    ``lines`` are the current lines with their raw descriptor, ``orders`` the current orders,
    ``identity`` the customer of each order and ``customers`` the customer dimension.
    """
    key = lambda name: F.coalesce(name, F.lit(UNKNOWN)).cast("long").alias(name)
    # Product and variation are one key: without the product both are unknown.
    variation = F.when(F.col("product_id").isNotNull(), F.col("variation_id"))
    lines = lines.withColumn("variation_id", F.coalesce(variation, F.lit(UNKNOWN)).cast("long"))
    of_order = orders.select("order_id", "staff_id", hour_key("order_timestamp").alias("time_id"), F.col("order_id").alias("known"))
    fact = (
        lines.join(of_order, "order_id", "left")
        .join(identity.select(F.col("order_id").alias("known"), "customer_id"), "known", "left")
        .withColumn("order_id", F.col("known"))
        .select(
            "order_item_id",
            *[key(k) for k in ("order_id", "product_id", "variation_id", "customer_id", "staff_id", "time_id")],
            "quantity",
            "line_total",
            "line_tax",
        )
    )
    named = F.when(F.col("staff_name").isNotNull(), F.struct("run_date", "order_id"))
    staff = orders.where("staff_id IS NOT NULL").groupBy("staff_id").agg(F.max_by("staff_name", named).alias("staff_name"))
    sold = orders.where("order_timestamp IS NOT NULL").join(lines.select("order_id"), "order_id", "left_semi")
    found = {
        "dim_order": orders,
        "dim_product": dim_product(lines),
        "dim_customer": customers,
        "dim_staff": staff.withColumn("staff_name", title_case("staff_name")),
        "dim_time": sold.select(*[c.alias(n) for n, c in calendar_columns("order_timestamp").items()]).distinct(),
    }
    return {"fact_sales": fact} | {name: _with_unknown(dim, DIMENSIONS[name]) for name, dim in found.items()}


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a key repeats or a line points at a row that a dimension lacks."""
    assert_unique(tables["fact_sales"], ["order_item_id"], "fact_sales")
    for name, keys in DIMENSIONS.items():
        assert_unique(tables[name], keys, name)
        assert_keys_found(tables["fact_sales"], tables[name], keys, f"fact_sales to {name}")


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write all tables aside, check their keys, and only then show them to readers.

    A build that fails stays unseen in its ``build=`` folder; readers keep the one before.
    """
    build = f"build={uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, build, name))
    check_keys({name: spark.read.schema(t.schema).parquet(os.path.join(folder, build, name)) for name, t in tables.items()})
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    entry = spark.createDataFrame([(now, build)], "published_at string, build string")
    entry.coalesce(1).write.mode("append").parquet(os.path.join(folder, "published"))


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the build published last."""
    builds = spark.read.parquet(os.path.join(folder, "published"))
    return spark.read.parquet(os.path.join(folder, builds.agg(F.max_by("build", "published_at")).first()[0], name))
