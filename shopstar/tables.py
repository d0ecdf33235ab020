"""Access to the raw feed tables of a data folder.

A data folder holds one Parquet dataset per feed: ``wp_posts``, ``staff_assignments``,
``order_items``, ``order_itemmeta`` (each the stack of many daily exports, with
``run_date`` and the row's ``line_no`` in that day's file), ``wp_postmeta`` (metadata of
orders and refunds) and ``stock_levels``, stacked alike, the catalogue ``products`` and
``source_files`` (a listing of the dated source folders).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("wp_posts", "staff_assignments", "order_items", "order_itemmeta")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class Feeds:
    """Lazy handles on the feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def posts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "wp_posts")

    @property
    def staff(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "staff_assignments")

    @property
    def items(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "order_items")

    @property
    def meta(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "order_itemmeta")

    @property
    def order_meta(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "wp_postmeta")

    @property
    def stock(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stock_levels")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "products")

    @property
    def source_files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "source_files")
