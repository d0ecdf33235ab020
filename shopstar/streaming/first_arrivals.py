"""Order counts from the staff feed read as a stream, each order counted at first arrival.

An order's first arrival is its row with the smallest (run_date, line_no).  Daily exports
arrive in run-date order (possibly several per micro-batch), so an order's first arrival
is its earliest row within the first micro-batch that contains it.

A streaming aggregation keeps one small entry per order in Spark's state store: its earliest row
and the times of the first and latest micro-batch that held it.  An order is new when both times
are the same.  A micro-batch looks up only its own orders, and adds what the new ones contribute to
each result as a few rows under its batch id; results are the sums of these rows.  So the work of a
batch depends on the batch alone, however long the history is.

A batch replayed after a failure has the same time and replaces its own rows, and a restart
resumes at the first batch that was not committed.  No row is dropped for lateness: a row for an
old day still updates that day's result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopstar.functions.calendar import hour_key, parse_wall_clock
from shopstar.functions.measures import MONEY, money_sum
from shopstar.functions.numbers import parse_amount, parse_integer
from shopstar.functions.text import clean_text


def _contributions(rows: DataFrame) -> DataFrame:
    """Parsed values an order contributes, from its raw staff row."""
    fecha = parse_wall_clock(F.col("fecha").cast("string"))
    return rows.select(
        F.col("order_id").cast("long").alias("order_id"),
        "run_date",
        F.col("line_no").cast("long").alias("line_no"),
        fecha.alias("order_timestamp"),
        parse_integer(F.col("num_items").cast("string")).alias("num_items"),
        parse_amount(F.col("total_value").cast("string")).alias("total_value"),
        clean_text(F.col("store_name").cast("string")).alias("store_name"),
    )


def hourly_delta(firsts: DataFrame) -> DataFrame:
    """Orders, items and revenue per hour key contributed by new first arrivals."""
    return (
        firsts.where(F.col("order_timestamp").isNotNull())
        .groupBy(hour_key("order_timestamp").alias("time_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("num_items"), F.lit(0)).cast("long").alias("items"),
            F.coalesce(money_sum("total_value"), F.lit(0).cast(MONEY)).alias("revenue"),
        )
    )


def store_day_delta(firsts: DataFrame) -> DataFrame:
    """Orders and revenue per (store, order date) contributed by new first arrivals."""
    return (
        firsts.where(F.col("order_timestamp").isNotNull())
        .groupBy("store_name", F.col("order_timestamp").cast("date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(money_sum("total_value"), F.lit(0).cast(MONEY)).alias("revenue"),
        )
    )


# Result tables: name -> (delta builder, key columns).
RESULTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "hourly_orders": (hourly_delta, ["time_id"]),
    "store_day_revenue": (store_day_delta, ["store_name", "order_date"]),
}


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without a limit, every partition keeps its latest changes in memory, up to 64 MB each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


class FirstArrivalTables:
    """The contributions of all batches to the result tables, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def contributions(self, name: str, new: DataFrame) -> DataFrame:
        """What new orders add to a result, in one small file.

        Only the finished sums go to one task; with ``coalesce`` it would build all of them.
        """
        delta_of, _ = RESULTS[name]
        return delta_of(new).repartition(1)

    def process_batch(self, orders: DataFrame, batch_id: int) -> None:
        """Add the contributions of the orders that this batch saw first."""
        new = orders.where("first_batch = last_batch").select("first.*").persist()
        for name in RESULTS:
            self.contributions(name, new).write.mode("overwrite").parquet(os.path.join(self.path(name), f"batch_id={batch_id}"))
        new.unpersist()

    def latest(self, name: str) -> DataFrame:
        """A result table: the sums of all batches' contributions."""
        _, keys = RESULTS[name]
        rows = self.spark.read.parquet(self.path(name)).drop("batch_id")
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per order, its earliest row (``first``) and the times of its first and latest batch."""
    rows = _contributions(stream.where(F.col("order_id").isNotNull())).withColumn("batch", F.current_timestamp())
    earliest = F.struct("run_date", "line_no", "order_timestamp", "num_items", "total_value", "store_name")
    return rows.groupBy("order_id").agg(
        F.min(earliest).alias("first"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")
    )


def start_first_arrival_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the staff-feed stream that maintains the first-arrival result tables.

    State is kept on the executors' disks with changes in the checkpoint folder, so it may
    outgrow their memory, of which it takes about 500 MB on each.
    """
    tables = FirstArrivalTables(spark, root)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("basePath", source_dir)
        .parquet(source_dir)
    )
    writer = first_arrivals(stream).writeStream.outputMode("update").foreachBatch(tables.process_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        # A query keeps the settings that its session has when it starts.
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def hourly_orders(tables: FirstArrivalTables) -> DataFrame:
    """The current hourly result: orders, items and revenue per hour key."""
    return tables.latest("hourly_orders").select(
        "time_id", F.col("orders").cast("long"), F.col("items").cast("long"), F.col("revenue").cast("double")
    )


def store_day_revenue(tables: FirstArrivalTables) -> DataFrame:
    """The current daily store result: orders and revenue per (store, order date)."""
    return tables.latest("store_day_revenue").select(
        "store_name", "order_date", F.col("orders").cast("long"), F.col("revenue").cast("double")
    )


