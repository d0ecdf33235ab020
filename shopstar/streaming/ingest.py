"""Incremental Bronze ingestion of arriving daily exports.

Daily export files (Parquet) land in a folder as they arrive.  A file-source stream picks
up new files, keeps every source column as text (plus ``run_date`` and ``line_no``), and
appends them to a Bronze Parquet table through the file sink.  The checkpoint records
which files were consumed and the sink's commit log records which output files belong to
committed batches, so a stopped stream restarted from its checkpoint neither loses nor
repeats a file, and readers of the Bronze folder only see committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

POSITION = ("run_date", "line_no")


def as_text_rows(df: DataFrame) -> DataFrame:
    """Every column as text except the export date and file position."""
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in df.columns if c not in POSITION],
        F.col("run_date").cast("date").alias("run_date"),
        F.col("line_no").cast("long").alias("line_no"),
    )


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every present file is in.

    ``schema`` is the export files' schema, with ``run_date`` as the partition column of
    the arriving folder layout (``run_date=YYYY-MM-DD/``).
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("basePath", source_dir)
        .parquet(source_dir)
    )
    writer = (
        as_text_rows(stream)
        .writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("run_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_per_date(bronze: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Rows landed per run date and distinct non-null keys among them."""
    return bronze.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_items")
    )
