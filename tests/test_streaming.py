"""Streaming jobs on small hand-built daily files (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from shopstar.streaming import first_arrivals, ingest

STAFF_TYPES = [
    ("order_id", pa.int64()), ("store_name", pa.string()), ("num_items", pa.string()),
    ("total_value", pa.string()), ("fecha", pa.string()), ("line_no", pa.int64()),
]
SCHEMA = "order_id long, store_name string, num_items string, total_value string, fecha string, line_no long, run_date date"


def _day(folder: str, day: dt.date, rows: list[tuple], stamp: int) -> None:
    target = os.path.join(folder, f"run_date={day.isoformat()}")
    os.makedirs(target, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in STAFF_TYPES]
    table = pa.table({name: pa.array(list(c), type=t) for (name, t), c in zip(STAFF_TYPES, cols)})
    path = os.path.join(target, "export.parquet")
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_first_arrivals_survive_restart_and_late_rows(spark):
    from pyspark.sql.types import StructType

    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    d1, d2, d3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    # Order 1 appears twice on day 1 (line 1, the 11:00 row, wins), again on day 2 (ignored);
    # order 2 first arrives on day 3 but belongs to day 1 (a late row); order 3 never parses.
    _day(src, d1, [(1, "Goya", "2", "10,00", "2025-03-01 10:15:00", 2), (1, "Goya", "9", "99,00", "2025-03-01 11:00:00", 1)], 1000)
    _day(src, d2, [(1, "Sol", "5", "50,00", "2025-03-02 09:00:00", 1), (3, "Sol", "1", "1,00", "bad", 2)], 1060)
    schema = StructType.fromDDL(SCHEMA)
    q = first_arrivals.start_first_arrival_counts(spark, src, schema, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _day(src, d3, [(2, "Goya", "3", "1.000,50", "2025-03-01 10:45:00", 1), (None, "Goya", "1", "1,00", "2025-03-03 10:00:00", 2)], 1120)
    q = first_arrivals.start_first_arrival_counts(spark, src, schema, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    tables = first_arrivals.FirstArrivalTables(spark, out)
    hourly = sorted(tuple(r) for r in first_arrivals.hourly_orders(tables).collect())
    assert hourly == [(2025030110, 1, 3, 1000.5), (2025030111, 1, 9, 99.0)]
    daily = sorted(tuple(r) for r in first_arrivals.store_day_revenue(tables).collect())
    assert daily == [("Goya", d1, 2, 1099.5)]
    # A restart with no new files changes nothing.
    q = first_arrivals.start_first_arrival_counts(spark, src, schema, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert sorted(tuple(r) for r in first_arrivals.hourly_orders(tables).collect()) == hourly


def test_the_memory_for_first_arrivals_has_a_limit(spark, tmp_path, monkeypatch):
    from pyspark.sql.streaming import DataStreamWriter
    from pyspark.sql.types import StructType

    limited, seen = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", []
    monkeypatch.setattr(DataStreamWriter, "start", lambda writer: seen.append(spark.conf.get(limited, "false")))
    (tmp_path / "src").mkdir()
    places = [str(tmp_path / name) for name in ("out", "checkpoint")]
    first_arrivals.start_first_arrival_counts(spark, str(tmp_path / "src"), StructType.fromDDL(SCHEMA), *places)
    assert seen == ["true"]


def test_bronze_stream_lands_each_file_once(spark):
    from pyspark.sql.types import StructType

    root = tempfile.mkdtemp(prefix="ingest-stream-")
    src, bronze, ckpt = (os.path.join(root, x) for x in ("src", "bronze", "ckpt"))
    schema = StructType.fromDDL(SCHEMA)
    _day(src, dt.date(2025, 3, 1), [(1, "Goya", "1", "1,00", "2025-03-01 10:00:00", 1)], 1000)
    ingest.start_bronze_ingest(spark, src, schema, bronze, ckpt, max_files_per_trigger=1).awaitTermination()
    _day(src, dt.date(2025, 3, 2), [(2, "Goya", "1", "1,00", "2025-03-02 10:00:00", 1), (2, "Sol", "1", "1,00", "x", 2)], 1060)
    ingest.start_bronze_ingest(spark, src, schema, bronze, ckpt, max_files_per_trigger=1).awaitTermination()
    ingest.start_bronze_ingest(spark, src, schema, bronze, ckpt, max_files_per_trigger=1).awaitTermination()
    landed = spark.read.parquet(bronze)
    assert dict((f.name, f.dataType.simpleString()) for f in landed.schema.fields)["order_id"] == "string"
    per_day = sorted(tuple(r) for r in ingest.landed_per_date(landed, key="order_id").collect())
    assert per_day == [(dt.date(2025, 3, 1), 1, 1), (dt.date(2025, 3, 2), 2, 1)]
