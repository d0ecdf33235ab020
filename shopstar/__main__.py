"""Command line: ``spark-submit shopstar/__main__.py --lake ROOT <command> ...`` on a cluster, or
``python -m shopstar --master local[8] --lake ROOT <command> ...`` on one machine.

Commands
--------
ingest    list a dated source folder (or given dates of it), select the files, load them into Bronze
daily     build Silver, Gold and the audit of given run dates from Bronze
backfill  rebuild a range of run dates in batches, optionally resuming after a stop
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from shopstar.plans import daily
from shopstar.plans.model import BRONZE_DATASETS
from shopstar.sources.ingest import ingest_dates
from shopstar.sources.snapshots import Lake, date_range, parse_run_date


def _bronze_feeds(lake: Lake) -> dict:
    return {ds: lake.read("bronze", ds) for ds in BRONZE_DATASETS}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopstar")
    parser.add_argument("--lake", required=True, help="lake root folder")
    parser.add_argument(
        "--files-per-date", type=int, default=None, help="fixed files per date and table (default: sized by the data)"
    )
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest")
    ing.add_argument("--source", required=True, help="root of the dated source folders")
    ing.add_argument("dates", nargs="*", help="run dates, YYYY-MM-DD (default: every dated folder)")
    day = sub.add_parser("daily")
    day.add_argument("dates", nargs="+", help="run dates, YYYY-MM-DD")
    back = sub.add_parser("backfill")
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--batch-days", type=int, default=31)
    back.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"shopstar-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    lake = Lake(spark, args.lake, files_per_date=args.files_per_date)
    if args.command == "ingest":
        wanted = [parse_run_date(d) for d in args.dates] or None
        for dataset, columns, dates in ingest_dates(spark, args.source, lake, wanted, with_lineage=True):
            print(json.dumps({"dataset": dataset, "columns": columns, "dates": len(dates)}))
    elif args.command == "daily":
        feeds = _bronze_feeds(lake)
        report = daily.build_dates(spark, lake, feeds, args.dates, write_bronze=False)
        for run_date, table, written, rows in report:
            print(json.dumps({"run_date": str(run_date), "table": table, "written": written, "rows": rows}))
    else:
        date_range(args.first, args.last)
        feeds = _bronze_feeds(lake)
        built = daily.backfill(
            spark, lake, feeds, args.first, args.last, args.batch_days, resume=args.resume, write_bronze=False
        )
        print(json.dumps({"built_dates": len(built)}))


if __name__ == "__main__":
    main()
