"""Source-to-Bronze ingestion of the dated CSV exports.

A Bronze table holds, per dataset and run date, the rows of the one source file selected
for that day, every column as nullable text, with the row's position in its file
(``line_no``) and the ``run_date`` of its folder.  All selected files of a dataset are
read by one Spark job: the run date comes from each row's file path, the positions from
:func:`shopstar.sources.csv.with_file_positions`, and the write replaces exactly the
dates that were ingested.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import at_once
from shopstar.sources.csv import position_in_whole_file, read_export_csv, with_file_positions
from shopstar.sources.manifest import folder_run_date, name_source_files, named_landing, source_manifest
from shopstar.sources.snapshots import Lake

# Feeds whose free-text columns may hold line breaks (article bodies and notes), so their
# files are read whole; the other feeds may be read as splittable files when known to be
# single-line.
MULTI_LINE_DEFAULT = {
    "order_items": True,
    "order_itemmeta": True,
    "orders_with_staff_assignment": True,
    "post_with_hours": True,
}
# Lineage of Bronze rows: the name of their file and when it was loaded.
LOADED = ("source_file", "ingestion_timestamp")


def _header(spark: SparkSession, path: str, multi_line: bool) -> tuple[str, ...]:
    """The column names of one export, from its first record; none for an empty file."""
    return tuple(spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", multi_line).csv(path).columns)


def files_by_header(spark: SparkSession, paths: Sequence[str], multi_line: bool = True) -> dict[tuple[str, ...], list[str]]:
    """The files of each header (column names); files without a byte have none and are left out.

    Of every file, only the beginning is read.  A first line is then read as a header once, however
    many files begin with it.  A header may go on in the next line, inside quotes: such files are
    looked at one by one.
    """
    return {header: [_plain_path(p) for p in found] for header, found in _located_by_header(spark, paths, multi_line).items()}


def _plain_path(location: str) -> str:
    return re.sub("^file:/+", "file:/", unquote(location))


def _first_lines(spark: SparkSession, locations: Sequence[str]) -> list[str | None]:
    """The first line of every file, without reading on; none for a file without a byte."""
    jvm, settings = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings)

    def first_line(location: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(_plain_path(location))
        stream, codec = path.getFileSystem(settings).open(path), codecs.getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        reader = jvm.java.io.BufferedReader(text)
        try:
            return reader.readLine()
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, locations))


def _located_by_header(spark: SparkSession, paths: Sequence[str], multi_line: bool) -> dict[tuple[str, ...], list[str]]:
    """The files of each header, by the encoded paths that Spark gives for their rows."""
    if not paths:
        return {}
    # The files' contents are a column of this format, which isn't read here.
    files = spark.read.format("binaryFile").load(list(paths)).select("_metadata.file_path").collect()
    locations = [row["file_path"] for row in files]
    by_line: dict[str, list[str]] = {}
    for location, line in zip(locations, _first_lines(spark, locations)):
        if line is not None:
            unfinished = multi_line and line.count('"') % 2
            by_line.setdefault(location if unfinished else line, []).append(location)
    alike: dict[tuple[str, ...], list[str]] = {}
    for files in by_line.values():
        alike.setdefault(_header(spark, _plain_path(files[0]), multi_line), []).extend(sorted(files))
    return alike


def _file_facts(spark: SparkSession, locations: Sequence[str], with_lineage: bool) -> DataFrame:
    """Run date and, on request, name of each file, as a small table to join to its rows.

    The values are found once per file here: as expressions on the path, they would be computed for
    every row, and again by each filter on ``run_date``.
    """
    path = F.col("_source_path")
    name = F.url_decode(F.replace(F.regexp_extract(path, "[^/]+$", 0), F.lit("+"), F.lit("%2B")))
    files = spark.createDataFrame([(p,) for p in locations], "_source_path string")
    facts = files.select(path, folder_run_date(path).alias("run_date"), *([name.alias("source_file")] if with_lineage else []))
    return spark.createDataFrame(facts.collect(), facts.schema)


def _read_whole_file(spark: SparkSession, path: str, with_lineage: bool) -> DataFrame:
    """The Bronze rows of one export that may have line breaks in its fields, so that one task reads it.

    Run date and file name are constants and positions are counted while reading: a run for one day
    takes a job for the header and one for the rows.
    """
    export = read_export_csv(spark, path)
    if not export.columns:
        return spark.createDataFrame([], "run_date date, line_no long")
    facts = {"run_date": folder_run_date(F.lit(path)), "line_no": position_in_whole_file()}
    if with_lineage:
        facts |= {"source_file": F.lit(path.rsplit("/", 1)[-1]), "ingestion_timestamp": F.current_timestamp()}
    return export.select(*[c for c in export.columns if c not in facts], *[value.alias(name) for name, value in facts.items()])


def read_dataset_files(spark: SparkSession, paths: Sequence[str], multi_line: bool = True, with_lineage: bool = False) -> DataFrame:
    """Rows of the given CSV files as Bronze: text columns, ``run_date``, ``line_no``.

    Columns are bound by name.  Files with the same header are read together, and a column
    that a file lacks is null.  With lineage, each row has its ``source_file`` and the time of
    loading as ``ingestion_timestamp``, in place of columns of these names in the exports.
    """
    if len(paths) == 1 and multi_line:
        return _read_whole_file(spark, paths[0], with_lineage)
    bronze = spark.createDataFrame([], "run_date date, line_no long")
    for header, files in _located_by_header(spark, paths, multi_line).items():
        if not header:
            continue
        export = read_export_csv(spark, [_plain_path(p) for p in files], multi_line=multi_line)
        rows = with_file_positions(export, "_source_path", "line_no")
        facts = _file_facts(spark, files, with_lineage)
        rows = rows.drop(*[c for c in facts.columns if c != "_source_path"]).join(F.broadcast(facts), "_source_path")
        if with_lineage:
            rows = rows.withColumn("ingestion_timestamp", F.current_timestamp())
        bronze = rows.drop("_source_path").unionByName(bronze, allowMissingColumns=True)
    lineage = [c for c in LOADED if with_lineage and c in bronze.columns]
    return bronze.select(*[c for c in bronze.columns if c not in ("run_date", "line_no", *lineage)], "run_date", "line_no", *lineage)


def source_columns(bronze: DataFrame) -> list[str]:
    """The columns of a Bronze table that come from its exports."""
    lineage = LOADED if set(LOADED) <= set(bronze.columns) else ()
    return [c for c in bronze.columns if c not in ("run_date", "line_no", *lineage)]


def ingest_file(spark: SparkSession, path: str, dataset: str, lake: Lake, multi_line: bool = True) -> int:
    """Copy one dated CSV export into Bronze under ``dataset``, replacing that date.

    The file's run date comes from its ``YYYY/MM/DD`` folders, so a file without rows, or
    without even a header, empties its date.  Returns the number of source columns.
    """
    bronze = read_dataset_files(spark, [path], multi_line)
    day = spark.range(1).select(folder_run_date(F.lit(path))).first()[0]
    if day is not None:
        lake.write(bronze, "bronze", dataset, [day])
    return len(source_columns(bronze))


def _ingest_chosen(
    spark: SparkSession, chosen: DataFrame, lake: Lake, modes: Mapping[str, bool], with_lineage: bool = False
) -> list[tuple]:
    """Load files (``table``, ``file_path``, ``run_date``) into Bronze, one write per table.

    The list has one row per table and day; it reaches the driver to name the files to read.
    """
    by_table: dict[str, list] = {}
    for row in chosen.select("table", "file_path", "run_date").collect():
        by_table.setdefault(row["table"], []).append(row)

    def load(table: str) -> tuple:
        dates = sorted({r["run_date"] for r in by_table[table]})
        bronze = read_dataset_files(spark, [r["file_path"] for r in by_table[table]], modes.get(table, True), with_lineage)
        lake.write(bronze, "bronze", table, dates, by_date=True)
        return table, len(source_columns(bronze)), dates

    return at_once(spark, [partial(load, table) for table in sorted(by_table)])


def ingest_selected(
    spark: SparkSession,
    manifest_rows: DataFrame,
    lake: Lake,
    multi_line: Mapping[str, bool] | None = None,
    with_lineage: bool = False,
) -> list[tuple]:
    """Ingest every selected file of a manifest into Bronze, on request with its lineage.

    Returns (dataset, source column count, dates ingested) per dataset.
    """
    chosen = manifest_rows.where(F.col("selected")).withColumnRenamed("dataset", "table")
    return _ingest_chosen(spark, chosen, lake, {**MULTI_LINE_DEFAULT, **(multi_line or {})}, with_lineage)


def ingest_dates(
    spark: SparkSession, source: str, lake: Lake, dates: Iterable[dt.date] | None = None, with_lineage: bool = False
) -> list[tuple]:
    """Ingest the exports of the given dates (default: all) from a dated source folder.

    Only these dates' folders are listed, and only their Bronze is replaced.
    """
    return ingest_selected(spark, source_manifest(name_source_files(spark, source, dates)), lake, with_lineage=with_lineage)


def ingest_named(
    spark: SparkSession, requested: DataFrame, existing: DataFrame, lake: Lake, multi_line: bool = True
) -> DataFrame:
    """Ingest explicitly requested files under their landing names, skipping missing files.

    ``requested`` and ``existing`` name files by ``file_path`` and ``file_name``, as
    :func:`shopstar.sources.manifest.list_source_files` does.  Returns one row per run date
    and landing name (see :func:`shopstar.sources.manifest.named_landing`) with the number of
    ``rows`` in its Bronze table.
    """
    landing = named_landing(requested.join(existing.select("file_path"), "file_path", "left_semi")).persist()
    tables = _ingest_chosen(
        spark, landing.withColumnRenamed("landed_name", "table"), lake, dict.fromkeys(MULTI_LINE_DEFAULT, multi_line)
    )
    counts = spark.createDataFrame([], "run_date date, rows long, landed_name string")
    for name, _, dates in tables:
        per_date = lake.read("bronze", name, dates).groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.unionByName(per_date.withColumn("landed_name", F.lit(name)))
    return landing.join(counts, ["run_date", "landed_name"], "left").fillna(0, "rows")
