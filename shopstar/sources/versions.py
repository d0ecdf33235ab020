"""Published versions of run dates: readers see all tables of a date from one finished build.

Every build writes to folders of its own, so nothing that readers use is ever replaced::

    <root>/<layer>/<table>/build=<id>/run_date=YYYY-MM-DD/part-*.parquet
    <root>/_published/part-*.parquet             (which build is which version of a date)

A date is published by adding one small file that names its build.  That file appears whole or not
at all, which switches all tables of all dates in it at once.  A build that stops part-way is never
named and stays invisible.  Dates are published by one job at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.snapshots import Lake, parse_run_date

_PUBLISHED = "run_date date, version long, build string, event long"


class Build(Lake):
    """The tables of one build, written and read like those of any lake."""

    def __init__(self, spark: SparkSession, root: str, files_per_date: int | None = None):
        super().__init__(spark, root, files_per_date)
        self.build = f"b{uuid.uuid4().hex}"

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table, f"build={self.build}")


class VersionedLake:
    """Dated tables whose dates are published as a whole and keep their earlier versions."""

    def __init__(self, spark: SparkSession, root: str, files_per_date: int | None = None):
        self.spark, self.root, self.files_per_date = spark, root.rstrip("/"), files_per_date

    def new_build(self) -> Build:
        return Build(self.spark, self.root, self.files_per_date)

    def history(self) -> DataFrame:
        """Every publication: run date, version, build and the number of the event."""
        try:
            return self.spark.read.schema(_PUBLISHED).parquet(os.path.join(self.root, "_published"))
        except AnalysisException:
            return self.spark.createDataFrame([], _PUBLISHED)

    def _publish(self, rows: list[tuple]) -> None:
        last = self.history().agg(F.max("event")).first()[0] or 0
        if rows:
            table = self.spark.createDataFrame([(*row, last + 1) for row in rows], _PUBLISHED)
            table.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_published"))

    def publish(self, build: Build, dates: Iterable) -> None:
        """Make a finished build the next version of the given dates, all at once."""
        latest = {r.run_date: r.version for r in self.history().groupBy("run_date").agg(F.max("version").alias("version")).collect()}
        days = sorted({parse_run_date(d) for d in dates})
        self._publish([(day, latest.get(day, 0) + 1, build.build) for day in days])

    def restore(self, day, version: int) -> None:
        """Go back to an earlier version of a date; later versions stay readable by their number."""
        day = parse_run_date(day)
        found = self.history().filter((F.col("run_date") == F.lit(day)) & (F.col("version") == version)).first()
        if found is None:
            raise ValueError(f"{day} has no version {version}")
        self._publish([(day, version, found.build)])

    def versions(self, version: int | None = None) -> dict[dt.date, tuple[int, str]]:
        """Version and build of each published date: the current one, or the one asked for."""
        events = self.history() if version is None else self.history().filter(F.col("version") == version)
        chosen = events.groupBy("run_date").agg(F.max_by(F.struct("version", "build"), "event").alias("v")).collect()
        return {r.run_date: (r.v.version, r.v.build) for r in chosen}

    def row_counts(self, tables: dict[str, str]) -> DataFrame:
        """Rows of each table (name -> layer) per published date, now and in its first version.

        One row per date and table, also where it is empty: version, row_count, first_row_count.
        """
        now, first = self.versions(), self.versions(1)
        shown = [(day, version, build, first[day][1]) for day, (version, build) in sorted(now.items())]
        dates = self.spark.createDataFrame(shown, "run_date date, version long, build string, first_build string")
        builds = {build for _, _, *both in shown for build in both}
        counts = self.spark.createDataFrame([], "table_name string, run_date date, build string, n long")
        for name, layer in tables.items():
            base, paths = self._build_paths(layer, name, builds)
            try:
                # Folder names alone tell date and build, so no column of a file is looked at.
                rows = self.spark.read.option("basePath", base).schema("run_date date, build string").parquet(paths)
            except AnalysisException:
                continue
            found = rows.groupBy("run_date", "build").agg(F.count("*").alias("n"))
            counts = counts.unionByName(found.withColumn("table_name", F.lit(name)))
        names = F.explode(F.array(*[F.lit(name) for name in tables])).alias("table_name")
        earlier = counts.withColumnsRenamed({"build": "first_build", "n": "first_row_count"})
        per_date = dates.select("*", names).join(counts.withColumnRenamed("n", "row_count"), ["run_date", "table_name", "build"], "left")
        per_date = per_date.join(earlier, ["run_date", "table_name", "first_build"], "left").fillna(0, ["row_count", "first_row_count"])
        return per_date.select("run_date", "table_name", "version", "row_count", "first_row_count")

    def _build_paths(self, layer: str, table: str, builds: Iterable[str]) -> tuple[str, str]:
        """The folder of a table and a pattern for those of the given builds in it."""
        base = os.path.join(self.root, layer, table)
        return base, os.path.join(base, f"build={{{','.join(sorted(builds))}}}")

    def read(
        self, layer: str, table: str, dates: Iterable | None = None, version: int | None = None, of: dict | None = None
    ) -> DataFrame:
        """A table's published rows, of the current version of each date or of the one asked for.

        To read several tables in the same state while others publish, pass them one result of
        :meth:`versions` as ``of``.  A table without a row in any of the dates has only ``run_date``.
        """
        chosen = self.versions(version) if of is None else of
        if dates is not None:
            wanted = {parse_run_date(d) for d in dates}
            chosen = {day: v for day, v in chosen.items() if day in wanted}
        by_build: dict[str, list] = {}
        for day, (_, build) in chosen.items():
            by_build.setdefault(build, []).append(day)
        base, paths = self._build_paths(layer, table, by_build)
        nothing = self.spark.createDataFrame([], "run_date date")
        if not by_build:
            return nothing
        reader = self.spark.read.option("basePath", base).option("mergeSchema", True)
        try:
            rows = reader.parquet(paths)
        except AnalysisException:
            return nothing
        # Only partition columns are compared, so files of other dates and builds are not opened.
        shown = [(F.col("build") == build) & F.col("run_date").isin(days) for build, days in by_build.items()]
        return rows.filter(reduce(lambda a, b: a | b, shown)).drop("build")
