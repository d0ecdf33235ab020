"""How much the form of each export column changes from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.text import WHITESPACE_RUN

#: Runs of letters and white space, mixed or not.
WORDS = r"[\p{L}" + WHITESPACE_RUN[1:]


def value_form(value: Column) -> Column:
    """The shape of a value: words become ``a`` and numbers ``9``; null stays null."""
    return F.regexp_replace(F.regexp_replace(value.cast("string"), WORDS, "a"), "[0-9]+", "9")


def column_drift(feed: DataFrame) -> DataFrame:
    """One row per column and run date: rows, nulls and ``drift`` against all earlier dates.

    Drift is the share of the day's rows whose form is commoner than before: 0 for the same mix of
    forms, 1 if none occurred earlier, null on the first date.  Values are counted by form before
    they are shuffled, so what follows grows with the number of different forms, not of rows.
    """
    columns = [c for c in feed.columns if c not in ("run_date", "line_no")]
    forms = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value_form(F.col(c)).alias("form")) for c in columns]))
    counts = feed.select("run_date", forms.alias("v")).groupBy("run_date", "v.column_name", "v.form").agg(F.count("*").alias("n"))
    # One row per calendar day, so a window over all of them is small.
    days = feed.groupBy("run_date").agg(F.count("*").alias("rows")).withColumn(
        "rows_before", F.sum("rows").over(Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
    )
    earlier = Window.partitionBy("column_name", "form").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(days, "run_date")
    number = lambda name: F.col(name).cast("double")
    gain = number("n") * number("rows_before") - number("n_before") * number("rows")
    # Both mixes add up to 1, so the gains equal half of all absolute differences.
    return seen.groupBy("column_name", "run_date").agg(
        F.first("rows").alias("rows"),
        F.sum(F.when(F.col("form").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        (F.sum(F.when(gain > 0, gain).when(gain <= 0, 0.0)) / F.first(number("rows") * number("rows_before"))).alias("drift"),
    )


def feed_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_drift` of several feeds, by name."""
    found = None
    for name, feed in feeds.items():
        one = column_drift(feed).select(F.lit(name).alias("feed"), "*")
        found = one if found is None else found.unionByName(one)
    return found
