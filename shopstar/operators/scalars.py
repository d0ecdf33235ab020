"""Attach global figures (one-row aggregates) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_global(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars``, a global aggregate with exactly one row, to each row.

    Both sides get the same constant key and the one-row side is broadcast, so the join is
    a hash join that neither shuffles ``df`` nor multiplies its rows.
    """
    key = "_global_key"
    one = F.broadcast(scalars.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(one, key).drop(key)
