"""Key-value to wide pivot where the latest non-null value of each key wins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    key_col: str,
    value_col: str | Mapping[str, str],
    order: Column,
    columns: Mapping[str, str],
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` and one column per entry of ``columns`` (raw key -> column name).

    Each column holds the value whose ``order`` is greatest among the rows of that key.
    ``value_col`` names the column of values, or one for each raw key; where they are numbers, and
    ``order`` is one too, rows are aggregated by hashing without a sort.  ``more`` holds further
    aggregates by name.
    Rows with a null value should be removed by the caller when nulls must not win.
    The pivot is a single aggregation of conditional ``max_by``s: one shuffle on ``keys``
    with a map-side partial aggregate, instead of ``pivot``'s two aggregation passes.
    Every requested column exists even when no row carries its key.
    """
    kept = df.where(F.col(key_col).isin(list(columns)))
    value_of = value_col if isinstance(value_col, Mapping) else dict.fromkeys(columns, value_col)
    aggs = [
        F.max_by(F.col(value_of[raw]), F.when(F.col(key_col) == raw, order)).alias(name)
        for raw, name in columns.items()
    ]
    return kept.groupBy(*keys).agg(*aggs, *[column.alias(name) for name, column in (more or {}).items()])


def latest_entries(
    df: DataFrame, keys: Sequence[str], key_col: str, value_col: str, order: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`pivot_latest`, but each column keeps its value together with its ``order`` fields.

    A column is a struct of the order fields and ``value``, so that later rows can be merged
    into the result with :func:`merge_entries`.
    """
    entry = F.struct(*order, F.col(value_col).alias("value"))
    aggs = [F.max(F.when(F.col(key_col) == raw, entry)).alias(name) for raw, name in columns.items()]
    return df.where(F.col(key_col).isin(list(columns))).groupBy(*keys).agg(*aggs)


def merge_entries(current: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two results of :func:`latest_entries`; the order of merges does not matter."""
    return current.unionByName(new).groupBy(*keys).agg(*[F.max(c).alias(c) for c in current.columns if c not in keys])
