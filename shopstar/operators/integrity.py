"""Integrity operators: orphan rows, missing keys, repeated keys and rule counts.

Anti-joins are written directly (``left_anti``): a null foreign key never matches and is
therefore an orphan, which is the intended rule.  Join sides are never broadcast by hint;
adaptive execution turns a join into a broadcast only after measuring the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphan_rows(
    fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, by: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Fact rows whose key is null or absent from the dimension (matched within ``by``)."""
    dim_keys = dim.select(*[F.col(b).alias(f"_d_{b}") for b in by], F.col(dim_key).alias("_d_key"))
    cond = [fact[b] == dim_keys[f"_d_{b}"] for b in by] + [fact[fact_key] == dim_keys["_d_key"]]
    return fact.join(dim_keys, on=cond, how="left_anti")


def missing_foreign_keys(
    fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, by: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Distinct non-null fact keys (with ``by``) that have no dimension row."""
    keys = fact.where(F.col(fact_key).isNotNull()).select(*by, F.col(fact_key).alias("key_value")).distinct()
    dim_keys = dim.select(*by, F.col(dim_key).alias("key_value"))
    return keys.join(dim_keys, on=[*by, "key_value"], how="left_anti")


def duplicate_key_rows(df: DataFrame, key: str, by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Keys (nulls as one group) that occur on more than one row, with their row counts."""
    return (
        df.groupBy(*by, F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def count_by_date(df: DataFrame, checks: dict[str, Column], by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Long report: one row per ``by`` value and check name with the number of rows that fail.

    ``checks`` maps a label to a boolean Column that is true on a failing row.  All checks
    are counted in one aggregation pass; zero counts are kept.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, cond in enumerate(checks.values())]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("checked"), *aggs)
    pairs = ", ".join(f"'{label}', _c{i}" for i, label in enumerate(checks))
    return wide.select(
        *by, "checked", F.expr(f"stack({len(checks)}, {pairs}) as (rule, failing)")
    )
