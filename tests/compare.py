"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, repr(v)) for v in row)


def normalised_rows(rows) -> list[tuple]:
    """Rows sorted by a coarse (6 significant digit) key, values kept for a close comparison."""
    return sorted((tuple(_norm(v, 15) for v in row) for row in rows), key=lambda r: _key(tuple(_norm(v) for v in r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(actual: list[tuple], expected: list[tuple]) -> bool:
    return len(actual) == len(expected) and all(_close(a, e) for a, e in zip(actual, expected))


def assert_same(df: DataFrame, sql: str, data_dir: str, check_names: bool = True) -> int:
    """Assert the DataFrame and the statement give the same multiset of rows; return the count."""
    con = duckdb_for(data_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = normalised_rows(cur.fetchall())
    actual = normalised_rows(df.collect())
    if check_names:
        assert df.columns == expected_cols, f"columns differ: {df.columns} != {expected_cols}"
    if not rows_match(actual, expected):
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(
            f"rows differ: spark {len(actual)} vs sql {len(expected)}\n"
            f"only in sql: {missing}\nonly in spark: {extra}"
        )
    return len(actual)
