"""Generic table operators: keep-one-row-per-key, key-value pivot, integrity joins."""

from shopstar.operators.dedup import pick_row
from shopstar.operators.integrity import (
    count_by_date,
    duplicate_key_rows,
    missing_foreign_keys,
    orphan_rows,
)
from shopstar.operators.pivot import pivot_latest

__all__ = [
    "count_by_date",
    "duplicate_key_rows",
    "missing_foreign_keys",
    "orphan_rows",
    "pick_row",
    "pivot_latest",
]
