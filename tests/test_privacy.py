"""Erasing customers: every order of theirs is covered, and no copy of their data is left behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from shopstar.session import checkpoint_root, store, temporary_tables

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3)]


def test_temporary_tables_go_after_an_error(spark):
    kept = store(spark.range(3), "kept")
    before = set(os.listdir(checkpoint_root(spark)))
    with pytest.raises(RuntimeError), temporary_tables(spark):
        assert store(spark.range(2), "passing").count() == 2
        raise RuntimeError
    assert set(os.listdir(checkpoint_root(spark))) == before and kept.count() == 3
