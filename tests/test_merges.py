"""Current tables merged one day at a time equal those built from all days at once."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from shopstar.plans import current, customers, silver
from shopstar.tables import Feeds
from tests.compare import normalised_rows


def by_waves(df, waves: int = 3):
    """The days of a feed in a few waves, oldest first."""
    days = sorted(r[0] for r in df.select("run_date").distinct().collect())
    size = -(-len(days) // waves)
    return [df.where(F.col("run_date").isin(days[i : i + size])) for i in range(0, len(days), size)]


@pytest.mark.parametrize(
    "feed,merge",
    [
        (lambda f: f.staff, current.merge_order_snapshot),
        (lambda f: f.items, current.merge_lines),
        (lambda f: f.meta, current.merge_line_meta),
        (lambda f: f.order_meta, customers.merge_order_details),
        (lambda f: silver.silver_posts(f.posts), current.merge_status_history),
    ],
    ids=["orders", "lines", "line_meta", "order_details", "status_history"],
)
def test_merging_days_in_turn_equals_one_build(spark, odd_dir, feed, merge):
    rows = feed(Feeds(spark, odd_dir))
    waves = by_waves(rows)
    merged = reduce(merge, waves, None)
    expected = normalised_rows(merge(None, rows).collect())
    assert normalised_rows(merged.collect()) == expected
    assert normalised_rows(merge(merged, waves[-1]).collect()) == expected  # a repeated day changes nothing
