"""Derived line measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(line_total, quantity) -> Column:
    """``line_total / quantity``, unrounded; null for a null or zero quantity (negatives divide)."""
    q = _col(quantity)
    return F.when(q != 0, F.try_divide(_col(line_total), q.cast("double")))


def total_with_tax(line_total, line_tax) -> Column:
    """Sum of the non-null ones of total and tax; null only when both are null."""
    t, x = _col(line_total), _col(line_tax)
    return F.coalesce(t + x, t, x)


# Exact money arithmetic: amounts are summed as decimals and converted to double once, so
# a total does not depend on the order in which partitions are combined.
MONEY = "decimal(38,10)"


def money(c) -> Column:
    """An amount as an exact decimal (for sums)."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of non-null amounts as a decimal; null when there are none."""
    return F.sum(money(c))


def as_double(c) -> Column:
    return _col(c).cast("double")
