"""Keep one whole row per key, chosen by an explicit order.

Spark's ``dropDuplicates``, ``first`` and ``last`` do not promise which row survives, so
"first in file order" is always written as an aggregate ``min_by``/``max_by`` over the
file position.  The aggregate combines map-side before the shuffle, so a key that owns a
large share of the rows is reduced to one candidate per task before it is exchanged:
a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the smallest (or largest) ``order``.

    ``order`` is compared as a struct, left to right.  Rows whose order is null are never
    chosen.  The chosen row is taken whole, nulls included.
    """
    pick = F.max_by if largest else F.min_by
    row = F.struct(*[F.col(v) for v in values])
    return df.groupBy(*keys).agg(pick(row, F.struct(*order)).alias("_row")).select(*keys, "_row.*")
