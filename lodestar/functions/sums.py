"""Sums of money that do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Amounts below this are summed as decimals.
EXACT_LIMIT = 1e27


def exact_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Order-independent sum of a 5-decimal measure (decimal sum, returned as double).

    Amounts too large for an exact decimal are added as doubles instead.  With a ``window``
    the sum runs over it.
    """
    col = F.col(c) if isinstance(c, str) else c
    fits = F.abs(col) < EXACT_LIMIT
    exact = F.sum(F.when(fits, col).cast("decimal(33,5)"))
    beyond = F.sum(F.when(~fits, col.cast("double")))
    if window is not None:
        exact, beyond = exact.over(window), beyond.over(window)
    exact = exact.cast("double")
    return F.when(beyond.isNull(), exact).otherwise(beyond + F.coalesce(exact, F.lit(0.0)))
