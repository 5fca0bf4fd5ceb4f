"""Running sums along each key's own time, and over one order of all rows.

A key may hold a large share of all rows, so no step takes a whole key into one task: a key's rows
are summed month by month first, and only the months are put in order as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum

_MONTH = "__month"


def totals_before(events: DataFrame, key: str, at: str, sums: Sequence[str], latest: Sequence[str] = ()) -> DataFrame:
    """What each event's key had gathered before it: sums, and greatest values, over strictly earlier events.

    ``at`` is a timestamp; events at the same time don't see each other.  The columns ``sums`` are
    replaced by their earlier sums (0 without earlier events), and ``latest`` by their greatest
    earlier value (NULL without one).
    """
    rows = events.withColumn(_MONTH, F.date_trunc("month", at))
    monthly = rows.groupBy(key, _MONTH).agg(
        *[exact_sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest]
    )
    months = Window.partitionBy(key).orderBy(_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    ahead = monthly.select(
        key, _MONTH, *[exact_sum(c, months).alias(f"__{c}") for c in sums], *[F.max(c).over(months).alias(f"__{c}") for c in latest]
    )
    inside = Window.partitionBy(key, _MONTH).orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    found = rows.withColumns(
        {f"__in_{c}": exact_sum(c, inside) for c in sums} | {f"__in_{c}": F.max(c).over(inside) for c in latest}
    ).join(ahead, [key, _MONTH])
    return found.select(
        *[c for c in events.columns if c not in (*sums, *latest)],
        *[(F.coalesce(f"__{c}", zero) + F.coalesce(f"__in_{c}", zero)).alias(c) for c in sums],
        *[F.greatest(f"__{c}", f"__in_{c}").alias(c) for c in latest],
    )


def first_of_runs(sightings: DataFrame, key: str, at: str, state: str) -> DataFrame:
    """The rows that start a run: in time order, ``state`` differs from the one before (NULL equals NULL).

    ``sightings`` holds one row per key and time.
    """
    kept = sightings.withColumn(_MONTH, F.date_trunc("month", at))
    # Within each month first; what is left of a key is small, whatever its share of the rows.
    for by in ([key, _MONTH], [key]):
        order = Window.partitionBy(*by).orderBy(at)
        before = F.lag(F.struct(state)).over(order)
        kept = kept.withColumn("__before", before)
        kept = kept.where(F.col("__before").isNull() | ~F.col(f"__before.{state}").eqNullSafe(F.col(state)))
    return kept.select(*sightings.columns)
