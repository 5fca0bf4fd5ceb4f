"""Bounded-memory frequency summaries (Misra-Gries) computed per partition.

Spark has sketches for distinct counts and quantiles but none for heavy hitters.  Each
partition keeps at most ``k`` weighted counters; decrementing by the (k+1)-th largest
count whenever the summary overflows bounds every undercount by total / (k + 1).  The
per-partition summaries (at most ``k`` rows each) are then merged with an ordinary
aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="float64")
    for pdf in batches:
        if pdf.empty:
            continue
        local = pdf.groupby("item")["weight"].sum()
        counters = counters.add(local, fill_value=0.0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    if len(counters):
        yield pd.DataFrame({"item": counters.index.astype("int64"), "weight": counters.values})


def heavy_hitter_candidates(df: DataFrame, item: str, weight: str, k: int) -> DataFrame:
    """Merged per-partition summaries: (item, estimate) with estimate >= true - total/(k+1)."""
    rows = df.select(F.col(item).cast("long").alias("item"), F.col(weight).cast("double").alias("weight"))
    summaries = rows.where(F.col("item").isNotNull()).mapInPandas(
        lambda it: _misra_gries(it, k), "item long, weight double"
    )
    return summaries.groupBy("item").agg(F.sum("weight").alias("estimate"))
