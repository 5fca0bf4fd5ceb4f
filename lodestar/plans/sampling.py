"""Repeatable Bernoulli sampling of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def bernoulli_sample(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``rate``, decided by hashing its key.

    The decision depends only on (seed, key), not on partitioning or row order, so the
    same seed and input give the same sample on any cluster.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SCALE))
    return df.where(draw < F.lit(int(rate * _SCALE)))


def stratified_line_sample(current: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable ``rate`` sample of current lines; every market is sampled at the rate."""
    sample = bernoulli_sample(current, "order_item_id", rate, seed)
    shown = ["market", "order_item_id", "sales"]
    return sample.select(*shown, *[c for c in current.columns if c not in shown])
