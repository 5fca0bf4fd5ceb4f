"""Read named Parquet tables from a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables; pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a thin input over the cluster's cores when it arrives in too few splits.

    A large input already has many more splits than cores and is returned unchanged, so
    no shuffle is added at scale; a small file with one row group would otherwise be
    parsed by a single task.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # Hash on the scan position: even and repeatable, with no sort before the shuffle.
    return df.repartition(target, F.monotonically_increasing_id())
