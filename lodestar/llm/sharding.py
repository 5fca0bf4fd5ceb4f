"""Contiguous shards of near equal size, cut from global prefix sums.

Rows are laid out by the hash of their text, so copies of a text are neighbours and share a
shard.  Every partition sums its own bytes; the totals, one row per partition, turn those sums
into global offsets, and equal targets cut the row of bytes into shards.  A group of copies on a
cut moves to one side whole, unless it is too large for that to keep the sizes near equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.keys import default_partitions
from lodestar.session import materialize

TOLERANCE = 0.01  # share of a shard that may move to keep copies of a text together


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 1, 1 for a null text.  Shards 0 to ``shards`` - 1
    hold near equal bytes; ``slot`` counts a shard's rows from 0.  A single document larger than
    a target makes its shard larger, as documents are never cut.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copy"),
    )
    n = default_partitions(docs)
    laid = rows.repartitionByRange(n, "copy", "doc_id").sortWithinPartitions("copy", "doc_id")
    laid = materialize(laid.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))

    totals = sorted(tuple(r) for r in laid.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    ahead, size, count = [], 0, 0
    for part, part_size, part_count in totals:
        ahead.append((part, size, count))
        size, count = size + part_size, count + part_count
    offsets = docs.sparkSession.createDataFrame(ahead, "part long, bytes_ahead long, rows_ahead long")

    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = laid.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(F.broadcast(offsets), "part")
    middle = F.col("bytes_ahead") + F.col("before") + F.col("size") / 2
    target = max(size, 1) / shards
    placed = placed.select(
        "doc_id",
        "size",
        "text_crc32",
        "copy",
        (F.col("rows_ahead") + F.col("row").bitwiseAND(2**33 - 1)).alias("rank"),
        F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int").alias("natural"),
    )
    # At most one group of copies lies on each cut.
    cut = placed.groupBy("copy").agg(
        F.min("natural").alias("low"), F.max("natural").alias("high"), F.sum("size").alias("bytes")
    )
    moved = cut.where((F.col("low") < F.col("high")) & (F.col("bytes") <= TOLERANCE * target)).select("copy", "low")
    sharded = placed.join(F.broadcast(moved), "copy", "left").withColumn("shard", F.coalesce("low", "natural"))
    sharded = materialize(sharded.select("doc_id", "size", "text_crc32", "shard", "rank"))
    first = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )
