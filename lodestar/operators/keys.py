"""Dense, repeatable surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task.  Instead the
members are range-partitioned on the full sort key and sorted within partitions; a
monotonically increasing id then records each row's (partition, position).  That layout
is materialised, because range bounds are sampled and must not change between the
count and the numbering.  Per-partition counts (one row per partition, a bounded table)
give each partition's offset, and key = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum
from lodestar.session import materialize

_MID = "__mid"
_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"
_AHEAD = "__ahead"


@dataclass(frozen=True)
class KeyedTable:
    """A materialised table with a dense key 1..rows."""

    df: DataFrame
    rows: int
    total: float = 0.0


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_dense_keys(
    members: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int | None = None,
    key_type: str = "int",
) -> KeyedTable:
    """Number distinct ``members`` 1..N ascending by ``order_by`` (NULLs first).

    ``order_by`` must make the order total (e.g. all member attributes), which makes the
    numbering repeatable.  Returns the keyed members (key first) and N.  More than 2**31 members
    need the key type ``long``.
    """
    return _numbered(members, key, order_by, partitions, key_type)


def rank_with_total(df: DataFrame, rank: str, order_by: Sequence[str], amount: str, total: str) -> KeyedTable:
    """Number the rows like ``assign_dense_keys`` and add the running ``total`` of ``amount`` up to each row.

    Sums run within the partitions; their offsets come from one sum per partition.  The table's own
    ``total`` is the sum over all rows.
    """
    return _numbered(df, rank, order_by, None, "int", amount, total)


def _numbered(
    members: DataFrame,
    key: str,
    order_by: Sequence[str],
    partitions: int | None,
    key_type: str,
    amount: str | None = None,
    running: str | None = None,
) -> KeyedTable:
    n = partitions or default_partitions(members)
    laid_out = materialize(
        members.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    located = laid_out.select(
        "*",
        F.shiftright(F.col(_MID), 33).alias(_PART),
        F.col(_MID).bitwiseAND(F.lit((1 << 33) - 1)).alias(_POS),
    )
    # One row per partition, a table bounded by the partition count: read it to the
    # driver and turn it into running offsets there.
    added = exact_sum(amount) if amount else F.lit(0.0)
    counts = sorted(
        (int(r[0]), int(r[1]), r[2] or 0.0)
        for r in located.groupBy(_PART).agg(F.count(F.lit(1)), added).collect()
    )
    offsets, total, ahead = [], 0, 0.0
    for part, n, amounts in counts:
        offsets.append((part, total, ahead))
        total += n
        ahead += amounts
    spark = members.sparkSession
    offset_df = spark.createDataFrame(offsets, f"{_PART} long, {_OFFSET} long, {_AHEAD} double")
    sums = []
    if amount:
        upto = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        located = located.withColumn(running, F.coalesce(exact_sum(amount, upto), F.lit(0.0)))
        sums = [(F.col(running) + F.col(_AHEAD)).alias(running)]
    keyed = located.join(F.broadcast(offset_df), _PART).select(
        (F.col(_OFFSET) + F.col(_POS) + 1).cast(key_type).alias(key),
        *[F.col(c) for c in members.columns],
        *sums,
    )
    return KeyedTable(keyed, total, ahead)
