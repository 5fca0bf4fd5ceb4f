"""List ranking: sums over everything ahead of each element of a linked list.

The list is spread over the cluster, and an element knows only the next one.  Each step joins the
elements that meet in a task into chains, and goes on with one element per chain: first neighbours
by place, then pairs that a coin brings together, which shrinks any list by a constant share.  Once
the chains fit into one step, they become one, and the sums are handed back down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize

STEP = 1 << 20  # elements that one step of a task joins into chains


def _steps(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if rows and rows + batch.num_rows > size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
        held.append(batch)
        rows += batch.num_rows
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def join_chains(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element the place of its chain's head, the sums ahead of it there, and whether its next is here."""
    order = np.argsort(ids)
    after = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    here = ids[after] == following
    head = np.arange(len(ids))
    head[after[here]] = np.flatnonzero(here)
    ahead = np.where((head != np.arange(len(ids)))[:, None], weights[head], 0)
    while True:
        farther = head[head]
        if np.array_equal(farther, head):
            return head, ahead, here
        ahead += ahead[head]
        head = farther


def sums_ahead(elements: DataFrame, sums: list[str], step: int = STEP) -> DataFrame:
    """``id`` and, for every column of ``sums``, its sum over all elements ahead in the list.

    ``elements``: id (not negative), next (null at the end), place (elements close by place are often
    close in the list) and the integer columns ``sums``.  No two elements share an id or a next one.
    """
    totals = [f"total_{c}" for c in sums]

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _steps(batches, step):
            ids, following = table["id"].to_numpy(), table["next"].fill_null(-1).to_numpy()
            weights = np.stack([table[c].to_numpy() for c in sums], 1)
            head, ahead, here = join_chains(ids, following, weights)
            ends = np.flatnonzero(~here)
            beyond, whole = np.full(len(ids), -1), np.zeros_like(ahead)
            beyond[head[ends]] = following[ends]
            whole[head[ends]] = ahead[ends] + weights[ends]
            columns = [pa.array(ids), pa.array(ids[head]), table["place"].combine_chunks(), pa.array(beyond, mask=beyond < 0)]
            sides = [pa.array(np.ascontiguousarray(c)) for c in (*ahead.T, *whole.T)]
            yield pa.RecordBatch.from_arrays([*columns, *sides], ["id", "head", "place", "next", *sums, *totals])

    schema = ", ".join(f"{c} long" for c in ("id", "head", "place", "next", *sums, *totals))
    rows = elements.select("id", "next", "place", *sums).repartitionByRange("place").sortWithinPartitions("place")
    levels: list[DataFrame] = []
    last = False
    while True:
        levels.append(materialize(rows.mapInArrow(chained, schema)))
        heads = levels[-1].where("id = head").select("id", "next", "place", *[F.col(t).alias(c) for t, c in zip(totals, sums, strict=True)])
        left = heads.count()
        if last or left <= 1:
            break
        last = left <= step
        if last:
            rows = heads.repartition(1)
        else:
            salt = F.lit(len(levels))
            moves = (F.xxhash64("id", salt) % 2 != 0) & (F.xxhash64("next", salt) % 2 == 0) & F.col("next").isNotNull()
            meeting = F.when(moves, F.col("next")).otherwise(F.col("id"))
            rows = heads.withColumn("meeting", meeting).repartition("meeting").sortWithinPartitions("meeting").drop("meeting")
    found = levels[-1].select("id", *sums)
    for level in reversed(levels[:-1]):
        above = found.select(F.col("id").alias("head"), *[F.col(c).alias(f"above_{c}") for c in sums])
        found = level.join(above, "head").select("id", *[(F.col(c) + F.col(f"above_{c}")).alias(c) for c in sums])
    return found
