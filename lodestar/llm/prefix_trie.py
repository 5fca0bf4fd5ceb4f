"""Prefix trie of conversations: which openings they share, and what storing each once would save.

Every distinct sequence of first turns is a node, found by a running digest of the turns.  Brothers
get numbers in a row, so that each node knows its next brother without gathering a family in one
task.  The Euler tour enters and leaves every node once; ranking that list gives each arc its position and
the sums of leaves and savings ahead of it, and what lies between a node's two arcs is its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.list_ranking import STEP, sums_ahead
from lodestar.llm.shingles import values
from lodestar.operators.keys import assign_dense_keys
from lodestar.session import materialize

_ROWS = 100_000
_BLOCK = 14  # a parent meets its children in blocks of 2**14
_IDS = 16  # conversation ids are listed in blocks of 2**16
_NOTHING = hashlib.sha256(b"").hexdigest()


def _openings(conversations: DataFrame) -> DataFrame:
    """Every opening of every conversation: digests of it and of the one before, and its last text's size."""
    names = ["conv_id", "depth", "key", "parent", "size", "ends"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), values(batch["turns"]), strict=True):
                turns = turns or []
                key, parent, size = b"", None, 0
                for depth in range(len(turns) + 1):
                    if depth:
                        turn = turns[depth - 1] or {}
                        role, text = ((turn.get(c) or "").encode() for c in ("role", "text"))
                        parent, size = key, len(text)
                        digest = hashlib.blake2b(key, digest_size=16)
                        digest.update(len(role).to_bytes(8, "little") + role)
                        digest.update(text)
                        key = digest.digest()
                    rows.append((conv_id, depth, key, parent, size, depth == len(turns)))
                    if len(rows) >= _ROWS:
                        yield flushed()
        yield flushed()

    rows = conversations.select(F.col("conv_id").cast("long"), "turns")
    return rows.mapInArrow(opened, "conv_id long, depth long, key binary, parent binary, size long, ends boolean")


def _members_that_end(openings: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the ascending ids of the conversations that end at a node."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, i) for b in batches for k, i in zip(b["key"].to_pylist(), values(b["ids"]), strict=True))
        keys, digests = [], []
        for key, group in groupby(rows, lambda r: r[0]):
            digest, before = hashlib.sha256(), b""
            for _, ids in group:
                digest.update(before + ids.encode())
                before = b","
            keys.append(key)
            digests.append(digest.hexdigest())
            if len(keys) >= _ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests)], ["key", "ends_sha256"])
                keys, digests = [], []
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])

    block = F.shiftright("conv_id", _IDS).alias("block")
    ids = F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids")
    listed = openings.where("ends AND conv_id IS NOT NULL").groupBy("key", block).agg(ids)
    return listed.repartition("key").sortWithinPartitions("key", "block").mapInArrow(hashed, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, step: int = STEP) -> DataFrame:
    """One row per node of the trie of conversations.

    ``conversations``: conv_id (integer) and turns, an array of (role, text) in order; nulls there
    count as empty.  Returns conv_id (the node's smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (both over the subtree; a node saves its last text's UTF-8
    bytes for every member but one), ends_sha256 (over the ids that end here, ascending, with commas
    between) and the tour's positions ``entered`` and ``left``.

    The root has no text and holds all conversations, also those without turns.  Rows that repeat an
    id count as further members, whose id is listed once.  A conversation without an id counts, but is
    never listed.  No conversations give no nodes.  ``step`` bounds what one task ranks at a time.
    """
    openings = materialize(_openings(conversations))
    grouped = openings.groupBy("key", "parent", "depth", "size").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    parts = conversations.sparkSession.sparkContext.defaultParallelism + openings.count() // STEP
    nodes = assign_dense_keys(grouped, "node", ["parent", "conv_id", "key"], parts, "long").df

    families = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key"))
    families = families.agg(F.min("node").alias("first"), F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(families, "key", "left"))
    last = F.col("first") + F.col("n_children") - 1
    blocks = F.explode(F.sequence(F.shiftright("first", _BLOCK), F.shiftright(last, _BLOCK))).alias("block")
    parents = nodes.where("first IS NOT NULL").select(
        F.col("key").alias("parent"), F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"), last.alias("youngest"), blocks
    )
    nodes = nodes.withColumn("block", F.shiftright("node", _BLOCK)).join(parents, ["parent", "block"], "left")
    nodes = materialize(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).drop("parent", "block"))

    node = F.col("node")
    saved = (F.col("n_convs") - 1) * F.col("size")
    none = F.lit(0).cast("long")

    def arc(number, following, leaves, saves):
        columns = {"id": number, "next": following, "steps": F.lit(1).cast("long"), "leaves": leaves, "saved": saves}
        return F.struct(*[c.alias(name) for name, c in columns.items()])

    enter = arc(2 * node, F.coalesce(2 * F.col("first"), 2 * node + 1), F.col("n_children").eqNullSafe(0).cast("long"), saved)
    after = F.when(node < F.col("youngest"), 2 * node + 2).otherwise(2 * F.col("parent_node") + 1)
    arcs = nodes.select(F.coalesce("conv_id", none).alias("place"), F.explode(F.array(enter, arc(2 * node + 1, after, none, none))).alias("a"))
    ahead = sums_ahead(arcs.select("place", "a.*"), ["steps", "leaves", "saved"], step)
    between = ahead.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.min("steps").alias("entered"),
        F.max("steps").alias("left"),
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"),
        (F.max("saved") - F.min("saved")).alias("saved_tokens"),
    )
    return (
        nodes.join(between, "node")
        .join(_members_that_end(openings), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"), "entered", "left",
        )
    )
