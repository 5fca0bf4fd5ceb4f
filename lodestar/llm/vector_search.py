"""Nearest vectors by multi-index hashing.

Learned rotations turn each vector into a binary code whose Hamming distance follows the
Euclidean one.  A code is split into substrings, each with its own index.  Two codes within a
radius agree in some substring up to the radius divided by the number of substrings, so probing
each index that far retrieves every code within the radius; what is found is then ranked by
exact distances of the original vectors.

The rotations and the radius are learned from a bounded sample.  All rows are indexed, one block
of a partition at a time, and all queries search every block, in query blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 8_000  # vectors from which rotations and radius are learned
QUERY_BLOCK = 20_000  # queries that a task holds
INDEX_BLOCK = 65_536  # vectors in one index
CODES = 2  # rotations; each gives one bit per dimension
SUBSTRING = 16  # bits
_BIT_COUNT = np.array([bin(i).count("1") for i in range(1 << SUBSTRING)], np.uint8)


@dataclass(frozen=True)
class BinaryCoder:
    """Centre and rotations of the codes, and the Hamming radius to search."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.centre) @ self.rotations > 0
        spare = -bits.shape[1] % SUBSTRING
        bits = np.pad(bits, ((0, 0), (0, spare)))
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_coder(sample: np.ndarray, neighbours: int = 10, missed: float = 0.02, seed: int = 7) -> BinaryCoder:
    """Iterative quantisation: rotate until signs fit the vectors best, once per start.

    The radius is the Hamming distance within which all but ``missed`` of the sample's own
    nearest neighbours lie; in a larger table they lie closer.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(0)
    x = sample - centre
    size = x.shape[1]
    rotations = []
    for _ in range(CODES):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.sign(x @ turn).T @ x)
            turn = (left @ right).T
        rotations.append(turn)
    coder = BinaryCoder(centre, np.hstack(rotations), 0)
    codes = coder.encode(sample)
    gaps = []
    for i in rng.permutation(len(sample))[:400]:
        distance = np.square(sample - sample[i]).sum(1)
        near = np.argsort(distance)[1 : neighbours + 1]
        gaps += _BIT_COUNT[codes[near] ^ codes[i]].sum(1, dtype=int).tolist()
    return BinaryCoder(centre, coder.rotations, int(np.quantile(gaps, 1 - missed)) if gaps else size)


class SubstringIndex:
    """For each substring, the rows sorted by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.values = [np.unique(c[r], return_index=True) for c, r in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose whole code differs from ``code`` in at most ``radius`` bits."""
        reach = radius // len(code)
        found = np.zeros(len(self.codes), bool)
        for part, rows, (values, starts) in zip(code, self.rows, self.values, strict=True):
            near = np.flatnonzero(_BIT_COUNT[values ^ part] <= reach)
            ends = np.append(starts[1:], len(rows))
            width = ends[near] - starts[near]
            places = np.repeat(starts[near] - np.cumsum(width) + width, width) + np.arange(width.sum())
            found[rows[places]] = True
        rows = np.flatnonzero(found)
        return rows[_BIT_COUNT[self.codes[rows] ^ code].sum(1, dtype=int) <= radius]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared.

    Null vectors, vectors with a null or non-finite component and zero vectors take no part,
    nor do rows without an id or with another length than most.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound & some).select("vec_id", "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual[0] if usual else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank, vec_id and score.

    Both tables hold vec_id and embedding; a query's own row is no candidate.  ``score`` is the
    Euclidean distance in double precision; ties go to the smaller vec_id.  Where a block holds
    fewer than ``k`` codes within the radius, the radius grows there, so no query comes back
    with fewer rows than there are.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    total = rows.count()
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / max(total, 1)))
    sample = _matrix(rows.where(draw).select("embedding").toArrow()["embedding"])
    schema = "query_id long, vec_id long, score double"
    if len(sample) < 2:
        sample = _matrix(rows.limit(SAMPLE).select("embedding").toArrow()["embedding"])
    coder = learn_coder(sample, k) if len(sample) else None
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK * 1.1))
    out = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toArrow()
        ids, wanted = part["vec_id"].to_numpy().astype(np.int64), _matrix(part["embedding"])
        shared = vectors.sparkSession.sparkContext.broadcast((ids, wanted, coder.encode(wanted) if len(ids) else None))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, wanted, codes = shared.value
            for names, data in _index_blocks(batches):
                index = SubstringIndex(coder.encode(data))
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for i in range(len(ids)):
                    radius = coder.radius
                    while True:
                        near = index.within(codes[i], radius)
                        near = near[names[near] != ids[i]]
                        if len(near) >= k or radius >= codes.shape[1] * SUBSTRING:
                            break
                        radius += max(2, radius // 4)
                    score = np.sqrt(np.square(data[near] - wanted[i]).sum(1))
                    best = np.lexsort((names[near], score))[:k]
                    found.append((np.full(len(best), ids[i]), names[near][best], score[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)] if found else []
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        hits = rows.mapInArrow(searched, schema)
        out = hits if out is None else out.unionByName(hits)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a partition, gathered to blocks of at most about ``INDEX_BLOCK`` rows."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch["vec_id"].to_numpy(zero_copy_only=False).astype(np.int64), _matrix(batch["embedding"])))
            size += batch.num_rows
        if size >= INDEX_BLOCK:
            yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
