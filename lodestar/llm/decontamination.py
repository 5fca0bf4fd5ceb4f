"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a seed of five words are compared.  Karp-Rabin
hashes find the longest run of words that both hold; it is marked in both, and the search goes
on among unmarked words until no run of the least length is left.  The share of the item's words
that is marked is its coverage, which a reordered passage reaches as well as a straight copy.

Benchmark items are dealt into blocks of bounded size and every block meets all documents, so
the memory of a task does not grow with the benchmark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import mixed, values

SEED_WORDS = 5
LEAST_TILE = 3
COVERAGE = 0.8
BLOCK_CHARACTERS = 16_000_000  # of benchmark text that a task holds, on average
_WORDS = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit number per word, regardless of case and punctuation."""
    words = _WORDS.findall((text or "").lower())
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out, power, done = np.zeros(len(words) - size + 1, np.uint64), words, 0
    width = 1  # hashes of runs of 1, 2, 4, ... words combine to any size
    factor = _BASE
    while True:
        if size & width:
            out = out * factor + power[done : done + len(out)]
            done += width
        width *= 2
        if width > size:
            return mixed(out)
        power = power[: len(power) - width // 2] * factor + power[width // 2 :]
        factor = np.uint64(int(factor) ** 2 % 2**64)


def tile_coverage(document: np.ndarray, item: np.ndarray, least: int = LEAST_TILE) -> tuple[int, int]:
    """Words of ``item`` covered by greedy tiles from ``document``, and the number of tiles."""
    used, marked = np.zeros(len(document), bool), np.zeros(len(item), bool)
    tiles = 0

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of unmarked runs of ``size`` in the item, with those in the document that match."""

        def free(words: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hashes = window_hashes(words, size)
            sums = np.concatenate([[0], np.cumsum(taken)])
            places = np.flatnonzero(sums[size:] == sums[:-size]) if len(hashes) else np.zeros(0, int)
            return hashes[places], places

        ours, ours_at = free(item, marked)
        theirs, theirs_at = free(document, used)
        hit = np.isin(theirs, ours)
        return ours, ours_at, np.stack([theirs[hit].view(np.int64), theirs_at[hit]])

    edges = np.flatnonzero(np.diff(np.concatenate([[True], marked, [True]]).astype(np.int8)))
    longest = int((edges[1::2] - edges[::2]).max()) if len(edges) else 0
    while longest >= least:
        low, high = least - 1, longest
        found = common(high)
        if found[2].shape[1]:
            low = high
        while low < high:  # the longest size that still has a match
            middle = (low + high + 1) // 2
            if common(middle)[2].shape[1]:
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        ours, ours_at, matches = common(low)
        by_hash: dict[int, list[int]] = {}
        for h, at in matches.T.tolist():
            by_hash.setdefault(h, []).append(at)
        for h, at in zip(ours.view(np.int64).tolist(), ours_at.tolist(), strict=True):
            if marked[at : at + low].any():
                continue
            while by_hash.get(h):
                there = by_hash[h].pop()
                if not used[there : there + low].any():
                    used[there : there + low] = marked[at : at + low] = True
                    tiles += 1
                    break
        longest = low - 1 if not marked.all() else 0
    return int(marked.sum()), tiles


@dataclass(frozen=True)
class BenchmarkBlock:
    """Items of one block with an index from seed hashes to items."""

    ids: list
    items: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray

    @staticmethod
    def of(ids: list, texts: list[str | None]) -> BenchmarkBlock:
        items = [word_hashes(t) for t in texts]
        seeds = [window_hashes(w, min(SEED_WORDS, max(len(w), 1))) for w in items]
        owners = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        every = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        return BenchmarkBlock(ids, items, every[order], owners[order])

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple[int, int, int]]:
        """(item, covered words, tiles) of every item that the text covers far enough."""
        words = word_hashes(text)
        if not len(words) or not len(self.seeds):
            return
        sizes = {SEED_WORDS} | {len(w) for w in self.items if 0 < len(w) < SEED_WORDS}
        near: set[int] = set()
        for size in sizes:
            here = window_hashes(words, size)
            place = np.searchsorted(self.seeds, here)
            hits = np.unique(here[self.seeds[np.minimum(place, len(self.seeds) - 1)] == here])
            low, high = np.searchsorted(self.seeds, hits, "left"), np.searchsorted(self.seeds, hits, "right")
            for a, b in zip(low.tolist(), high.tolist(), strict=True):
                near.update(self.owners[a:b].tolist())
        for k in sorted(near):
            item = self.items[k]
            if np.isin(item, words).mean() >= coverage:
                covered, tiles = tile_coverage(words, item, min(LEAST_TILE, len(item)))
                if covered >= coverage * len(item):
                    yield k, covered, tiles


def benchmark_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> Iterator[BenchmarkBlock]:
    """Read the benchmark block by block; blocks are dealt by hash and hold ``block_characters`` on average."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_characters))
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = benchmark.where(F.col("text").isNotNull() & (dealt == k)).select("item_id", "text").toArrow()
        yield BenchmarkBlock.of(rows["item_id"].to_pylist(), rows["text"].to_pylist())


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs``: doc_id, text; ``benchmark``: item_id, text.  Returns doc_id, item_id, covered (words
    of the item found in the document), item_words and tiles.  Null texts, and items without
    words, match nothing; items shorter than a seed must occur whole.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, covered int, item_words int, tiles int"
    out = None
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                found = [
                    (i, k, covered, tiles)
                    for i, text in enumerate(values(batch["text"]))
                    for k, covered, tiles in block.matches(text, coverage)
                ]
                columns = [
                    batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([block.ids[f[1]] for f in found], pa.int64() if item_kind == "bigint" else None),
                    pa.array([f[2] for f in found], pa.int32()),
                    pa.array([len(block.items[f[1]]) for f in found], pa.int32()),
                    pa.array([f[3] for f in found], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "covered", "item_words", "tiles"])

        part = rows.mapInArrow(matched, schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [next(shared.value.matches(t, coverage), None) is None for t in values(batch["text"])]
                yield batch.filter(pa.array(kept, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
