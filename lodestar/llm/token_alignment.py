"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both token rows of a document are laid over its bytes.  Where an A token and a B token end together,
the two are linked, and the document falls into groups there.  How often a pair is linked in the
whole corpus, and which partner is the usual one of a B token, comes from counting outside memory:

1. Each task collects (pair, document) records and, whenever enough are held, writes them as sorted
   runs, one per radix part of the B tokens, compressed with zstd.
2. A heap merges the runs of a part.  Equal pairs meet there and are added up; as B leads the order,
   the highest count of a B token is known once its last partner has passed.
3. The counted pairs meet every run again in the same order, and each document gets its share.

A pair stands in a run once, however many documents hold it, so frequent tokens load no single task.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.packing import encode, word_encoding
from lodestar.llm.shingles import values
from lodestar.session import materialize

PARTS = 32  # radix parts of the B tokens
RUN_LINKS = 2_000_000  # links that a task holds before it writes them out
FAN_IN = 256  # runs merged at once
_PAIRS = ("<i8", "<i8")  # pair, links
_USES = ("<u4", "<u4", "<u4", "<i8")  # documents of each pair; then document and links for each; rows of the documents
_COUNTED = ("<i8", "<i8", "?")  # pair, links in the corpus, whether no other partner has more


def _packed(arrays: Iterable[np.ndarray], kinds: tuple[str, ...]) -> bytes:
    parts = [np.ascontiguousarray(a, k).tobytes() for a, k in zip(arrays, kinds, strict=True)]
    sizes = np.array([len(p) for p in parts], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(parts))


def _unpacked(data: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(data)
    ends = np.cumsum([8 * len(kinds), *np.frombuffer(data, "<i8", len(kinds))]).tolist()
    return [np.frombuffer(data[a:b], k) for a, b, k in zip(ends, ends[1:], kinds, strict=False)]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that every piece of a model with byte fallback stands for."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the A and B tokens that end together; both rows of ends ascend and end alike."""
    at = np.searchsorted(b_ends, a_ends)
    together = np.flatnonzero(b_ends[at] == a_ends)
    return together, at[together]


class _Groups:
    """Writes the groups of a document as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, a_size: int, b_size: int):
        a, b = ([str(i).encode() for i in range(n)] for n in (a_size, b_size))
        self.signs = [i + end for i in a for end in (b",", b"|")] + [i + end for i in b for end in (b",", b";")]
        self.a_size = a_size

    def text(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        codes = np.concatenate([2 * a, 2 * (self.a_size + b)])
        codes[a_last] += 1
        codes[len(a) + b_last] += 1
        n = np.arange(len(a_last))
        turn = [np.repeat(2 * n + side, np.diff(last, prepend=-1)) for side, last in enumerate((a_last, b_last))]
        order = np.argsort(np.concatenate(turn), kind="stable")
        return b"".join(map(self.signs.__getitem__, codes[order].tolist()))[:-1]


def _runs(pairs: list[np.ndarray], rows: list[int]) -> Iterator[tuple[int, bytes, bytes]]:
    """The links of some documents as one sorted run for each radix part."""
    if not pairs:
        return
    pair = np.concatenate(pairs)
    doc = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], doc[order]
    new_pair = np.diff(pair, prepend=-1) != 0
    use = np.flatnonzero(new_pair | (np.diff(doc, prepend=-1) != 0))
    links = np.diff(use, append=len(pair))
    doc, first = doc[use], np.flatnonzero(new_pair[use])
    pair, holders = pair[use][first], np.diff(first, append=len(use))
    totals = np.add.reduceat(links, first)
    part = pair >> 48
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
        low, high = first[start], first[end] if end < len(first) else len(use)
        held, at = np.unique(doc[low:high], return_inverse=True)
        uses = _packed([holders[start:end], at, links[low:high], np.array(rows)[held]], _USES)
        yield int(part[start]), _packed([pair[start:end], totals[start:end]], _PAIRS), uses


def _aligned(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Rows of two kinds: what each document says by itself, and runs of its links (with a ``part``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    broadcast = docs.sparkSession.sparkContext.broadcast((ranks, model))  # as large as the vocabularies
    # Numbers and strings only, so that the id's Arrow type follows from its name.
    ids = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    numbers = [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups")]
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", ids), *numbers, ("groups_sha256", pa.string()), ("part", pa.int32()), ("pairs", pa.binary()), ("uses", pa.binary())]
    )
    about, run = list(schema)[2:6], list(schema)[6:]

    def filled(rows: list[tuple], fields: list[pa.Field]) -> list[pa.Array]:
        columns = list(zip(*rows, strict=True)) or [()] * len(fields)
        return [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = broadcast.value
        encoding, pieces = word_encoding(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        b_bytes = piece_bytes(pieces)
        a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        b_sizes = np.array([len(t) for t in b_bytes])
        groups = _Groups(len(a_sizes), len(b_sizes))
        row = TaskContext.get().partitionId() << 33
        pairs: list[np.ndarray] = []
        rows: list[int] = []
        held = 0

        def written() -> pa.RecordBatch:
            runs = list(_runs(pairs, rows))
            empty = [pa.nulls(len(runs), f.type) for f in list(schema)[:6]]
            return pa.RecordBatch.from_arrays([*empty, *filled(runs, run)], schema=schema)

        for batch in batches:
            found = []
            first = row
            for text in values(batch["text"]):
                a = np.array(encode(encoding, " " + text) if text else [], np.int64)
                b = np.array(pieces.encode(text) if text else [], np.int64)
                if text and b"".join(map(b_bytes.__getitem__, b.tolist())) == b" " + text.encode():
                    a_last, b_last = align(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
                    digest = hashlib.sha256(groups.text(a, b, a_last, b_last)).hexdigest()
                    found.append((len(a), len(b), len(a_last), digest))
                    second = b[b_last]
                    pairs.append((second % PARTS) << 48 | second << 24 | a[a_last])
                    rows.append(row)
                    held += len(a_last)
                else:
                    found.append((0, 0, 0, ""))
                row += 1
                if held >= RUN_LINKS:
                    yield written()
                    pairs.clear()
                    rows.clear()
                    held = 0
            runs = [pa.nulls(len(found), f.type) for f in run]
            yield pa.RecordBatch.from_arrays([pa.array(range(first, row), pa.int64()), batch["doc_id"], *filled(found, about), *runs], schema=schema)
        if held:
            yield written()

    out = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, part int, pairs binary, uses binary"
    return docs.select("doc_id", "text").mapInArrow(aligned, out)


def _by_second(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    pair, links = _unpacked(run, _PAIRS)
    second = pair >> 24
    starts = np.flatnonzero(np.diff(second, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pair)], strict=True):
        yield int(second[start]), pair[start:end], links[start:end]


def merge_runs(runs: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs; for one B token after the other, its pairs and their links."""
    for _, parts in groupby(heapq.merge(*map(_by_second, runs), key=itemgetter(0)), itemgetter(0)):
        _, pair, links = zip(*parts, strict=True)
        pair, links = np.concatenate(pair), np.concatenate(links)
        order = np.argsort(pair, kind="stable")
        pair, links = pair[order], links[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        yield pair[starts], np.add.reduceat(links, starts)


def _counted(runs: DataFrame, most: int, fan_in: int) -> DataFrame:
    """(part, counted): all pairs of each part with their links in the corpus; ``most`` runs a part."""

    def merging(last: bool):
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (r for b in batches for r in zip(b["part"].to_pylist(), b["bunch"].to_pylist(), values(b["pairs"]), strict=True))
            for (part, _), group in groupby(rows, itemgetter(0, 1)):
                found = list(merge_runs(r[2] for r in group))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                if last:
                    columns.append(np.concatenate([links == links.max() for _, links in found]))
                run = _packed(columns, _COUNTED if last else _PAIRS)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([run])], ["part", "pairs"])

        return merged

    level = runs.select("part", "pairs")
    while True:
        bunches = -(-most // fan_in)
        dealt = level.withColumn("bunch", F.pmod(F.xxhash64("pairs"), F.lit(bunches)))
        level = dealt.repartition("part", "bunch").sortWithinPartitions("part", "bunch").mapInArrow(merging(bunches == 1), "part int, pairs binary")
        if bunches == 1:
            return level.withColumnRenamed("pairs", "counted")
        most = bunches


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run, what the corpus counts of its pairs add to each document."""
    for batch in batches:
        for run, uses, counted in zip(*(values(batch[c]) for c in ("pairs", "uses", "counted")), strict=True):
            pair, _ = _unpacked(run, _PAIRS)
            holders, doc, links, rows = _unpacked(uses, _USES)
            known, total, best = _unpacked(counted, _COUNTED)
            at = np.repeat(np.searchsorted(known, pair), holders)
            sums = np.zeros((2, len(rows)), np.int64)
            np.add.at(sums[0], doc, links * total[at])
            np.add.at(sums[1], doc, links * best[at])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums[0]), pa.array(sums[1])], ["row", "count_sum", "n_best"])


def align_tokenizers(docs: DataFrame, ranks: dict[bytes, int], model: bytes, fan_in: int = FAN_IN) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``docs``: doc_id and text; ``ranks``: a byte-level BPE vocabulary (A); ``model``: a sentencepiece
    model with byte fallback (B).  A reads a space before the text, as B adds one itself.  Returns one row
    per input row: doc_id, n_a, n_b, n_groups, n_links, n_best (links that are as frequent in the corpus as any of
    their B token), count_sum (the corpus counts of all links) and groups_sha256 (of the groups' ids).

    Null and empty texts, and texts that B changes, have no tokens: zeros and an empty digest.  Rows
    that repeat an id are each aligned.  A text of any length is read as a whole.
    """
    rows = materialize(_aligned(docs, ranks, model))
    runs = rows.where("part IS NOT NULL").select("part", "pairs", "uses")
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    # A part has as many runs as the corpus has texts to fill them: several tasks share them.
    shares = -(-most // 16)
    counted = materialize(_counted(runs, most, fan_in)).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    runs = runs.withColumn("share", F.pmod(F.xxhash64("pairs"), F.lit(shares)).cast("int"))
    sums = runs.join(counted, ["part", "share"]).select("pairs", "uses", "counted").mapInArrow(_shares, "row long, count_sum long, n_best long")
    sums = sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    zero = F.lit(0).cast("long")
    return (
        rows.where("part IS NULL")
        .join(sums, "row", "left")
        .select(
            "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
            F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
        )
    )
