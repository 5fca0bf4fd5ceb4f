"""Packing: put all documents' tokens in one row and cut it into sequences of equal length.

The first pass tokenizes each partition once and stores the tokens with their offsets within
the partition.  Partition totals, one number each, give global offsets; the second pass cuts at
fixed windows.  Every piece records its document, where it starts there, and its place in its
sequence, so boundaries stay known.  Only the last sequence can be shorter than the others.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import values
from lodestar.session import materialize

# How byte-level BPE splits a text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BATCH_TOKENS = 1_000_000
# White space as in the pattern above, in runs too long to be matched there.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def word_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE vocabulary; no string in a text is special."""
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, whatever it holds.

    The pattern gives a run of white space to one word, but for the last sign if more text follows.
    Very long runs are cut out that way here, as matching them would overflow the stack.
    """
    if len(text) < 100_000:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    at = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end_id: int = 0) -> DataFrame:
    """Each document's token ids with ``end_id`` behind them, stored once with running offsets.

    Returns (doc_id, part, before, n, ids): ``before`` counts the partition's tokens ahead of the
    document, ``ids`` are little-endian 32-bit numbers.  A null text has no tokens but the end.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = word_encoding(broadcast.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), values(batch["text"]), strict=True):
                ids = encode(encoding, text) if text else []
                ids.append(end_id)
                rows.append((doc_id, part, before, len(ids), np.array(ids, "<u4").tobytes()))
                before += len(ids)
                held += len(ids)
                if held > _BATCH_TOKENS:
                    yield _record_batch(rows, schema)
                    rows, held = [], 0
            yield _record_batch(rows, schema)

    rows = docs.select("doc_id", "text")
    names = ["doc_id", "part", "before", "n", "ids"]
    kind = pa.int64() if rows.schema["doc_id"].dataType.simpleString() == "bigint" else pa.string()
    schema = pa.schema(zip(names, [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary()], strict=True))
    if kind == pa.string():
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    spark_kind = "long" if kind == pa.int64() else "string"
    return materialize(rows.mapInArrow(tokenized, f"doc_id {spark_kind}, part int, before long, n long, ids binary"))


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def cut_pieces(tokens: DataFrame, length: int = 1024) -> DataFrame:
    """Cut the tokenized documents, taken as one row of tokens, at multiples of ``length``.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids,
    doc_tokens, sequence_id and offset (within the sequence).
    """
    totals = sorted(tuple(r) for r in tokens.groupBy("part").agg(F.sum("n")).collect())
    ahead, running = [], 0
    for part, n in totals:
        ahead.append((part, running))
        running += n
    offsets = tokens.sparkSession.createDataFrame(ahead, "part int, ahead long")
    first = F.col("ahead") + F.col("before")
    placed = tokens.join(F.broadcast(offsets), "part").select("doc_id", "n", "ids", first.alias("first"))

    def piece(sequence):
        low = F.greatest(F.col("first"), sequence * length)
        size = F.least(F.col("first") + F.col("n"), (sequence + 1) * length) - low
        start = low - F.col("first")
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (low - sequence * length).alias("offset"),
        )

    def window(token):
        return ((token - token % length) / length).cast("long")

    sequences = F.sequence(window(F.col("first")), window(F.col("first") + F.col("n") - 1))
    cut = placed.select("doc_id", F.col("n").alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("p"))
    return cut.select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole sequences: sequence_id, doc_ids, starts, offsets and token_ids, in order.

    A sequence never holds more tokens than its length, so no group grows with the input.
    """
    part = F.struct("offset", "doc_id", "start", "ids")
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(p), "<u4").astype("i4") for p in batch["ids"].to_pylist()]
            kept = [batch[c] for c in ("sequence_id", "doc_ids", "starts", "offsets")]
            names = ["sequence_id", "doc_ids", "starts", "offsets", "token_ids"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32()))], names)

    listed = rows.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.start").alias("starts"),
        F.col("parts.offset").alias("offsets"),
        F.col("parts.ids").alias("ids"),
    )
    kind = pieces.schema["doc_id"].dataType.simpleString()
    out = f"sequence_id long, doc_ids array<{kind}>, starts array<long>, offsets array<long>, token_ids array<int>"
    return listed.mapInArrow(joined, out)
