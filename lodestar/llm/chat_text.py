"""Chat texts from reply trees: the best branches of every tree, each written as one conversation.

Messages know only what they reply to.  Joining the table with itself doubles the reach of every
message's link upwards until it meets the root; the sums gathered on the way score each branch from
root to leaf.  The links of every round then list the messages of the chosen branches.

In the text, markers show where a turn starts and ends.  Where a message itself holds a control
string, a backslash behind its first sign makes it ordinary text, and reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.shingles import values
from lodestar.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
# What tokenizers of common chat models read as one special token.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_SIGNS = "".join(re.escape(s) for s in sorted({c[0] for c in CONTROLS}))
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"([{_SIGNS}]\\*)({_REST})")
_ESCAPED = re.compile(rf"([{_SIGNS}]\\*)\\({_REST})")


def escape(text: str) -> str:
    """The text with no control string left; ``unescape`` gives the text back."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: Iterable[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans of it that hold what the role ``learned`` said."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{START}{escape(name)}\n", escape(text or "")
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that ``format_turns`` wrote."""
    turns = []
    for part in text.split(START)[1:]:
        role, _, body = part.removesuffix(f"{END}\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(body)))
    return turns


def _reaches(links: DataFrame) -> list[DataFrame]:
    """Round k: each message's ancestor 2**k replies up, if any, and the score and length up to there."""
    rounds = [materialize(links)]
    before = None
    while True:
        level = rounds[-1]
        below = level.where("up IS NOT NULL")
        left = below.count()
        # Rows that no round finishes are in a circle of replies, or hang below one.
        if left in (0, before):
            return rounds
        before = left
        above = level.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("higher"), F.col("total").alias("more"), F.col("turns").alias("further"))
        joined = below.join(above, ["tree_id", "up"], "left").select(
            "tree_id",
            "message_id",
            F.col("higher").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("turns") + F.coalesce("further", F.lit(0).cast("long"))).alias("turns"),
        )
        rounds.append(materialize(joined.unionByName(level.where("up IS NULL"))))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf_id, score, height, message_id): the messages of each tree's best branches.

    A branch runs from a root to a message without replies, and its score is the mean of its
    messages' scores; of equal ones the longer counts, then the smaller leaf_id.  ``height`` counts replies
    from the leaf upwards.
    """
    score = F.coalesce(F.max("score").cast("double"), F.lit(0.0))
    links = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL").groupBy("tree_id", "message_id")
    rounds = _reaches(links.agg(F.min("parent_id").alias("up"), score.alias("total"), F.lit(1).cast("long").alias("turns")))
    answered = rounds[0].where("up IS NOT NULL").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = rounds[-1].where("up IS NULL").join(answered, ["tree_id", "message_id"], "left_anti")
    leaves = leaves.withColumn("score", F.col("total") / F.col("turns"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("turns"), "message_id"))
    chosen = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)

    leaf = F.col("message_id").alias("leaf_id")
    path = chosen.select("tree_id", leaf, "score", F.lit(0).cast("long").alias("height"), "message_id")
    for k in reversed(range(len(rounds) - 1)):
        ups = rounds[k].where("up IS NOT NULL").select("tree_id", "message_id", "up")
        here = F.struct("height", "message_id")
        above = F.struct((F.col("height") + 2**k).alias("height"), F.col("up").alias("message_id"))
        both = F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))).alias("m")
        path = path.join(ups, ["tree_id", "message_id"], "left").select("tree_id", "leaf_id", "score", both)
        path = path.select("tree_id", "leaf_id", "score", "m.*")
    return path


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` of every reply tree as chat texts: tree_id, leaf_id, score, text and loss.

    ``messages``: tree_id, message_id (one of its kind in the tree), parent_id (null at a root), role,
    text and score (null counts as 0).  ``loss`` holds the (start, end) spans of the assistant's words,
    in characters of the text.  Null roles and texts count as empty.

    A message whose parent is missing is a root.  Of rows that repeat an id one counts.  Rows without
    tree_id or message_id belong to no branch, nor do messages that reply to each other in a circle.
    """
    path = best_branches(messages, branches)
    said = messages.select("tree_id", "message_id", "role", "text")
    turn = F.struct((-F.col("height")).alias("at"), "role", "text")
    # Only numbers are joined before this: each text moves to its conversation once.
    chats = path.join(said, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.first("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts, loss = [], []
                for turns in part["turns"].to_pylist():
                    single = {t["at"]: (t["role"], t["text"]) for t in reversed(turns)}
                    text, said = format_turns(single[at] for at in sorted(single))
                    texts.append(text)
                    loss.append([{"start": a, "end": b} for a, b in said])
                columns = [part["tree_id"], part["leaf_id"], part["score"], pa.array(texts, pa.string()), pa.array(loss, spans)]
                yield pa.RecordBatch.from_arrays(columns, ["tree_id", "leaf_id", "score", "text", "loss"])

    kinds = {c: chats.schema[c].dataType.simpleString() for c in ("tree_id", "leaf_id")}
    out = f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, score double, text string, loss array<struct<start: long, end: long>>"
    return chats.mapInArrow(formatted, out)


def read_back(chats: DataFrame) -> DataFrame:
    """What the texts of ``format_reply_trees`` say when read again, as digests to compare with the source.

    Returns tree_id, n_turns, turns_sha256 (each turn's role and text, a line end behind both),
    loss_chars and loss_sha256 (all text in the loss spans), and formatted_chars.
    """
    names = ["tree_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(values(batch["text"]), values(batch["loss"]), strict=True):
                turns = read_turns(text)
                said = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                digest = hashlib.sha256("".join(f"{role}\n{words}\n" for role, words in turns).encode()).hexdigest()
                rows.append((len(turns), digest, len(said), hashlib.sha256(said.encode()).hexdigest(), len(text)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], k) for k in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["tree_id"], *columns], names)

    kind = chats.schema["tree_id"].dataType.simpleString()
    return chats.select("tree_id", "text", "loss").mapInArrow(
        read, f"tree_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
