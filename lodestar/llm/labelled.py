"""Labelled rows for fitting a text classifier, with a part held out by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
MAX_LABELLED = 40_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: every fifth id by checksum."""
    text = F.col(doc_id).cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % FOLDS == 0, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED
) -> DataFrame:
    """(text, label) of labelled documents that are not held out, about ``max_rows`` at most.

    The sample is drawn by a hash of the id, so it is the same on every run.  Its bound makes
    the ids small enough to broadcast, and no text is shuffled.  Labels other than 0 and 1, and
    rows without an id, are left out.
    """
    usable = labels.select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label"))
    usable = usable.where(F.col("label").isin(0, 1) & F.col("__id").isNotNull() & ~held_out("__id"))
    rows = usable.count()
    draw = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / max(rows, 1)))
    texts = docs.select(F.col("doc_id").alias("__id"), "text")
    return texts.join(F.broadcast(usable.where(draw)), "__id").select("text", "label")
