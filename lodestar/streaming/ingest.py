"""Streaming loads of the landed order-line feed.

Every query reads a stream of raw feed rows (any streaming source with the feed's
columns), keeps its progress in a checkpoint folder and writes through ``foreachBatch``
into partitions named by the micro-batch id.  A batch replayed after a failure
overwrites its own partition, so each row lands exactly once.

``LineStore`` keeps the versions of every order line as a log: batch ``N`` adds its own
lines.  The current view is the latest version per line over the whole log, so the outcome
does not depend on how rows were split into batches, and an older version never replaces a
newer one.  The log is split into blocks of neighbouring line ids.  Who follows the changes
reads only the blocks of a batch's lines: ids ascend over time, so most of the history stays
untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions import sql_name
from lodestar.operators.cleaning import FieldSpec, row_digest
from lodestar.operators.repeats import sent_to_all, split_by_repeats
from lodestar.operators.versions import latest_versions
from lodestar.plans.order_lines import (
    CLEAN_COLUMN_NAMES,
    VERSION_COLUMNS,
    finish_clean_lines,
    finish_current_lines,
    normalize_order_fields,
)
from lodestar.session import discard, materialize

BATCH = "batch_id"
BLOCK = "line_block"
KEY = "order_item_id"
DIGEST = "row_digest"


def _write_batch(df: DataFrame, path: str, batch_id: int, *split_by: str) -> None:
    """Overwrite exactly this batch's partitions (idempotent on replay)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *split_by)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        # Nothing has been written yet: the store is empty.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (batch-style use of a streaming query)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def stream_clean_order_lines(
    stream: DataFrame,
    fields: Sequence[FieldSpec],
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest raw rows into the clean-lines table, de-duplicating across micro-batches.

    Every stored line keeps the digest of its normalized row (16 bytes).  A batch drops its own
    copies and the rows whose digest an earlier batch stored, so a copy arriving in a later batch
    is not added again; the rest is finished (sentinels, imputation, profit fill) and written to
    the batch's own partition.  The table itself is the state: no part of it is held in memory.
    """
    normalized = normalize_order_fields(stream, fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates([DIGEST])
        log = _read_batches(batch.sparkSession, target)
        if log is not None:
            fresh = fresh.join(log.where(F.col(BATCH) < batch_id).select(DIGEST), DIGEST, "left_anti")
        _write_batch(finish_clean_lines(fresh), target, batch_id)

    writer = normalized.withColumn(DIGEST, row_digest(normalized)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


class LineStore:
    """All versions of every order line, stored as a per-batch log under ``path``.

    ``block_size`` is the number of line ids per block; ids are ints, so the number of
    blocks has a fixed bound.  A store keeps the block size it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, block_size: int = 1_000_000):
        self.spark = spark
        self.path = path
        self.block_size = block_size
        self._read_by_last_batch: list[DataFrame] = []

    def append(self, versioned_batch: DataFrame, batch_id: int) -> None:
        """Store the batch's lines as they are; rows without a line id are no lines."""
        block = F.floor(F.col(KEY) / self.block_size).cast("int")
        _write_batch(versioned_batch.where(F.col(KEY).isNotNull()).withColumn(BLOCK, block), self.path, batch_id, BLOCK)

    def apply(self, versioned_batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
        """Store the batch and tell what it changes: (winners, replaced).

        ``winners`` are the batch's versions that beat all earlier batches.  ``replaced`` holds the
        versions that were the latest of the winners' lines before, so callers can retract their
        contributions; None if the batch re-sends no line.  Both can be read until the next call.

        Most lines are new.  Only ids are compared for them; versions of re-sent lines are read whole.
        """
        for spent in self._read_by_last_batch:
            discard(spent)
        self._read_by_last_batch = []
        self.append(versioned_batch, batch_id)
        log = _read_batches(self.spark, self.path)
        if log is None:  # no line has arrived yet
            return versioned_batch.limit(0), None
        own = F.col(BATCH) == batch_id
        blocks = [r[0] for r in log.where(own).select(BLOCK).distinct().collect()]
        log = log.where((F.col(BATCH) <= batch_id) & F.col(BLOCK).isin(blocks))
        ids = log.groupBy(KEY).agg(F.count("*").alias("n"), F.max(BATCH).alias("last"))
        resent = materialize(ids.where((F.col("n") > 1) & (F.col("last") == batch_id)).select(KEY))
        self._read_by_last_batch.append(resent)
        if resent.isEmpty():
            return log.where(own).drop(BATCH, BLOCK), None

        sent = sent_to_all(resent)
        rivals = log.join(sent, KEY, "left_semi")
        columns = versioned_batch.columns
        version = [*VERSION_COLUMNS, *[c for c in columns if c not in (KEY, *VERSION_COLUMNS)]]

        def latest(rows: DataFrame, name: str) -> DataFrame:
            picked = latest_versions(rows.select(*columns), KEY, VERSION_COLUMNS)
            return picked.select(KEY, F.expr(f"struct({', '.join(map(sql_name, version))})").alias(name))

        pairs = latest(rivals.where(own), "new").join(latest(rivals.where(~own), "old"), KEY, "left")
        pairs = materialize(pairs.where("old IS NULL OR new > old"))
        self._read_by_last_batch.append(pairs)
        new, old = (pairs.where(f"{v} IS NOT NULL").select(KEY, f"{v}.*").select(*columns) for v in ("new", "old"))
        return log.where(own).join(sent, KEY, "left_anti").select(*columns).unionByName(new), old

    def latest(self) -> DataFrame | None:
        """The latest stored version of every line; None before the first line."""
        log = _read_batches(self.spark, self.path)
        if log is None:
            return None
        single, resent = split_by_repeats(log.drop(BATCH, BLOCK), F.col(KEY))
        return single.unionByName(latest_versions(resent, KEY, VERSION_COLUMNS))

    def current(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else finish_current_lines(latest)


def stream_upsert_lines(
    stream: DataFrame,
    fields: Sequence[FieldSpec],
    store: LineStore,
    checkpoint: str,
    on_batch: Callable[[DataFrame, DataFrame | None, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert streamed rows into ``store``; ``on_batch(winners, replaced, id)`` sees changes.

    Winners and replaced versions are finished (cleaned) before ``on_batch`` sees them.
    """
    versioned = normalize_order_fields(stream, fields, keep=VERSION_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is None:
            store.append(batch, batch_id)
        else:
            winners, replaced = store.apply(batch, batch_id)
            on_batch(
                finish_current_lines(winners),
                None if replaced is None else finish_current_lines(replaced),
                batch_id,
            )

    writer = versioned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def record_changes(
    changes_path: str, measures_of: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> Callable[[DataFrame, DataFrame | None, int], None]:
    """A batch callback that logs how much a batch changes each group's totals.

    ``measures_of`` maps cleaned lines to the group ``keys`` and numeric columns that add up
    (lines that belong to no group drop out).  New versions count, the versions they replace
    are taken off again, so late and re-sent lines update earlier windows at the cost of the
    batch alone.
    """

    def on_batch(winners: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        rows = measures_of(winners)
        names = [c for c in rows.columns if c not in keys]
        if replaced is not None:
            rows = rows.unionByName(measures_of(replaced).select(*keys, *[(-F.col(n)).alias(n) for n in names]))
        _write_batch(_add_up(rows, keys), changes_path, batch_id)

    return on_batch


def _add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def group_totals(spark: SparkSession, changes_path: str, keys: Sequence[str]) -> DataFrame | None:
    """Every group's totals over all logged changes; None before the first batch."""
    log = _read_batches(spark, changes_path)
    return None if log is None else _add_up(log.drop(BATCH), keys)


def clean_lines(spark: SparkSession, target: str) -> DataFrame | None:
    """The lines that ``stream_clean_order_lines`` wrote; None before the first batch."""
    log = _read_batches(spark, target)
    return None if log is None else log.select(*CLEAN_COLUMN_NAMES)


def stream_file_line_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Landed lines per source file, counted batch by batch.

    Each batch stores its own counts, which add up to the running ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy("source_file").agg(F.count("*").alias("landed_rows")), target, batch_id)

    writer = stream.select("source_file").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def file_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """The running count per source file from the counts that ``stream_file_line_counts`` stored."""
    log = _read_batches(spark, target)
    if log is None:
        return spark.createDataFrame([], "source_file string, landed_rows bigint")
    return log.groupBy("source_file").agg(F.sum("landed_rows").alias("landed_rows"))
