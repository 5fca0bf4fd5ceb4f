"""Batch loads from the sender's manifest: resume a stopped load, extend a stored star.

Both write each batch to its own partition of the stored tables and overwrite exactly that
partition when the batch is repeated, so a stop at any point is repaired by running again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.cleaning import FieldSpec, drop_duplicate_rows, row_digest
from lodestar.operators.dimensions import date_dim, distinct_members
from lodestar.operators.keys import KeyedTable, assign_dense_keys
from lodestar.plans.order_lines import (
    CALENDAR_END,
    CALENDAR_START,
    CLEAN_COLUMN_NAMES,
    DIMENSIONS,
    TABLE_ORDER,
    DimensionSpec,
    derived_columns,
    finish_clean_lines,
    keyed_lines,
    normalize_order_fields,
    sales_fact,
    shipment_fact,
)
from lodestar.session import discard, materialize

RUN = "run_id"
BATCH = "batch"
LINE_DIGESTS = "line_digests"


def pending_files(feed_files: DataFrame, load_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Announced files without an 'ok' load, with their landed line counts (0 if none)."""
    lines = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return (
        feed_files.join(_files_with(load_log, "ok"), "file_id", "left_anti")
        .join(lines, "source_file", "left")
        .select(
            "file_id",
            "source_file",
            "received_at",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def _files_with(load_log: DataFrame, status: str) -> DataFrame:
    """The files that have an entry of this status, each with the first run that made one."""
    return load_log.where(F.col("status") == status).groupBy("file_id").agg(F.min(RUN).alias(RUN))


def append_entries(log_path: str, files: DataFrame, status: str) -> None:
    """Append one log entry per row of ``files`` (file_id, run_id), numbered after the last one."""
    log = files.sparkSession.read.parquet(log_path)
    last = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    now = F.current_timestamp()
    numbered = assign_dense_keys(files.select("file_id", RUN), "position", ["file_id", RUN])
    entries = {
        "log_id": F.col("position") + F.lit(last),
        "run_id": F.col(RUN),
        "file_id": F.col("file_id"),
        "started_at": now,
        "finished_at": now if status == "ok" else F.lit(None),
        "status": F.lit(status),
        "message": F.lit(None),
    }
    numbered.df.select(
        *[entries[f.name].cast(f.dataType).alias(f.name) for f in log.schema.fields]
    ).write.mode("append").parquet(log_path)


def open_batch(load_log: DataFrame) -> DataFrame:
    """All files (file_id, run_id) of the runs that started a file and never finished it."""
    started = _files_with(load_log, "running")
    unfinished = started.join(_files_with(load_log, "ok"), "file_id", "left_anti")
    return started.join(unfinished.select(RUN).distinct(), RUN, "left_semi").select("file_id", RUN)


def sources_to_load(feed_files: DataFrame, load_log: DataFrame, batch: DataFrame) -> DataFrame:
    """The feed files (source_file, run_id) whose lines the batch has to write.

    A file announced under several ids is written once; it is left out where an id outside
    the batch has already loaded it.
    """
    elsewhere = _files_with(load_log, "ok").join(batch, "file_id", "left_anti")
    return (
        feed_files.select("source_file", "file_id")
        .join(batch, "file_id", "left")
        .join(elsewhere.select("file_id", F.lit(True).alias("loaded")), "file_id", "left")
        .groupBy("source_file")
        .agg(F.min(RUN).alias(RUN), F.max("loaded").alias("loaded"))
        .where(F.col(RUN).isNotNull() & F.col("loaded").isNull())
        .select("source_file", RUN)
    )


def write_clean_lines(
    feed: DataFrame, fields: Sequence[FieldSpec], sources: DataFrame, clean_table_path: str
) -> None:
    """Write the sources' clean lines, de-duplicated within each file, to their runs' partitions."""
    tagged = feed.join(sources, "source_file")
    normalized = drop_duplicate_rows(normalize_order_fields(tagged, fields, keep=("source_file", RUN)))
    # Landing columns are set aside so that no text sentinel replaces a file name.
    landed = F.struct("source_file", RUN).alias("landed")
    lines = finish_clean_lines(normalized.select(*CLEAN_COLUMN_NAMES, landed))
    (
        lines.select(*CLEAN_COLUMN_NAMES, "landed.source_file", f"landed.{RUN}")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN)
        .parquet(clean_table_path)
    )


def resume_feed_load(
    spark: SparkSession,
    feed: DataFrame,
    fields: Sequence[FieldSpec],
    feed_files: DataFrame,
    load_log_path: str,
    clean_table_path: str,
) -> DataFrame:
    """Load every announced file that has no 'ok' entry; return the files it picked.

    Three steps, each safe to repeat: a 'running' entry marks each file not started before as
    part of a new run; the lines of all unfinished runs are written to those runs' partitions
    of ``clean_table_path``; an 'ok' entry follows for each of their files.  After a stop the
    next call finds the runs left open and writes their partitions again, so the table holds
    each file's lines once.  Files without an id can't be logged: they are returned and never
    loaded.
    """
    log = spark.read.parquet(load_log_path)
    todo = materialize(pending_files(feed_files, log, feed))
    run = int(log.agg(F.coalesce(F.max(RUN), F.lit(0))).first()[0]) + 1
    fresh = todo.where("file_id IS NOT NULL").select("file_id").distinct()
    fresh = fresh.join(_files_with(log, "running"), "file_id", "left_anti")
    append_entries(load_log_path, fresh.withColumn(RUN, F.lit(run).cast("bigint")), "running")

    log = spark.read.parquet(load_log_path)
    batch = materialize(open_batch(log))
    write_clean_lines(feed, fields, sources_to_load(feed_files, log, batch), clean_table_path)
    append_entries(load_log_path, batch.join(_files_with(log, "ok"), "file_id", "left_anti"), "ok")
    discard(batch)
    return todo.orderBy("received_at", "file_id")


def digested_lines(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Distinct normalized lines with a 128-bit digest of all their columns."""
    lines = drop_duplicate_rows(normalize_order_fields(feed, fields))
    return lines.withColumn("digest", row_digest(lines))


def extend_dimension(existing: DataFrame | None, lines: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, int]:
    """Members of ``lines`` not yet in ``existing``, keyed after its largest key, and that key.

    Existing keys never change; new members are numbered in attribute order, so the
    extension is repeatable for the same input.
    """
    members, top = distinct_members(lines, spec.attrs), 0
    if existing is not None:
        same = [members[a].eqNullSafe(existing[a]) for a in spec.attrs]
        members = members.join(existing, same, "left_anti")
        top = int(existing.agg(F.coalesce(F.max(spec.key), F.lit(0))).first()[0])
    keyed = assign_dense_keys(members, spec.key, list(spec.attrs)).df
    shifted = keyed.withColumn(spec.key, (F.col(spec.key) + F.lit(top)).cast("int"))
    return shifted.withColumns(derived_columns(spec)).select(*spec.columns), top


def _earlier(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    """A stored table as the batches before this one left it; None for the first batch."""
    if batch == 0:
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch).drop(BATCH)


def extend_star(feed: DataFrame, fields: Sequence[FieldSpec], star_path: str, batch: int) -> DataFrame:
    """Add the lines of newly landed files to the star stored under ``star_path``.

    Batches count from 0; the first one creates the star.  Lines that the star already holds
    (equal in every normalized column, whichever file sent them) are left out, new dimension
    members get keys after the existing ones, and new facts are appended.  Each table keeps a
    batch's rows in its own partition: repeating a batch replaces them and reads only earlier
    batches, so it ends with the same keys and rows.

    Returns table_name, rows_before, rows_added and rows_after of the nine tables.
    """
    spark = feed.sparkSession
    lines = materialize(digested_lines(feed, fields))
    fresh = lines
    held = _earlier(spark, f"{star_path}/{LINE_DIGESTS}", batch)
    if held is not None:
        # Reduce the long history to this batch's digests first: Spark can then broadcast the batch.
        known = held.join(lines.select("digest"), "digest", "left_semi")
        fresh = lines.join(known, "digest", "left_anti")
    clean = materialize(finish_clean_lines(fresh))

    def store(name: str, rows: DataFrame) -> DataFrame:
        path = f"{star_path}/{name}/{BATCH}={batch}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    before = {name: _earlier(spark, f"{star_path}/{name}", batch) for name in TABLE_ORDER}
    calendar = date_dim(spark, CALENDAR_START, CALENDAR_END)
    added = {"date_dim": store("date_dim", calendar if batch == 0 else calendar.limit(0))}
    dims = {}
    for spec in DIMENSIONS:
        members, top = extend_dimension(before[spec.name], clean, spec)
        added[spec.name] = store(spec.name, members)
        old = before[spec.name]
        every = added[spec.name] if old is None else old.unionByName(added[spec.name])
        dims[spec.name] = KeyedTable(every, top + added[spec.name].count())
    keyed = materialize(keyed_lines(clean, dims))
    added["sales_fact"] = store("sales_fact", sales_fact(keyed))
    added["shipment_fact"] = store("shipment_fact", shipment_fact(keyed))
    store(LINE_DIGESTS, clean.select("digest"))
    for stage in (lines, clean, keyed):
        discard(stage)

    counts = []
    for name in TABLE_ORDER:
        old = 0 if before[name] is None else before[name].count()
        new = added[name].count()
        counts.append((name, old, new, old + new))
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"
    )
