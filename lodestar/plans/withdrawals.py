"""Take files that landed with a wrong line count back out of stored current lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.cleaning import FieldSpec
from lodestar.plans.feed_audit import reconcile_feed_files
from lodestar.plans.order_lines import (
    CLEAN_COLUMN_NAMES,
    VERSION_COLUMNS,
    feed_line_id,
    finish_clean_lines,
    latest_line_versions,
)
from lodestar.session import discard, materialize
from lodestar.sources.warehouse import SwitchedWarehouse, publish_tables

CURRENT_LINES = "current_lines"


def landed_current_lines(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Current order lines, each with the times and the file of the version that counts."""
    # Landing columns are set aside so that no sentinel replaces a file name or time.
    landed = F.struct(*VERSION_COLUMNS).alias("landed")
    latest = latest_line_versions(feed, fields).select(*CLEAN_COLUMN_NAMES, landed)
    return finish_clean_lines(latest).select(*CLEAN_COLUMN_NAMES, "landed.*")


def store_current_lines(feed: DataFrame, fields: Sequence[FieldSpec], store: SwitchedWarehouse) -> None:
    """Replace the stored current lines by those of the whole feed."""
    lines = landed_current_lines(feed, fields)
    store.replace(feed.sparkSession, [CURRENT_LINES], lambda sink: publish_tables({CURRENT_LINES: lines}, sink))


def mismatched_files(feed_files: DataFrame, feed: DataFrame) -> DataFrame:
    """Files whose landed lines contradict an announced count and agree with none."""
    status = reconcile_feed_files(feed_files, feed).groupBy("source_file").agg(
        F.bool_or(F.col("status") == "mismatch").alias("wrong"), F.bool_or(F.col("status") == "match").alias("right")
    )
    return status.where("wrong AND NOT right").select("source_file")


def withdraw_files(feed: DataFrame, fields: Sequence[FieldSpec], files: DataFrame, store: SwitchedWarehouse) -> DataFrame:
    """Take ``files`` (source_file) out of the stored current lines, where earlier versions hold again.

    A line whose version came from such a file gets its latest version from the other files of
    ``feed``, or goes if there is none.  Only these lines are cleaned anew.  Readers see the old lines
    until the corrected ones are complete, and nothing is written where no stored line is concerned,
    so a stopped run can be repeated and a second one changes nothing.

    Returns the lines concerned: the file before and after, and their sales before and after.
    """
    spark = feed.sparkSession
    files = materialize(files)
    stored = store.current(spark).read(spark, CURRENT_LINES)
    taken = materialize(
        stored.join(files, "source_file", "left_semi").select(
            "order_item_id", F.col("source_file").alias("withdrawn_file"), F.col("sales").alias("sales_before")
        )
    )
    # A file name that is NULL names no withdrawn file, so the anti join keeps its lines.
    others = feed.withColumn("line", feed_line_id(fields)).join(files, "source_file", "left_anti")
    others = others.join(taken.select(F.col("order_item_id").alias("line")), "line", "left_semi")
    restored = materialize(landed_current_lines(others, fields))
    if not taken.isEmpty():
        corrected = stored.join(files, "source_file", "left_anti").unionByName(restored)
        store.replace(spark, [CURRENT_LINES], lambda sink: publish_tables({CURRENT_LINES: corrected}, sink))
    discard(files)
    now = restored.select("order_item_id", F.col("source_file").alias("restored_file"), F.col("sales").alias("sales_after"))
    return taken.join(now, "order_item_id", "left").select(
        "order_item_id", "withdrawn_file", "restored_file", "sales_before", "sales_after"
    )
