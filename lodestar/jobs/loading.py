"""Loading jobs: resume a stopped load, add new files to a stored star, take faulty files back out.

Each job keeps its tables under ``target``, which a later call continues from; without one it
works in a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lodestar.jobs import common
from lodestar.plans import loading as L
from lodestar.plans import withdrawals as W
from lodestar.session import scratch_path
from lodestar.sources.tables import read_table
from lodestar.sources.warehouse import SwitchedWarehouse


def resume_feed_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the announced files that have no successful load, exactly once each.

    Clean lines go to ``<target>/clean_lines``.  The load log continues in ``<target>/load_log``,
    which starts as a copy of the given one.
    """
    target = target or scratch_path(spark, "feed-load")
    log_path = f"{target}/load_log"
    try:
        spark.read.parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        read_table(spark, folder, "load_log").write.mode("overwrite").parquet(log_path)
    return L.resume_feed_load(
        spark,
        common.feed(spark, folder),
        common.fields(spark, folder),
        read_table(spark, folder, "feed_files"),
        log_path,
        f"{target}/clean_lines",
    )


def incremental_star_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the star of the files loaded so far, then add the pending files to it.

    Returns per table: rows before, rows added by the pending files, rows after.
    """
    target = target or scratch_path(spark, "star")
    feed = common.feed(spark, folder)
    fields = common.fields(spark, folder)
    files = read_table(spark, folder, "feed_files")
    pending = L.pending_files(files, read_table(spark, folder, "load_log"), feed).select("source_file")
    L.extend_star(feed.join(pending, "source_file", "left_anti"), fields, target, batch=0)
    return L.extend_star(feed.join(pending, "source_file", "left_semi"), fields, target, batch=1)


def withdraw_mismatched_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Take files that landed with a wrong line count back out of the current lines stored in ``target``.

    Where ``target`` holds none yet, the current lines of the whole feed are stored first.
    """
    store = SwitchedWarehouse(target or scratch_path(spark, "current-lines"))
    feed, fields = common.feed(spark, folder), common.fields(spark, folder)
    if store.is_empty(spark):
        W.store_current_lines(feed, fields, store)
    faulty = W.mismatched_files(read_table(spark, folder, "feed_files"), feed)
    return W.withdraw_files(feed, fields, faulty, store)
