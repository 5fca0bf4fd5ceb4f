"""Tables that a stream of landed feed rows keeps up to date.

Each function processes everything the stream holds, keeps its tables and progress under
``folder`` and returns the table as it then stands.  Called again on the same folder it goes
on with what has landed since.  A feed without rows gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.cleaning import FieldSpec
from lodestar.plans.order_lines import (
    CLEAN_COLUMN_NAMES,
    SENTINEL_TIMESTAMP,
    clean_order_lines,
    current_order_lines,
)
from lodestar.functions.sums import EXACT_LIMIT
from lodestar.streaming import ingest


def _no_rows(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)


def clean_lines(stream: DataFrame, fields: Sequence[FieldSpec], folder: str) -> DataFrame:
    """Clean order lines, copies dropped across all batches."""
    target = f"{folder}/clean_lines"
    ingest.run_to_end(ingest.stream_clean_order_lines(stream, fields, target, f"{folder}/checkpoint"))
    stored = ingest.clean_lines(stream.sparkSession, target)
    return clean_order_lines(_no_rows(stream), fields).select(*CLEAN_COLUMN_NAMES) if stored is None else stored


def current_lines(stream: DataFrame, fields: Sequence[FieldSpec], folder: str) -> DataFrame:
    """The latest version of every order line, cleaned."""
    store = ingest.LineStore(stream.sparkSession, f"{folder}/versions")
    ingest.run_to_end(ingest.stream_upsert_lines(stream, fields, store, f"{folder}/checkpoint"))
    stored = store.current()
    return current_order_lines(_no_rows(stream), fields) if stored is None else stored


def _totals(
    stream: DataFrame,
    fields: Sequence[FieldSpec],
    folder: str,
    measures_of: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    spark = stream.sparkSession
    store = ingest.LineStore(spark, f"{folder}/versions")
    changes = f"{folder}/changes"
    on_batch = ingest.record_changes(changes, measures_of, keys)
    ingest.run_to_end(ingest.stream_upsert_lines(stream, fields, store, f"{folder}/checkpoint", on_batch))
    totals = ingest.group_totals(spark, changes, keys)
    if totals is None:
        totals = measures_of(current_order_lines(_no_rows(stream), fields))
    return totals.where(F.col("lines") > 0)


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date") != F.lit(SENTINEL_TIMESTAMP).cast("timestamp"))


def _hourly_measures(lines: DataFrame) -> DataFrame:
    sales = F.col("sales")
    fits = F.abs(sales) < EXACT_LIMIT
    return _dated(lines).select(
        "market",
        F.date_trunc("hour", "order_date").alias("window_start"),
        F.lit(1).cast("bigint").alias("lines"),
        # Decimals can be taken off again without a trace; only huge amounts add up as doubles.
        F.when(fits, sales).otherwise(0).cast("decimal(33,5)").alias("exact"),
        F.when(~fits, sales).otherwise(0).cast("double").alias("huge"),
        F.when(sales.isNotNull(), 1).otherwise(0).cast("bigint").alias("known"),
    )


def hourly_sales_by_market(stream: DataFrame, fields: Sequence[FieldSpec], folder: str) -> DataFrame:
    """Current lines and their sales per market and hour of the order; unknown sales are NULL."""
    totals = _totals(stream, fields, folder, _hourly_measures, ("market", "window_start"))
    sales = F.when(F.col("known") > 0, F.col("exact").cast("double") + F.col("huge"))
    return totals.select("market", "window_start", "lines", sales.alias("sales"))


def _daily_measures(lines: DataFrame) -> DataFrame:
    return _dated(lines).select(
        F.to_date("order_date").alias("order_day"),
        "shipping_mode",
        F.lit(1).cast("bigint").alias("lines"),
        F.when(F.col("is_late") == 1, 1).otherwise(0).cast("bigint").alias("late_lines"),
    )


def late_deliveries_by_day(stream: DataFrame, fields: Sequence[FieldSpec], folder: str) -> DataFrame:
    """Current lines and late ones per order day and shipping mode."""
    return _totals(stream, fields, folder, _daily_measures, ("order_day", "shipping_mode"))


def file_line_counts(stream: DataFrame, folder: str) -> DataFrame:
    """Landed lines per source file."""
    target = f"{folder}/counts"
    ingest.run_to_end(ingest.stream_file_line_counts(stream, target, f"{folder}/checkpoint"))
    return ingest.file_line_counts(stream.sparkSession, target)
