"""Source-quality reports over the landed feed and its file manifest.

They run on raw rows (copies included) before any cleaning, to watch what the sender
delivers: missing tokens and padding per field, copies and re-sent versions, timestamps
that do not parse, late lines, and files that were announced but never landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    parse_timestamp,
    sql_name,
    sql_string,
    standardize_text,
    trim_spaces,
)
from lodestar.operators.cleaning import FieldSpec, drop_duplicate_rows, row_digest
from lodestar.plans.order_lines import CLEAN_COLUMN_NAMES, finish_clean_lines, normalize_order_fields
from lodestar.session import discard, materialize


def feed_field_profile(feed: DataFrame, skip: Sequence[str] = ("extracted_at", "received_at")) -> DataFrame:
    """Per raw column: rows, NULLs, missing tokens, padded values, distinct values, max length.

    The table is unpivoted to (column, value) and reduced by value first, so each
    column's distinct count is a group count and frequent values collapse map-side.
    """
    cols = [c for c in feed.columns if c not in skip]
    pairs = ", ".join(f"{sql_string(c)}, CAST({sql_name(c)} AS STRING)" for c in cols)
    long = feed.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A weightless row per column keeps the columns of an empty feed in the profile.
    every_column = feed.sparkSession.createDataFrame(
        [(c, None, 0) for c in cols], "column_name string, value string, n bigint"
    )
    per_value = per_value.unionByName(every_column)
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(v.isin(*MISSING_TOKENS), F.col("n"))), F.lit(0)).cast("bigint").alias("token_rows"),
        F.coalesce(F.sum(F.when(v != trim_spaces(v), F.col("n"))), F.lit(0)).cast("bigint").alias("padded_rows"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )


def duplicate_line_report(
    feed: DataFrame,
    key: str = "order_item_id",
    landing_columns: Sequence[str] = ("source_file", "extracted_at", "received_at"),
) -> DataFrame:
    """Per raw line key seen more than once: rows, exact copies and distinct versions.

    Rows are compared by digest, so the shuffles carry no wide rows.  Three stacked aggregates
    (rows, rows without landing metadata, then keys) run partially first, so a key repeated
    very often is reduced before every shuffle.
    """
    content = feed.select(*[sql_name(c) for c in feed.columns if c not in landing_columns])
    digests = feed.where(F.col(key).isNotNull()).select(
        trim_spaces(F.col(key)).alias("order_item_id_raw"),
        row_digest(feed).alias("row"),
        row_digest(content).alias("content"),
    )
    full = digests.groupBy("order_item_id_raw", "content", "row").agg(F.count(F.lit(1)).alias("n"))
    versions = full.groupBy("order_item_id_raw", "content").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows")
    )
    return (
        versions.groupBy("order_item_id_raw")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum("full_rows").cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("rows") > 1)
        .select(
            "order_item_id_raw",
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
            "versions",
        )
    )


def unparseable_timestamp_report(feed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Distinct standardised date texts that do not parse, per clean column name.

    ``columns`` maps clean names (e.g. order_date) to raw headers.
    """
    parts = []
    for clean, raw in columns.items():
        text = standardize_text(F.col(sql_name(raw)))
        parts.append(
            feed.select(F.lit(clean).alias("column_name"), text.alias("raw_value")).where(
                F.col("raw_value").isNotNull() & parse_timestamp(F.col("raw_value")).isNull()
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def late_arriving_lines(normalized_with_landing: DataFrame, days: int = 30) -> DataFrame:
    """Per landed file: lines extracted more than ``days`` x 24 h after their order date."""
    lag = F.unix_micros(F.col("extracted_at").cast("timestamp")) - F.unix_micros(F.col("order_date"))
    day = 86_400_000_000
    return (
        normalized_with_landing.where(F.col("order_date").isNotNull())
        .where(lag > days * day)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(F.floor(lag / day)).cast("int").alias("max_lag_days"),
        )
    )


def feed_arrival_lag(normalized_with_landing: DataFrame, late_days: int = 30) -> DataFrame:
    """Per arrival month: files, lines and the lag from order to landing in hours."""
    lag_hours = (
        F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("order_date"))
    ) / 3.6e9
    return (
        normalized_with_landing.where(F.col("order_date").isNotNull())
        .withColumn("lag_hours", lag_hours)
        .groupBy(F.trunc(F.to_date("received_at"), "month").alias("arrival_month"))
        .agg(
            F.countDistinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.avg("lag_hours").alias("avg_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.count_if(F.col("lag_hours") > late_days * 24).alias("late_lines"),
        )
    )


def validate_feed_columns(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Expected raw headers with their presence, plus unexpected extra feed columns."""
    spark = feed.sparkSession
    present = set(feed.columns)
    expected = [f.raw_header for f in sorted(fields, key=lambda f: f.position)]
    rows = [(h, True, h in present) for h in expected]
    rows += [(c, False, True) for c in feed.columns if c not in set(expected)]
    return spark.createDataFrame(rows, "column_name string, expected boolean, present boolean")


class MissingFeedColumns(ValueError):
    """Raised before a load when the feed lacks expected raw headers."""


def require_feed_columns(feed: DataFrame, fields: Sequence[FieldSpec]) -> None:
    """Stop a run before anything is written when an expected raw header is missing."""
    missing = [f.raw_header for f in fields if f.raw_header not in set(feed.columns)]
    if missing:
        raise MissingFeedColumns(f"feed lacks expected columns: {missing}")


def reconcile_feed_files(feed_files: DataFrame, feed: DataFrame) -> DataFrame:
    """Announced files against landed lines: missing, unannounced, match or mismatch."""
    landed = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    return reconcile_landed_counts(feed_files, landed)


def reconcile_landed_counts(feed_files: DataFrame, landed: DataFrame) -> DataFrame:
    """Announced files against (source_file, landed_rows) counts, one row per announcement."""
    announced = feed_files.select("file_id", "source_file", "declared_rows")
    unannounced = landed.join(announced.select("source_file").distinct(), "source_file", "left_anti")
    rows = announced.join(landed, "source_file", "left").unionByName(
        unannounced.select(
            F.lit(None).cast("bigint").alias("file_id"),
            "source_file",
            F.lit(None).cast("bigint").alias("declared_rows"),
            "landed_rows",
        )
    )
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(landed_rows == 0, "missing")
        .when(F.col("file_id").isNull(), "unannounced")
        .when(F.col("declared_rows").isNull(), "unknown")
        .when(F.col("declared_rows") == landed_rows, "match")
        .otherwise("mismatch")
    )
    return rows.select(
        "file_id", "source_file", "declared_rows", landed_rows.alias("landed_rows"), status.alias("status")
    )


def quarantine_reason(normalized: DataFrame, raw_quantity: str = "raw_quantity") -> F.Column:
    """The first failing check of a normalized line, or NULL when it passes.

    Checks in order: no order id, no item id, no parseable order date, a quantity that is
    present but not a number or negative once read, no product id.
    """
    text = F.col(raw_quantity)
    # Read as the int rule does (truncated toward zero): negative means at most -1.  Numbers
    # too large for a decimal are compared as doubles.
    negative = F.coalesce(text.try_cast("decimal(38,18)") <= -1, text.try_cast("double") <= -1)
    bad_quantity = text.isNotNull() & (~text.rlike(NUMBER_PATTERN) | negative)
    return (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("order_item_id").isNull(), "no_item_id")
        .when(F.col("order_date").isNull(), "bad_order_date")
        .when(bad_quantity, "bad_quantity")
        .when(F.col("product_id").isNull(), "no_product")
    )


def checked_lines(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Normalized lines (copies included) with source_file, order_item_id_raw and reason.

    ``reason`` is the first failing check of ``quarantine_reason``, NULL for a valid line.
    """
    headers = {f.clean_name: F.col(sql_name(f.raw_header)) for f in fields}
    raw = {
        "raw_quantity": standardize_text(headers["quantity"]),
        "order_item_id_raw": trim_spaces(headers["order_item_id"]),
    }
    lines = normalize_order_fields(feed.withColumns(raw), fields, keep=("source_file", *raw))
    return lines.withColumn("reason", quarantine_reason(lines)).drop("raw_quantity")


def split_invalid_lines(
    feed: DataFrame, fields: Sequence[FieldSpec], quarantine_path: str, clean_path: str
) -> DataFrame:
    """Set invalid lines aside in ``quarantine_path`` and clean the rest into ``clean_path``.

    Both tables are replaced.  Returns the quarantined lines: source_file, order_item_id_raw
    and reason.
    """
    checked = materialize(checked_lines(feed, fields))
    invalid = checked.where(F.col("reason").isNotNull()).select("source_file", "order_item_id_raw", "reason")
    invalid.write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMN_NAMES)
    finish_clean_lines(drop_duplicate_rows(valid)).write.mode("overwrite").parquet(clean_path)
    discard(checked)
    return feed.sparkSession.read.schema(invalid.schema).parquet(quarantine_path)


def conflicting_customer_attributes(clean: DataFrame) -> DataFrame:
    """Customer IDs whose clean lines disagree on name or segment (NULL IDs form one group)."""
    return (
        clean.groupBy("customer_id")
        .agg(
            F.count_distinct(F.struct("first_name", "last_name", "customer_segment")).alias("variants"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("variants") > 1)
    )


def conflicting_product_attributes(clean: DataFrame) -> DataFrame:
    """Each variant (name, category, status) of product IDs seen with two or more variants."""
    variant = ["product_id", "product_name", "category_id", "category_name", "product_status"]
    per_variant = clean.groupBy(*variant).agg(F.count(F.lit(1)).alias("lines"))
    conflicted = (
        per_variant.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return per_variant.join(conflicted, per_variant["product_id"].eqNullSafe(conflicted["product_id"]), "left_semi").select(
        *variant, "lines"
    )
