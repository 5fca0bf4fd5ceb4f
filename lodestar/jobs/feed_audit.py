"""Feed-quality jobs: profiles, copies, unparseable dates, late lines, file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.jobs import common
from lodestar.operators.cleaning import drop_duplicate_rows, fill_missing_strings, fill_missing_timestamps
from lodestar.operators.imputation import ORDER_MEASURE_RULES
from lodestar.plans import feed_audit as A
from lodestar.plans.imputation_audit import imputation_audit as audit_imputation
from lodestar.plans.order_lines import SENTINEL_TIMESTAMP, VERSION_COLUMNS, normalize_order_fields
from lodestar.session import scratch_path
from lodestar.sources.tables import read_table


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.feed_field_profile(common.feed(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_line_report(common.feed(spark, folder))


def unparseable_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    fields = {f.clean_name: f.raw_header for f in common.fields(spark, folder)}
    return A.unparseable_timestamp_report(
        common.feed(spark, folder),
        {"order_date": fields["order_date"], "shipping_date": fields["shipping_date"]},
    )


def _with_landing(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_order_fields(common.feed(spark, folder), common.fields(spark, folder), keep=VERSION_COLUMNS)


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_arriving_lines(_with_landing(spark, folder))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return A.feed_arrival_lag(_with_landing(spark, folder))


def validate_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return A.validate_feed_columns(common.feed(spark, folder), common.fields(spark, folder))


def reconcile_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.reconcile_feed_files(read_table(spark, folder, "feed_files"), common.feed(spark, folder))


def quarantine_invalid_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Feed rows that cannot become valid facts, with the first failing reason.

    They are stored in ``<target>/quarantine`` and the cleaned rest in ``<target>/clean_lines``;
    without a target, in a fresh folder under the shared checkpoint root.
    """
    target = target or scratch_path(spark, "checked-feed")
    return A.split_invalid_lines(
        common.feed(spark, folder), common.fields(spark, folder), f"{target}/quarantine", f"{target}/clean_lines"
    )


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many de-duplicated lines had each measure derived, zero-filled or left NULL."""
    deduped = drop_duplicate_rows(common.normalized(spark, folder))
    filled = fill_missing_timestamps(fill_missing_strings(deduped), SENTINEL_TIMESTAMP)
    return audit_imputation(filled, ORDER_MEASURE_RULES, ("profit_per_order", "profit_ratio"))


def conflicting_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return A.conflicting_customer_attributes(common.clean(spark, folder))


def conflicting_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return A.conflicting_product_attributes(common.clean(spark, folder))
