"""Warehouse jobs: cleaning, current lines, the nine star tables and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.jobs import common
from lodestar.operators import dependencies
from lodestar.operators.cleaning import fill_missing_strings
from lodestar.plans import order_lines as ol
from lodestar.plans.history import attribute_history
from lodestar.plans.history import order_line_changes as line_changes
from lodestar.plans.history import sales_restatement_by_month as sales_restatement
from lodestar.session import materialize


def normalize_order_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row renamed, typed and standardised (copies kept)."""
    return common.normalized(spark, folder)


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, standardised, de-duplicated and imputed order lines."""
    return common.clean(spark, folder)


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every order line, cleaned."""
    return common.current(spark, folder)


def impute_order_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The six imputed measures of every de-duplicated, sentinel-filled line."""
    return (
        common.clean(spark, folder)
        .select("order_item_id", "product_price", "quantity", "sales", "discount_amount",
                "discount_rate", "total_amount")
    )


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Members need no copies removed first, so only the dimension's own columns are read."""
    lines = ol.finish_clean_lines(common.normalized(spark, folder))
    return ol.build_dimension_table(lines, ol.DIMENSION_BY_NAME[name]).df


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "product_dim")


def warehouse_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "warehouse_dim")


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "customer_dim")


def department_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "department_dim")


def shipping_destination_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "shipping_destination_dim")


def delivery_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "delivery_dim")


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine tables of one run over the whole feed."""
    clean = materialize(common.clean(spark, folder))
    return ol.build_star(clean)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder)["sales_fact"]


def shipment_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder)["shipment_fact"]


def product_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's name, category and status with the times from and until which they held."""
    lines = ol.normalize_order_fields(common.feed(spark, folder), common.fields(spark, folder), keep=("extracted_at",))
    attrs = ("product_name", "category_id", "category_name", "product_status")
    periods = attribute_history(fill_missing_strings(lines), "product_id", attrs, "extracted_at", "product_key")
    return periods.select("product_key", "product_id", *attrs, "valid_from", "valid_to", "is_current")


def order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields of re-sent order lines changed, when, from what and to what."""
    return line_changes(common.feed(spark, folder), common.fields(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which dimension attributes determine others: what to split or merge, and which IDs are keys."""
    members = {a for spec in ol.DIMENSIONS for a in spec.attrs}
    attrs = [f.clean_name for f in common.fields(spark, folder) if f.clean_name in members]
    return dependencies.column_dependencies(common.clean(spark, folder), attrs)


def sales_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How the sales of each order month still changed after its end."""
    return sales_restatement(common.feed(spark, folder), common.fields(spark, folder))
