"""The order-line preset: clean the landed feed and shape it into a star schema.

Column names, cleaning rules, dimension attributes and fact layouts of the retail
order-line warehouse live here; the generic operators they use live in
``lodestar.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import sql_name
from lodestar.functions.parsing import parse_int_sql, standardize_text_sql
from lodestar.operators.cleaning import (
    FieldSpec,
    drop_duplicate_rows,
    fill_constants,
    fill_missing_strings,
    fill_missing_timestamps,
    normalize_codes,
    reconcile_day_count,
    replace_values,
    standardize_fields,
)
from lodestar.operators.dimensions import (
    KeyedTable,
    build_dimension,
    date_dim,
    lookup_date_key,
    lookup_keys,
)
from lodestar.operators.imputation import ORDER_MEASURE_RULES, impute_measures
from lodestar.operators.repeats import split_by_repeats
from lodestar.operators.versions import latest_versions

# The 42 clean order-line columns in their warehouse order, with their types.
ORDER_LINE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_id", "int"),
    ("order_item_id", "int"),
    ("order_date", "timestamp"),
    ("shipping_date", "timestamp"),
    ("product_id", "int"),
    ("category_id", "int"),
    ("product_name", "string"),
    ("product_status", "int"),
    ("category_name", "string"),
    ("city_wh", "string"),
    ("country_wh", "string"),
    ("state_wh", "string"),
    ("street_wh", "string"),
    ("zipcode_wh", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("customer_id", "int"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("customer_segment", "string"),
    ("department_id", "int"),
    ("department_name", "string"),
    ("shipping_city", "string"),
    ("shipping_country", "string"),
    ("shipping_region", "string"),
    ("shipping_state", "string"),
    ("shipping_zipcode", "string"),
    ("market", "string"),
    ("delivery_status", "string"),
    ("is_late", "int"),
    ("shipping_mode", "string"),
    ("actual_shipping_days", "int"),
    ("scheduled_shipping_days", "int"),
    ("product_price", "double"),
    ("quantity", "int"),
    ("discount_amount", "double"),
    ("discount_rate", "double"),
    ("total_amount", "double"),
    ("sales", "double"),
    ("profit_per_order", "double"),
    ("profit_ratio", "double"),
    ("payment_type", "string"),
)
CLEAN_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in ORDER_LINE_COLUMNS)

# Landing metadata carried next to the fields to order versions of a line.
VERSION_COLUMNS: tuple[str, ...] = ("extracted_at", "received_at", "source_file")

ZIPCODE_COLUMNS = ("zipcode_wh", "shipping_zipcode")
COUNTRY_REPLACEMENTS = {"EE. UU.": "United States"}
PROFIT_COLUMNS = ("profit_per_order", "profit_ratio")
SENTINEL_TEXT = "-1"
SENTINEL_TIMESTAMP = "1900-01-01 00:00:00"
CALENDAR_START = "2010-01-01"
CALENDAR_END = "2025-12-31"


def feed_fields(feed_columns: DataFrame) -> list[FieldSpec]:
    """The feed's column contract (raw header, clean name, type, position), ordered.

    The contract is a fixed 42-row metadata table; reading it to the driver is how the
    projection is declared, and no feed data passes through the driver.
    """
    rows = feed_columns.select("raw_header", "clean_name", "clean_type", "position").collect()
    return sorted(
        (FieldSpec(r.raw_header, r.clean_name, r.clean_type, int(r.position)) for r in rows),
        key=lambda f: f.position,
    )


def normalize_order_fields(
    feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and type every raw field, then apply the per-column standardisation rules.

    Missing tokens become NULL, outer spaces go, numbers and timestamps are read under
    the feed's rules, postal codes go through the int rule and back to text, the country
    ``EE. UU.`` of the customer address becomes ``United States``, the actual shipping
    days are recomputed from the two dates when both exist and a missing scheduled day
    count becomes 0.  ``keep`` carries extra raw columns (e.g. landing metadata) through
    unchanged after the 42 clean ones.
    """
    typed = standardize_fields(feed, fields, keep=keep)
    out = normalize_codes(typed, ZIPCODE_COLUMNS)
    out = replace_values(out, "country_wh", COUNTRY_REPLACEMENTS)
    out = reconcile_day_count(out, "actual_shipping_days", "order_date", "shipping_date")
    return fill_constants(out, {"scheduled_shipping_days": 0})


def finish_clean_lines(normalized: DataFrame) -> DataFrame:
    """Sentinels, measure imputation and profit fill on normalized lines.

    Text NULL, '', 'null' and 'NaN' become '-1'; NULL timestamps become 1900-01-01;
    the six measures are imputed in order; missing profit values become 0.
    """
    out = fill_missing_strings(normalized, SENTINEL_TEXT)
    out = fill_missing_timestamps(out, SENTINEL_TIMESTAMP)
    out = impute_measures(out, ORDER_MEASURE_RULES)
    return fill_constants(out, {c: 0.0 for c in PROFIT_COLUMNS})


def clean_order_lines(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """The cleaning job: normalize, drop whole-row duplicates, then finish the lines.

    Re-sent versions of a line that differ in any field stay separate rows.  Copies share their
    line id, so only rows of repeated ids are compared.
    """
    single, repeated = split_by_repeats(feed, feed_line_id(fields))
    copies = drop_duplicate_rows(normalize_order_fields(repeated, fields))
    return finish_clean_lines(normalize_order_fields(single, fields).unionByName(copies))


def feed_line_id(fields: Sequence[FieldSpec]) -> Column:
    """The order_item_id of a raw feed row, read without cleaning its other fields."""
    raw = next(f.raw_header for f in fields if f.clean_name == "order_item_id")
    return F.expr(parse_int_sql(standardize_text_sql(sql_name(raw))))


def versioned_lines(feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Normalized lines with their landing metadata (extracted_at, received_at, source_file)."""
    return normalize_order_fields(feed, fields, keep=keep)


def latest_line_versions(feed: DataFrame, fields: Sequence[FieldSpec], keep: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """The latest normalized version of each order_item_id by (extracted_at, received_at, source_file).

    ``keep`` names the raw columns carried along, the version columns among them.  Only lines that
    came more than once are compared whole; of all others, later steps read just what they use.
    """
    single, resent = split_by_repeats(feed, feed_line_id(fields))
    single, resent = (versioned_lines(part, fields, keep) for part in (single, resent))
    latest = latest_versions(resent, "order_item_id", VERSION_COLUMNS)
    return single.where(F.col("order_item_id").isNotNull()).unionByName(latest)


def finish_current_lines(latest: DataFrame) -> DataFrame:
    """Clean the picked versions; the output keeps extracted_at after the 42 columns."""
    finished = finish_clean_lines(latest.select(*CLEAN_COLUMN_NAMES, "extracted_at"))
    return finished.select(*CLEAN_COLUMN_NAMES, "extracted_at")


def current_order_lines(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """One cleaned row per order_item_id: its latest delivered version."""
    return finish_current_lines(latest_line_versions(feed, fields))


@dataclass(frozen=True)
class DimensionSpec:
    """A derived dimension: key name, identifying attributes (sort order), output order."""

    name: str
    key: str
    attrs: tuple[str, ...]
    columns: tuple[str, ...]


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec(
        "product_dim",
        "product_key",
        ("product_id", "product_name", "category_id", "category_name", "product_status"),
        ("product_key", "product_id", "product_name", "category_id", "category_name", "product_status"),
    ),
    DimensionSpec(
        "warehouse_dim",
        "warehouse_key",
        ("city_wh", "country_wh", "state_wh", "street_wh", "zipcode_wh", "latitude", "longitude"),
        ("warehouse_key", "street_wh", "city_wh", "country_wh", "state_wh", "zipcode_wh",
         "latitude", "longitude"),
    ),
    DimensionSpec(
        "customer_dim",
        "customer_key",
        ("customer_id", "first_name", "last_name", "customer_segment"),
        ("customer_key", "customer_id", "first_name", "last_name", "full_name", "customer_segment"),
    ),
    DimensionSpec(
        "department_dim",
        "department_key",
        ("department_id", "department_name"),
        ("department_key", "department_id", "department_name"),
    ),
    DimensionSpec(
        "shipping_destination_dim",
        "shipping_destination_key",
        ("shipping_city", "shipping_country", "shipping_region", "shipping_state",
         "shipping_zipcode", "market"),
        ("shipping_destination_key", "shipping_city", "shipping_state", "shipping_country",
         "shipping_region", "shipping_zipcode", "market"),
    ),
    DimensionSpec(
        "delivery_dim",
        "delivery_key",
        ("shipping_mode", "delivery_status", "is_late"),
        ("delivery_key", "shipping_mode", "delivery_status", "is_late"),
    ),
)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_KEYS: tuple[str, ...] = (
    "order_id",
    "order_item_id",
    "order_date_key",
    "shipping_date_key",
    "product_key",
    "warehouse_key",
    "customer_key",
    "department_key",
    "shipping_destination_key",
    "delivery_key",
)
SALES_MEASURES: tuple[str, ...] = (
    "payment_type",
    "product_price",
    "quantity",
    "discount_rate",
    "discount_amount",
    "total_amount",
    "sales",
    "profit_per_order",
    "profit_ratio",
)
SHIPMENT_MEASURES: tuple[str, ...] = ("actual_shipping_days", "scheduled_shipping_days")

TABLE_ORDER: tuple[str, ...] = (
    "date_dim",
    *[d.name for d in DIMENSIONS],
    "sales_fact",
    "shipment_fact",
)


def derived_columns(spec: DimensionSpec) -> dict:
    if spec.name == "customer_dim":
        return {"full_name": F.concat_ws(" ", F.col("first_name"), F.col("last_name"))}
    return {}


def build_dimension_table(clean: DataFrame, spec: DimensionSpec) -> KeyedTable:
    """One attribute dimension over all clean lines, keyed densely and repeatably."""
    return build_dimension(clean, spec.key, spec.attrs, spec.columns, derived_columns(spec))


def build_dimensions(clean: DataFrame) -> dict[str, KeyedTable]:
    """All six attribute dimensions; each reads only its own columns of the stored lines."""
    return {spec.name: build_dimension_table(clean, spec) for spec in DIMENSIONS}


def keyed_lines(clean: DataFrame, dims: dict[str, KeyedTable], null_safe: bool = False) -> DataFrame:
    """Clean lines with the eight dimension keys attached (row count unchanged); ``dims`` hold all their members.

    Lines that miss an attribute get no key for that dimension, unless ``null_safe`` finds the
    member that misses it too.
    """
    out = clean.withColumns(
        {
            "order_date_key": lookup_date_key(F.col("order_date"), CALENDAR_START, CALENDAR_END),
            "shipping_date_key": lookup_date_key(F.col("shipping_date"), CALENDAR_START, CALENDAR_END),
        }
    )
    keep = [c for c in (*FACT_KEYS, *SALES_MEASURES, *SHIPMENT_MEASURES) if c in out.columns]
    out = lookup_keys(out, [(dims[spec.name], spec.key, spec.attrs) for spec in DIMENSIONS], keep, null_safe)
    return out.select(*FACT_KEYS, *SALES_MEASURES, *SHIPMENT_MEASURES)


def sales_fact(keyed: DataFrame) -> DataFrame:
    """Order-line grain: IDs, eight keys, payment type and the eight sales measures."""
    return keyed.select(*FACT_KEYS, *SALES_MEASURES)


def shipment_fact(keyed: DataFrame) -> DataFrame:
    """Order-line grain: IDs, eight keys, actual and scheduled shipping days."""
    return keyed.select(*FACT_KEYS, *SHIPMENT_MEASURES)


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """The nine warehouse tables from materialised clean lines, dimensions first.

    Dimensions are materialised before the facts look their keys up, so every fact key
    names the member written in the same run.  The keyed lines are materialised once and
    both facts project from them.
    """
    from lodestar.session import materialize

    spark = clean.sparkSession
    dims = build_dimensions(clean)
    keyed = materialize(keyed_lines(clean, dims))
    tables: dict[str, DataFrame] = {"date_dim": date_dim(spark, CALENDAR_START, CALENDAR_END)}
    tables.update({name: table.df for name, table in dims.items()})
    tables["sales_fact"] = sales_fact(keyed)
    tables["shipment_fact"] = shipment_fact(keyed)
    return tables
