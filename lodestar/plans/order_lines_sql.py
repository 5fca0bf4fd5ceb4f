"""Independent SQL (DuckDB dialect) for the order-line cleaning and star members.

An independent statement of what the Spark jobs compute, for tests that compare both
over the same tables registered as views under their names (order_feed, ...).
The SQL spells out the landed feed's raw headers, which in the jobs come from the
feed_columns table.
"""

from __future__ import annotations

from lodestar.functions.parsing import MISSING_TOKENS, NUMBER_PATTERN

# Landed raw header, clean name and clean type of the 42 order-line fields, in order.
FEED_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("order_id", "order_id", "int"),
    ("order_item_id", "order_item_id", "int"),
    ("order_date_dateorders", "order_date", "timestamp"),
    ("shipping_date_dateorders", "shipping_date", "timestamp"),
    ("product_card_id", "product_id", "int"),
    ("category_id", "category_id", "int"),
    ("product_name", "product_name", "string"),
    ("product_status", "product_status", "int"),
    ("category_name", "category_name", "string"),
    ("customer_city", "city_wh", "string"),
    ("customer_country", "country_wh", "string"),
    ("customer_state", "state_wh", "string"),
    ("customer_street", "street_wh", "string"),
    ("customer_zipcode", "zipcode_wh", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("customer_id", "customer_id", "int"),
    ("customer_fname", "first_name", "string"),
    ("customer_lname", "last_name", "string"),
    ("customer_segment", "customer_segment", "string"),
    ("department_id", "department_id", "int"),
    ("department_name", "department_name", "string"),
    ("order_city", "shipping_city", "string"),
    ("order_country", "shipping_country", "string"),
    ("order_region", "shipping_region", "string"),
    ("order_state", "shipping_state", "string"),
    ("order_zipcode", "shipping_zipcode", "string"),
    ("market", "market", "string"),
    ("delivery_status", "delivery_status", "string"),
    ("late_delivery_risk", "is_late", "int"),
    ("shipping_mode", "shipping_mode", "string"),
    ("days_for_shipping_real", "actual_shipping_days", "int"),
    ("days_for_shipment_scheduled", "scheduled_shipping_days", "int"),
    ("product_price", "product_price", "double"),
    ("order_item_quantity", "quantity", "int"),
    ("order_item_discount", "discount_amount", "double"),
    ("order_item_discount_rate", "discount_rate", "double"),
    ("order_item_total", "total_amount", "double"),
    ("sales", "sales", "double"),
    ("order_profit_per_order", "profit_per_order", "double"),
    ("order_item_profit_ratio", "profit_ratio", "double"),
    ("type", "payment_type", "string"),
)
CLEAN = [c for _, c, _ in FEED_FIELDS]
_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_TS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"


def _round5(e: str) -> str:
    # Half-up on the shortest decimal text of the double, as Spark rounds doubles.
    return f"CAST(round(TRY_CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE)"


def _int(e: str) -> str:
    return (
        f"CASE WHEN regexp_matches({e}, '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({e} AS DECIMAL(38,18))) AS INTEGER) END"
    )


def _double(e: str) -> str:
    d = f"TRY_CAST({e} AS DOUBLE)"
    return f"CASE WHEN regexp_matches({e}, '{NUMBER_PATTERN}') AND isfinite({d}) THEN {_round5(d)} END"


def timestamp_sql(e: str) -> str:
    """DuckDB form of the feed timestamp rule."""
    return _timestamp(e)


def _timestamp(e: str) -> str:
    g = [f"regexp_extract({e}, '{_TS}', {i})" for i in range(1, 6)]
    text = f"lpad({g[0]}, 2, '0') || '/' || lpad({g[1]}, 2, '0') || '/' || {g[2]} || ' ' || lpad({g[3]}, 2, '0') || ':' || lpad({g[4]}, 2, '0')"
    return f"try_strptime({text}, '%m/%d/%Y %H:%M')"


def _typed(e: str, t: str) -> str:
    return {"int": _int, "double": _double, "timestamp": _timestamp}.get(t, lambda x: x)(e)


_text = ",\n    ".join(
    f"trim(CASE WHEN \"{raw}\" IN ({_TOKENS}) THEN NULL ELSE \"{raw}\" END, ' ') AS {clean}"
    for raw, clean, _ in FEED_FIELDS
)
_typed_cols = ",\n    ".join(f"{_typed(c, t)} AS {c}" for _, c, t in FEED_FIELDS)


def _final_normalized(extra: str = "") -> str:
    cols = []
    for c in CLEAN:
        if c in ("zipcode_wh", "shipping_zipcode"):
            cols.append(f"CAST({_int(c)} AS VARCHAR) AS {c}")
        elif c == "country_wh":
            cols.append("CASE WHEN country_wh = 'EE. UU.' THEN 'United States' ELSE country_wh END AS country_wh")
        elif c == "actual_shipping_days":
            cols.append(
                "coalesce(CAST(date_diff('day', CAST(order_date AS DATE), CAST(shipping_date AS DATE)) AS INTEGER), "
                "actual_shipping_days) AS actual_shipping_days"
            )
        elif c == "scheduled_shipping_days":
            cols.append("coalesce(scheduled_shipping_days, 0) AS scheduled_shipping_days")
        else:
            cols.append(c)
    return ", ".join(cols) + extra


# Feed rows renamed, typed and standardised (copies kept), with landing metadata.
NORMALIZED_LINES_CTE = f"""
feed_text AS (
  SELECT
    {_text},
    extracted_at, received_at, source_file
  FROM order_feed
),
feed_typed AS (
  SELECT
    {_typed_cols},
    extracted_at, received_at, source_file
  FROM feed_text
),
normalized AS (
  SELECT {_final_normalized(", extracted_at, received_at, source_file")} FROM feed_typed
)"""

_STRINGS = [c for _, c, t in FEED_FIELDS if t == "string"]


def _finish(source: str, extra: str = "") -> str:
    """CTEs that finish lines of ``source``: sentinels, imputation, profit fill."""
    sentinel_cols = []
    for _, c, t in FEED_FIELDS:
        if t == "string":
            sentinel_cols.append(f"coalesce(CASE WHEN {c} IN ('', 'null', 'NaN') THEN NULL ELSE {c} END, '-1') AS {c}")
        elif t == "timestamp":
            sentinel_cols.append(f"coalesce({c}, TIMESTAMP '1900-01-01 00:00:00') AS {c}")
        else:
            sentinel_cols.append(c)
    sentinel = ", ".join(sentinel_cols) + extra
    return f"""
filled AS (SELECT {sentinel} FROM {source}),
imp1 AS (SELECT * REPLACE (coalesce(product_price, CASE WHEN sales IS NOT NULL AND quantity IS NOT NULL
    THEN {_round5('sales / nullif(quantity, 0)')} ELSE 0 END) AS product_price) FROM filled),
imp2 AS (SELECT * REPLACE (coalesce(quantity, CASE WHEN sales IS NOT NULL AND product_price IS NOT NULL
    THEN TRY_CAST(trunc(sales / nullif(product_price, 0)) AS INTEGER) ELSE 0 END) AS quantity) FROM imp1),
imp3 AS (SELECT * REPLACE (coalesce(sales, CASE WHEN quantity IS NOT NULL AND product_price IS NOT NULL
    THEN {_round5('quantity * product_price')} ELSE 0 END) AS sales) FROM imp2),
imp4 AS (SELECT * REPLACE (coalesce(discount_amount, CASE WHEN discount_rate IS NOT NULL AND product_price IS NOT NULL
    THEN {_round5('discount_rate * product_price')} ELSE 0 END) AS discount_amount) FROM imp3),
imp5 AS (SELECT * REPLACE (coalesce(discount_rate, CASE WHEN discount_amount IS NOT NULL AND product_price IS NOT NULL
    THEN {_round5('discount_amount / nullif(product_price, 0)')} ELSE 0 END) AS discount_rate) FROM imp4),
imp6 AS (SELECT * REPLACE (coalesce(total_amount, CASE WHEN product_price IS NOT NULL AND discount_amount IS NOT NULL
    THEN {_round5('product_price - discount_amount')} ELSE 0 END) AS total_amount) FROM imp5),
finished AS (SELECT * REPLACE (coalesce(profit_per_order, 0) AS profit_per_order,
    coalesce(profit_ratio, 0) AS profit_ratio) FROM imp6)"""


_cols = ", ".join(CLEAN)
_order_rest = ", ".join(f"{c} DESC NULLS LAST" for c in CLEAN if c != "order_item_id")

# The cleaned, de-duplicated lines (every file and version).
CLEAN_LINES_CTE = NORMALIZED_LINES_CTE + f""",
deduplicated AS (SELECT DISTINCT {_cols} FROM normalized)""" + "," + _finish("deduplicated") + f""",
clean_lines AS (SELECT {_cols} FROM finished)"""


def latest_lines(extra: str, condition: str = "true") -> str:
    """CTEs that end in ``finished``: the latest version of every line among the rows that meet a condition."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY extracted_at DESC NULLS LAST, received_at DESC NULLS LAST, source_file DESC NULLS LAST, {_order_rest}
  ) AS version_rank
  FROM normalized WHERE order_item_id IS NOT NULL AND {condition}
),
latest AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),""" + _finish("latest", extra)


# The latest version of every order line, cleaned, with extracted_at.
CURRENT_LINES_CTE = NORMALIZED_LINES_CTE + "," + latest_lines(", extracted_at") + f""",
current_lines AS (SELECT {_cols}, extracted_at FROM finished)"""

NORMALIZE_ORDER_FIELDS_SQL = f"WITH {NORMALIZED_LINES_CTE}\nSELECT {_cols} FROM normalized"
CLEAN_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE}\nSELECT * FROM clean_lines"
CURRENT_ORDER_LINES_SQL = f"WITH {CURRENT_LINES_CTE}\nSELECT * FROM current_lines"
IMPUTE_ORDER_MEASURES_SQL = (
    f"WITH {CLEAN_LINES_CTE}\nSELECT order_item_id, product_price, quantity, sales, discount_amount, "
    "discount_rate, total_amount FROM clean_lines"
)


def _dimension_sql(key: str, attrs: list[str], columns: list[str], derived: str = "") -> str:
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    members = ", ".join(attrs)
    select = ", ".join(
        "first_name || ' ' || last_name AS full_name" if c == "full_name" else c for c in columns
    )
    return (
        f"WITH {CLEAN_LINES_CTE},\nmembers AS (SELECT DISTINCT {members} FROM clean_lines),\n"
        f"keyed AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {key}, * FROM members)\n"
        f"SELECT {select} FROM keyed"
    )


PRODUCT_DIM_SQL = _dimension_sql(
    "product_key",
    ["product_id", "product_name", "category_id", "category_name", "product_status"],
    ["product_key", "product_id", "product_name", "category_id", "category_name", "product_status"],
)
WAREHOUSE_DIM_SQL = _dimension_sql(
    "warehouse_key",
    ["city_wh", "country_wh", "state_wh", "street_wh", "zipcode_wh", "latitude", "longitude"],
    ["warehouse_key", "street_wh", "city_wh", "country_wh", "state_wh", "zipcode_wh", "latitude", "longitude"],
)
CUSTOMER_DIM_SQL = _dimension_sql(
    "customer_key",
    ["customer_id", "first_name", "last_name", "customer_segment"],
    ["customer_key", "customer_id", "first_name", "last_name", "full_name", "customer_segment"],
)
DEPARTMENT_DIM_SQL = _dimension_sql(
    "department_key", ["department_id", "department_name"], ["department_key", "department_id", "department_name"]
)
SHIPPING_DESTINATION_DIM_SQL = _dimension_sql(
    "shipping_destination_key",
    ["shipping_city", "shipping_country", "shipping_region", "shipping_state", "shipping_zipcode", "market"],
    ["shipping_destination_key", "shipping_city", "shipping_state", "shipping_country", "shipping_region",
     "shipping_zipcode", "market"],
)
DELIVERY_DIM_SQL = _dimension_sql(
    "delivery_key",
    ["shipping_mode", "delivery_status", "is_late"],
    ["delivery_key", "shipping_mode", "delivery_status", "is_late"],
)
