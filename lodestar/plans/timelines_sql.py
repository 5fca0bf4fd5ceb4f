"""Independent SQL (DuckDB dialect) for histories, backlogs and ranks over time.

Each statement compares rows pair by pair or field by field, where the library keeps running sums;
tests compare both.
"""

from __future__ import annotations

from lodestar.plans.order_lines_sql import _TOKENS, CURRENT_LINES_CTE, FEED_FIELDS, NORMALIZED_LINES_CTE, _finish, _int, _typed

_NEVER = "TIMESTAMP '1900-01-01 00:00:00'"

CUSTOMER_HISTORY_AT_ORDER_SQL = f"""
WITH {CURRENT_LINES_CTE},
lines AS (SELECT * FROM current_lines WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date <> {_NEVER}),
orders AS (SELECT customer_id, order_id, min(order_date) AS order_time FROM lines GROUP BY ALL),
placed AS (SELECT l.*, o.order_time FROM lines l JOIN orders o USING (customer_id, order_id)),
known AS (
  SELECT o.customer_id, o.order_id, o.order_time, count(DISTINCT p.order_id) AS earlier_orders,
         CAST(coalesce(sum(CAST(p.sales AS DECIMAL(38,5))), 0) AS DOUBLE) AS earlier_sales, max(p.order_time) AS previous,
         count(p.is_late) FILTER (WHERE p.shipping_date < o.order_time AND p.shipping_date <> {_NEVER}) AS shipped_lines,
         count(*) FILTER (WHERE p.is_late = 1 AND p.shipping_date < o.order_time AND p.shipping_date <> {_NEVER}) AS late
  FROM orders o LEFT JOIN placed p ON p.customer_id = o.customer_id AND p.order_time < o.order_time
  GROUP BY ALL)
SELECT customer_id, order_id, order_time, earlier_orders, earlier_sales,
       date_diff('day', CAST(previous AS DATE), CAST(order_time AS DATE)) AS days_since_previous,
       shipped_lines, CAST(late AS DOUBLE) / nullif(shipped_lines, 0) AS late_share
FROM known"""

DAILY_SHIPPING_BACKLOG_SQL = f"""
WITH {CURRENT_LINES_CTE},
lines AS (
  SELECT market, CAST(order_date AS DATE) AS ordered, CAST(shipping_date AS DATE) AS shipped
  FROM current_lines WHERE order_date <> {_NEVER} AND shipping_date <> {_NEVER}),
days AS (
  SELECT market, CAST(day AS DATE) AS day FROM (SELECT DISTINCT market FROM lines),
         generate_series(DATE '2010-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day))
SELECT d.market, d.day, count(*) FILTER (WHERE l.ordered = d.day) AS ordered_lines,
       count(*) FILTER (WHERE l.shipped = d.day) AS shipped_lines,
       count(*) FILTER (WHERE l.ordered <= d.day AND d.day < l.shipped) AS waiting_lines
FROM days d LEFT JOIN lines l ON l.market = d.market AND least(l.ordered, l.shipped) <= d.day AND greatest(l.ordered, l.shipped) >= d.day
GROUP BY ALL"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH {CURRENT_LINES_CTE},
products AS (
  SELECT product_id, CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))), 0) AS DECIMAL(38,5)) AS sales
  FROM current_lines WHERE product_id IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER o AS place, sum(sales) OVER o AS upto, sum(sales) OVER () AS total
  FROM products WINDOW o AS (ORDER BY sales DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, CAST(place AS INTEGER) AS sales_rank, CAST(sales AS DOUBLE) AS sales,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN upto - sales < 0.8 * total THEN 'A' WHEN upto - sales < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM placed"""

_VARIANT = "product_name, category_id, category_name, product_status"
PRODUCT_DIM_HISTORY_SQL = f"""
WITH {NORMALIZED_LINES_CTE},
described AS (
  SELECT * REPLACE (
    coalesce(CASE WHEN product_name NOT IN ('', 'null', 'NaN') THEN product_name END, '-1') AS product_name,
    coalesce(CASE WHEN category_name NOT IN ('', 'null', 'NaN') THEN category_name END, '-1') AS category_name)
  FROM normalized WHERE product_id IS NOT NULL),
seen AS (
  SELECT DISTINCT ON (product_id, extracted_at) product_id, extracted_at, {_VARIANT} FROM described
  ORDER BY product_id, extracted_at, product_name, category_id NULLS FIRST, category_name, product_status NULLS FIRST),
marked AS (
  SELECT *, row({_VARIANT}) IS DISTINCT FROM lag(row({_VARIANT})) OVER (PARTITION BY product_id ORDER BY extracted_at) AS starts
  FROM seen),
periods AS (SELECT *, lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to FROM marked WHERE starts)
SELECT CAST(row_number() OVER (ORDER BY product_id, extracted_at) AS INTEGER) AS product_key, product_id, {_VARIANT},
       extracted_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods"""

# The current lines are picked anew for every month.
SALES_RESTATEMENT_BY_MONTH_SQL = f"""
WITH {NORMALIZED_LINES_CTE},
received AS (SELECT * FROM normalized WHERE order_item_id IS NOT NULL),{_finish("received", ", extracted_at, received_at AS arrived, source_file")},
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS DATE) AS report_month
  FROM order_feed),
picked AS (
  SELECT report_month, arg_max(order_date, (extracted_at, arrived, source_file)) AS order_date,
         arg_max(sales, (extracted_at, arrived, source_file)) AS sales
  FROM months JOIN finished ON arrived < report_month + INTERVAL 1 MONTH GROUP BY report_month, order_item_id),
known AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, report_month, count(*) AS lines, sum(CAST(sales AS DECIMAL(38,5))) AS sales
  FROM picked WHERE order_date <> {_NEVER} GROUP BY ALL),
spans AS (SELECT order_month, min(report_month) AS since FROM known GROUP BY ALL),
every_month AS (
  SELECT s.order_month, m.report_month, coalesce(k.lines, 0) AS lines, CAST(coalesce(k.sales, 0) AS DOUBLE) AS sales
  FROM spans s JOIN months m ON m.report_month >= s.since LEFT JOIN known k ON k.order_month = s.order_month AND k.report_month = m.report_month)
SELECT *, sales / nullif(last_value(sales) OVER (PARTITION BY order_month ORDER BY report_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS final_share
FROM every_month"""


def _field(raw: str, kind: str) -> str:
    text = f"nullif(trim(CASE WHEN \"{raw}\" IN ({_TOKENS}) THEN NULL ELSE \"{raw}\" END, ' '), '')"
    return f"""
  SELECT order_item_id, extracted_at, '{raw}' AS field, text, CAST({_typed('text', kind)} AS VARCHAR) AS meaning
  FROM (SELECT order_item_id, extracted_at, min({text}) AS text FROM lines GROUP BY ALL)"""


_ZIPCODES = ("zipcode_wh", "shipping_zipcode")
_FIELDS = [(raw, "int" if clean in _ZIPCODES else kind) for raw, clean, kind in FEED_FIELDS if clean != "order_item_id"]
_ITEM = next(raw for raw, clean, _ in FEED_FIELDS if clean == "order_item_id")
ORDER_LINE_CHANGES_SQL = f"""
WITH texts AS (SELECT * EXCLUDE ({_ITEM}), trim(CASE WHEN {_ITEM} IN ({_TOKENS}) THEN NULL ELSE {_ITEM} END, ' ') AS item FROM order_feed),
lines AS (SELECT *, {_int('item')} AS order_item_id FROM texts WHERE {_int('item')} IS NOT NULL),
versions AS ({' UNION ALL '.join(_field(*f) for f in [*_FIELDS, ('order_status', 'string')])}),
pairs AS (
  SELECT order_item_id, extracted_at AS changed_at, field, lag(text) OVER v AS old_value, text AS new_value,
         lag(meaning) OVER v AS old_meaning, meaning, row_number() OVER v AS place
  FROM versions WINDOW v AS (PARTITION BY order_item_id, field ORDER BY extracted_at))
SELECT order_item_id, changed_at, field, old_value, new_value
FROM pairs WHERE place > 1 AND old_meaning IS DISTINCT FROM meaning"""
