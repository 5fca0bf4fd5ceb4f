"""Independent SQL (DuckDB dialect) for withdrawn files, redacted members and late-delivery hotspots.

Each statement works everything out anew from the feed, where the library corrects stored tables
or skips rare values; tests compare both.
"""

from __future__ import annotations

from itertools import combinations

from lodestar.plans.order_lines_sql import (
    CLEAN_ORDER_LINES_SQL,
    CURRENT_LINES_CTE,
    CUSTOMER_DIM_SQL,
    NORMALIZED_LINES_CTE,
    WAREHOUSE_DIM_SQL,
    latest_lines,
)

_WITHDRAWN = """
  SELECT source_file FROM (SELECT source_file, count(*) AS landed FROM order_feed GROUP BY ALL) JOIN feed_files USING (source_file)
  GROUP BY source_file HAVING bool_or(declared_rows <> landed) AND NOT coalesce(bool_or(declared_rows = landed), false)"""


def _lines_of(files: str) -> str:
    """Current lines picked from the feed files that meet a condition."""
    return f"(WITH {NORMALIZED_LINES_CTE}, {latest_lines(', source_file', files)} SELECT order_item_id, source_file, sales FROM finished)"


WITHDRAW_MISMATCHED_FILES_SQL = f"""
WITH withdrawn AS ({_WITHDRAWN}),
before AS {_lines_of("true")},
after AS {_lines_of("source_file NOT IN (FROM withdrawn)")}
SELECT order_item_id, b.source_file AS withdrawn_file, a.source_file AS restored_file, b.sales AS sales_before, a.sales AS sales_after
FROM before b LEFT JOIN after a USING (order_item_id) WHERE b.source_file IN (FROM withdrawn)"""

_SAME_PLACE = " AND ".join(
    f"l.{c} IS NOT DISTINCT FROM w.{c}" for c in ("city_wh", "country_wh", "state_wh", "street_wh", "zipcode_wh", "latitude", "longitude")
)
REDACT_INACTIVE_CUSTOMERS_SQL = f"""
WITH lines AS MATERIALIZED ({CLEAN_ORDER_LINES_SQL}),
active AS (SELECT DISTINCT customer_id FROM lines WHERE order_date >= TIMESTAMP '2020-07-01'),
used AS MATERIALIZED (SELECT l.* FROM lines l JOIN active a ON l.customer_id IS NOT DISTINCT FROM a.customer_id),
members AS (
  SELECT 'customer_dim' AS table_name, customer_key AS member_key, full_name AS personal_text, '-1 -1' AS removed,
         NOT EXISTS (FROM used l WHERE l.customer_id IS NOT DISTINCT FROM c.customer_id) AS redacted FROM ({CUSTOMER_DIM_SQL}) c
  UNION ALL
  SELECT 'warehouse_dim', warehouse_key, street_wh, '-1', NOT EXISTS (FROM used l WHERE {_SAME_PLACE}) FROM ({WAREHOUSE_DIM_SQL}) w)
SELECT table_name, member_key, CASE WHEN redacted THEN removed ELSE personal_text END AS personal_text, redacted FROM members"""

_CONDITIONS = (
    "shipping_mode", "market", "shipping_region", "shipping_country", "shipping_city",
    "customer_segment", "department_name", "category_name", "product_name", "payment_type",
)
_ALL = ", ".join(_CONDITIONS)
_SETS = ", ".join(f"({', '.join(s)})" for size in range(4) for s in combinations(_CONDITIONS, size))
_GIVEN = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _CONDITIONS)
_WIDER = " AND ".join(f"(b.{c} IS NULL OR b.{c} = s.{c})" for c in _CONDITIONS)
LATE_DELIVERY_HOTSPOTS_SQL = f"""
WITH {CURRENT_LINES_CTE},
counted AS (
  SELECT {_ALL}, count(*) AS lines, count(*) FILTER (WHERE is_late = 1) AS late_lines
  FROM current_lines WHERE is_late IS NOT NULL GROUP BY GROUPING SETS ({_SETS})),
segments AS (
  SELECT *, {_GIVEN} AS given FROM counted WHERE lines * 100 >= (SELECT max(lines) FROM counted))
SELECT {", ".join(f"s.{c}" for c in _CONDITIONS)}, s.lines, s.late_lines, s.late_lines / s.lines AS late_share,
       max(b.late_lines / b.lines) AS broader_share
FROM segments s JOIN segments b ON b.given = s.given - 1 AND {_WIDER}
GROUP BY ALL HAVING bool_and(20 * (s.late_lines * b.lines - b.late_lines * s.lines) >= s.lines * b.lines)"""
