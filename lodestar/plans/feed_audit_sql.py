"""Independent SQL (DuckDB dialect) for the feed-quality reports, compared with the jobs in tests."""

from __future__ import annotations

from lodestar.functions.parsing import MISSING_TOKENS
from lodestar.plans.order_lines_sql import NORMALIZED_LINES_CTE, timestamp_sql

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _std(col: str) -> str:
    return f"trim(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END, ' ')"


RECONCILE_FEED_FILES_SQL = """
WITH landed AS (SELECT source_file, count(*) AS landed_rows FROM order_feed GROUP BY ALL),
rows AS (
  SELECT f.file_id, f.source_file, f.declared_rows, coalesce(l.landed_rows, 0) AS landed_rows
  FROM feed_files f LEFT JOIN landed l USING (source_file)
  UNION ALL
  SELECT NULL, l.source_file, NULL, l.landed_rows FROM landed l
  WHERE l.source_file NOT IN (SELECT source_file FROM feed_files)
)
SELECT file_id, source_file, declared_rows, landed_rows,
  CASE WHEN landed_rows = 0 THEN 'missing' WHEN file_id IS NULL THEN 'unannounced'
       WHEN declared_rows IS NULL THEN 'unknown' WHEN declared_rows = landed_rows THEN 'match'
       ELSE 'mismatch' END AS status
FROM rows"""

LATE_ARRIVING_LINES_SQL = f"""
WITH {NORMALIZED_LINES_CTE},
lagged AS (SELECT source_file, epoch(CAST(extracted_at AS TIMESTAMP)) - epoch(order_date) AS lag FROM normalized
           WHERE order_date IS NOT NULL)
SELECT source_file, count(*) AS late_rows, CAST(max(floor(lag / 86400)) AS INTEGER) AS max_lag_days
FROM lagged WHERE lag > 30 * 86400 GROUP BY ALL"""

UNPARSEABLE_TIMESTAMP_REPORT_SQL = f"""
WITH texts AS (
  SELECT 'order_date' AS column_name, {_std('order_date_dateorders')} AS raw_value FROM order_feed
  UNION ALL
  SELECT 'shipping_date', {_std('shipping_date_dateorders')} FROM order_feed
)
SELECT column_name, raw_value, count(*) AS rows FROM texts
WHERE raw_value IS NOT NULL AND {timestamp_sql('raw_value')} IS NULL
GROUP BY ALL"""

DUPLICATE_LINE_REPORT_SQL = """
WITH keyed AS (SELECT trim(order_item_id, ' ') AS k, * FROM order_feed WHERE order_item_id IS NOT NULL),
counts AS (
  SELECT k AS order_item_id_raw, count(*) AS rows FROM keyed GROUP BY ALL HAVING count(*) > 1
),
full_rows AS (SELECT k, count(*) AS d FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL),
versions AS (
  SELECT k, count(*) AS v FROM (SELECT DISTINCT * EXCLUDE (source_file, extracted_at, received_at) FROM keyed)
  GROUP BY ALL
)
SELECT c.order_item_id_raw, c.rows, c.rows - f.d AS exact_copies, v.v AS versions
FROM counts c JOIN full_rows f ON f.k = c.order_item_id_raw JOIN versions v ON v.k = c.order_item_id_raw"""

FEED_ARRIVAL_LAG_SQL = f"""
WITH {NORMALIZED_LINES_CTE},
lagged AS (
  SELECT CAST(date_trunc('month', CAST(received_at AS DATE)) AS DATE) AS arrival_month, source_file,
         (epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(order_date)) / 3.6e9 AS lag_hours
  FROM normalized WHERE order_date IS NOT NULL
)
SELECT arrival_month, count(DISTINCT source_file) AS files, count(*) AS lines, avg(lag_hours) AS avg_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 720) AS late_lines
FROM lagged GROUP BY ALL"""
