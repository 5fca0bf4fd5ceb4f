"""Independent SQL (DuckDB dialect) for the reports over current lines.

Each statement restates a report of ``lodestar.plans.reports`` independently, over the
tables registered as views under their names; tests compare both.
"""

from __future__ import annotations

from lodestar.plans.order_lines_sql import CURRENT_LINES_CTE


def _sum(e: str) -> str:
    return f"CAST(sum(CAST({e} AS DECIMAL(38,5))) AS DOUBLE)"


def _with(body: str) -> str:
    return f"""WITH {CURRENT_LINES_CTE},
dated AS (SELECT *, CAST(order_date AS DATE) AS order_day FROM current_lines
          WHERE order_date <> TIMESTAMP '1900-01-01 00:00:00')
{body}"""


SALES_BY_DEPARTMENT_QUARTER_SQL = _with(f"""
SELECT department_id, department_name, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, count(*) AS lines, {_sum('sales')} AS sales
FROM current_lines
WHERE CAST(order_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
GROUP BY ALL""")

MONTHLY_SALES_BY_MARKET_SQL = _with(f"""
SELECT market, CAST(date_trunc('month', order_day) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       count(*) AS lines, {_sum('sales')} AS sales, {_sum('profit_per_order')} AS profit
FROM dated GROUP BY ALL""")

LATE_DELIVERY_RATE_BY_MODE_SQL = _with("""
SELECT shipping_mode, count(*) AS lines, count(*) FILTER (WHERE is_late = 1) AS late_lines,
       CAST(count(*) FILTER (WHERE is_late = 1) AS DOUBLE) / nullif(count(is_late), 0) AS late_rate
FROM current_lines GROUP BY ALL""")

SHIPPING_DELAY_BY_MARKET_MONTH_SQL = _with("""
SELECT market, CAST(date_trunc('month', order_day) AS DATE) AS month, count(*) AS lines,
       avg(actual_shipping_days - scheduled_shipping_days) AS avg_delay_days,
       CAST(count(*) FILTER (WHERE actual_shipping_days - scheduled_shipping_days > 0) AS DOUBLE) / count(*) AS late_share
FROM dated WHERE actual_shipping_days IS NOT NULL AND scheduled_shipping_days IS NOT NULL
GROUP BY ALL""")

SEGMENT_REVENUE_SQL = _with(f"""
SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       {_sum('sales')} AS sales,
       CAST(sum(CAST(sales AS DECIMAL(38,5))) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM current_lines GROUP BY ALL""")

PROFIT_MARGIN_BY_CATEGORY_SQL = _with(f"""
SELECT category_id, category_name, {_sum('sales')} AS sales, {_sum('profit_per_order')} AS profit,
       {_sum('profit_per_order')} / nullif({_sum('sales')}, 0) AS margin
FROM current_lines GROUP BY ALL""")

WEEKDAY_SALES_PROFILE_SQL = _with(f"""
SELECT strftime(order_day, '%a') AS day_of_week, dayofweek(order_day) IN (0, 6) AS is_weekend,
       count(*) AS lines, {_sum('sales')} AS sales, {_sum('sales')} / count(*) AS avg_line_sales
FROM dated GROUP BY ALL""")

PAYMENT_TYPE_SALES_PIVOT_SQL = _with("""
SELECT market,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))) FILTER (WHERE payment_type = 'DEBIT'), 0) AS DOUBLE) AS debit,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))) FILTER (WHERE payment_type = 'TRANSFER'), 0) AS DOUBLE) AS transfer,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))) FILTER (WHERE payment_type = 'PAYMENT'), 0) AS DOUBLE) AS payment,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))) FILTER (WHERE payment_type = 'CASH'), 0) AS DOUBLE) AS cash,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN ('DEBIT', 'TRANSFER', 'PAYMENT', 'CASH')), 0) AS DOUBLE) AS other,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,5))), 0) AS DOUBLE) AS total
FROM current_lines GROUP BY ALL""")

CUSTOMER_ORDER_SUMMARY_SQL = _with(f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, {_sum('sales')} AS sales,
       {_sum('profit_per_order')} AS profit, min(order_day) AS first_order_day, max(order_day) AS last_order_day
FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL""")

ORDER_TOTALS_SQL = _with(f"""
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {_sum('sales')} AS sales,
       {_sum('total_amount')} AS total_amount, {_sum('profit_per_order')} AS profit,
       min(order_date) AS order_date, min(market) AS market
FROM current_lines WHERE order_id IS NOT NULL GROUP BY ALL""")

LOSS_MAKING_ORDERS_SQL = _with(f"""
SELECT order_id, min(customer_id) AS customer_id, min(market) AS market, count(*) AS lines,
       {_sum('sales')} AS sales, {_sum('profit_per_order')} AS profit
FROM current_lines WHERE order_id IS NOT NULL GROUP BY ALL
HAVING sum(CAST(profit_per_order AS DECIMAL(38,5))) < 0""")

COUNTRY_SALES_RANK_SQL = _with("""
SELECT market, shipping_country, CAST(s AS DOUBLE) AS sales,
       CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY market) AS DOUBLE), 0) AS share,
       CAST(dense_rank() OVER (PARTITION BY market ORDER BY s DESC) AS INTEGER) AS sales_rank
FROM (SELECT market, shipping_country, sum(CAST(sales AS DECIMAL(38,5))) AS s FROM current_lines GROUP BY ALL)""")

DAILY_RUNNING_SALES_SQL = _with("""
SELECT market, order_day, CAST(s AS DOUBLE) AS day_sales,
       CAST(sum(s) OVER (PARTITION BY market, year(order_day) ORDER BY order_day) AS DOUBLE) AS ytd_sales
FROM (SELECT market, order_day, sum(CAST(sales AS DECIMAL(38,5))) AS s FROM dated GROUP BY ALL)""")

SALES_7DAY_MOVING_AVERAGE_SQL = _with("""
SELECT market, order_day, CAST(s AS DOUBLE) AS day_sales,
       CAST(sum(s) OVER (PARTITION BY market ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM (SELECT market, order_day, sum(CAST(sales AS DECIMAL(38,5))) AS s FROM dated GROUP BY ALL)""")

DEPARTMENT_YOY_GROWTH_SQL = _with("""
, yearly AS (SELECT department_name, CAST(year(order_day) AS INTEGER) AS year, sum(CAST(sales AS DECIMAL(38,5))) AS s
             FROM dated GROUP BY ALL)
SELECT y.department_name, y.year, CAST(y.s AS DOUBLE) AS sales, CAST(p.s AS DOUBLE) AS prior_sales,
       CAST(y.s AS DOUBLE) / nullif(CAST(p.s AS DOUBLE), 0) - 1 AS growth
FROM yearly y LEFT JOIN yearly p ON p.department_name = y.department_name AND p.year = y.year - 1""").replace(
    "\n, yearly", ",\nyearly"
)

WAREHOUSE_LATE_SHARE_SQL = _with("""
SELECT city_wh, state_wh, country_wh, count(*) AS lines, count(*) FILTER (WHERE is_late = 1) AS late_lines,
       CAST(count(*) FILTER (WHERE is_late = 1) AS DOUBLE) / count(*) AS late_share
FROM current_lines GROUP BY ALL""")

DELIVERY_STATUS_MATRIX_SQL = _with("""
SELECT shipping_mode, delivery_status, n AS lines, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY shipping_mode) AS share_of_mode
FROM (SELECT shipping_mode, delivery_status, count(*) AS n FROM current_lines GROUP BY ALL)""")

REPEAT_CUSTOMER_RATE_SQL = _with("""
SELECT market, count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE o >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT market, customer_id, count(DISTINCT order_id) AS o FROM current_lines
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL""")

BASKET_SIZE_BY_MARKET_SQL = _with("""
SELECT market, count(DISTINCT order_id) AS orders,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_lines,
       CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_units,
       CAST(sum(CAST(sales AS DECIMAL(38,5))) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_sales
FROM current_lines GROUP BY ALL""")

TOP_CUSTOMERS_BY_PROFIT_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY p DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(p AS DOUBLE) AS profit, orders, sales
FROM (SELECT customer_id, sum(CAST(profit_per_order AS DECIMAL(38,5))) AS p,
             count(DISTINCT order_id) AS orders, {_sum('sales')} AS sales
      FROM current_lines WHERE customer_id IS NOT NULL GROUP BY ALL)
ORDER BY p DESC, customer_id LIMIT 100""")

PRODUCT_DAILY_SALES_SQL = _with(f"""
SELECT product_id, order_day, count(*) AS lines, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, {_sum('sales')} AS sales
FROM dated WHERE product_id IS NOT NULL GROUP BY ALL""")

PRODUCT_PRICE_HISTORY_SQL = _with("""
SELECT product_id, product_price, count(*) AS lines, min(order_day) AS first_day, max(order_day) AS last_day
FROM dated WHERE product_id IS NOT NULL AND product_price IS NOT NULL GROUP BY ALL""")

SHIPPING_MODE_MIX_BY_REGION_SQL = _with("""
SELECT shipping_region, shipping_mode, n AS lines, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY shipping_region) AS share,
       avg_scheduled_days
FROM (SELECT shipping_region, shipping_mode, count(*) AS n, avg(scheduled_shipping_days) AS avg_scheduled_days
      FROM current_lines GROUP BY ALL)""")

SALES_ROLLUP_BY_GEOGRAPHY_SQL = _with(f"""
SELECT market, shipping_region, shipping_country,
       CAST(3 - bit_count(CAST(grouping(market, shipping_region, shipping_country) AS INTEGER)) AS INTEGER) AS level,
       count(*) AS lines, {_sum('sales')} AS sales
FROM current_lines GROUP BY ROLLUP (market, shipping_region, shipping_country)""")

SALES_CUBE_SEGMENT_MODE_SQL = _with(f"""
SELECT customer_segment, shipping_mode, grouping(customer_segment) = 0 AS grouped_segment,
       grouping(shipping_mode) = 0 AS grouped_mode, count(*) AS lines, {_sum('sales')} AS sales,
       count(*) FILTER (WHERE is_late = 1) AS late_lines
FROM current_lines GROUP BY CUBE (customer_segment, shipping_mode)""")

CUSTOMER_COHORT_RETENTION_SQL = _with("""
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_day) AS DATE) AS month
             FROM dated WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size""").replace("\n, active", ",\nactive")

TOP_PRODUCTS_BY_CATEGORY_SQL = _with("""
, per_name AS (SELECT category_name, product_id, product_name, count(*) AS n, sum(CAST(sales AS DECIMAL(38,5))) AS s
               FROM current_lines GROUP BY ALL),
per_product AS (SELECT category_name, product_id, CAST(sum(s) AS DOUBLE) AS sales,
                       arg_min(product_name, (-n, product_name)) AS product_name
                FROM per_name GROUP BY ALL),
top_ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY sales DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank
           FROM per_product)
SELECT category_name, rank, product_id, product_name, sales FROM top_ranked WHERE rank <= 3""").replace(
    "\n, per_name", ",\nper_name"
)
