"""Report jobs: each reads the feed from a folder and reports over its current lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.parsing import null_missing_tokens, trim_spaces
from lodestar.jobs import common
from lodestar.operators.cleaning import STRING_SENTINEL_SOURCES
from lodestar.plans import reports as R
from lodestar.plans.order_lines import VERSION_COLUMNS, latest_line_versions


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return common.current(spark, folder)


def sales_by_department_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_department_quarter(_current(spark, folder))


def monthly_sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales_by_market(_current(spark, folder))


def late_delivery_rate_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_delivery_rate_by_mode(_current(spark, folder))


def shipping_delay_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.shipping_delay_by_market_month(_current(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_by_category(_current(spark, folder))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.segment_revenue(_current(spark, folder))


def profit_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.profit_margin_by_category(_current(spark, folder))


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekday_sales_profile(_current(spark, folder))


def payment_type_sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return R.payment_type_sales_pivot(_current(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_order_summary(_current(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_cohort_retention(_current(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_totals(_current(spark, folder))


def loss_making_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.loss_making_orders(_current(spark, folder))


def sales_rollup_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_rollup_by_geography(_current(spark, folder))


def sales_cube_segment_mode(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_cube_segment_mode(_current(spark, folder))


def country_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return R.country_sales_rank(_current(spark, folder))


def daily_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_running_sales(_current(spark, folder))


def sales_7day_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_7day_moving_average(_current(spark, folder))


def department_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.department_yoy_growth(_current(spark, folder))


def warehouse_late_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.warehouse_late_share(_current(spark, folder))


def delivery_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return R.delivery_status_matrix(_current(spark, folder))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeat_customer_rate(_current(spark, folder))


def basket_size_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return R.basket_size_by_market(_current(spark, folder))


def top_customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_customers_by_profit(_current(spark, folder))


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_daily_sales(_current(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_price_history(_current(spark, folder))


def shipping_mode_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return R.shipping_mode_mix_by_region(_current(spark, folder))


def order_status_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Source order status (trimmed, missing tokens as NULL) of each line's latest version."""
    feed = common.feed(spark, folder)
    latest = latest_line_versions(feed, common.fields(spark, folder), keep=(*VERSION_COLUMNS, "order_status"))
    picked = latest.select(
        "market", null_missing_tokens(trim_spaces(F.col("order_status"))).alias("order_status")
    )
    market = F.coalesce(
        F.when(~F.col("market").isin(*STRING_SENTINEL_SOURCES), F.col("market")), F.lit("-1")
    )
    return R.order_status_by_market(picked.withColumn("market", market))
