"""Analytic reports over current order lines (one row per order_item_id, cleaned).

Every report is a declarative aggregate: partial aggregation runs before each shuffle,
so a product or market that carries a large share of the lines is reduced map-side.
Sums of money run as exact decimal sums (all measures carry at most five decimals) and
are cast back to double, so results do not depend on row order or partitioning.
Windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum
from lodestar.plans.order_lines import CALENDAR_END, CALENDAR_START, SENTINEL_TIMESTAMP


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def dated_lines(current: DataFrame) -> DataFrame:
    """Current lines with a real order date (the 1900 sentinel left out) and order_day."""
    return current.where(F.col("order_date") != F.lit(SENTINEL_TIMESTAMP).cast("timestamp")).withColumn(
        "order_day", F.to_date("order_date")
    )


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def sales_by_department_quarter(current: DataFrame) -> DataFrame:
    """Lines and sales per department and calendar quarter of the order date.

    Only lines whose order date lies in the calendar dimension's span count.
    """
    d = F.to_date("order_date")
    return (
        current.where((d >= F.lit(CALENDAR_START).cast("date")) & (d <= F.lit(CALENDAR_END).cast("date")))
        .groupBy(
            "department_id",
            "department_name",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
        )
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("sales"))
    )


def monthly_sales_by_market(current: DataFrame) -> DataFrame:
    """Orders, lines, sales and profit per market and order month."""
    return (
        dated_lines(current)
        .groupBy("market", month_of(F.col("order_day")).alias("month"))
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum("sales").alias("sales"),
            exact_sum("profit_per_order").alias("profit"),
        )
    )


def late_delivery_rate_by_mode(current: DataFrame) -> DataFrame:
    """Lines, late lines and late share per shipping mode."""
    return current.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_late") == 1).alias("late_lines"),
        ratio(F.count_if(F.col("is_late") == 1), F.count("is_late")).alias("late_rate"),
    )


def shipping_delay_by_market_month(current: DataFrame) -> DataFrame:
    """Average delay against schedule and late share per market and order month."""
    delay = F.col("actual_shipping_days") - F.col("scheduled_shipping_days")
    return (
        dated_lines(current)
        .where(delay.isNotNull())
        .groupBy("market", month_of(F.col("order_day")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(delay).alias("avg_delay_days"),
            ratio(F.count_if(delay > 0), F.count(F.lit(1))).alias("late_share"),
        )
    )


def top_products_by_category(current: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best-selling products per category (ties by smaller product_id).

    product_name is the name on the product's most frequent line in the category
    (ties by the smallest name).
    """
    per_name = current.groupBy("category_name", "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("sales").alias("s")
    )
    per_product = per_name.groupBy("category_name", "product_id").agg(
        exact_sum("s").alias("sales"),
        F.min_by("product_name", F.struct(-F.col("n"), F.col("product_name"))).alias("product_name"),
    )
    w = Window.partitionBy("category_name").orderBy(
        F.col("sales").desc(), F.col("product_id").asc_nulls_last()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category_name", F.col("rank").cast("int"), "product_id", "product_name", "sales")
    )


def segment_revenue(current: DataFrame) -> DataFrame:
    """Customers, orders, sales and average order value per customer segment."""
    return current.groupBy("customer_segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        exact_sum("sales").alias("sales"),
        ratio(exact_sum("sales"), F.countDistinct("order_id")).alias("avg_order_value"),
    )


def profit_margin_by_category(current: DataFrame) -> DataFrame:
    """Sales, profit and margin (profit / sales) per product category."""
    return current.groupBy("category_id", "category_name").agg(
        exact_sum("sales").alias("sales"),
        exact_sum("profit_per_order").alias("profit"),
        ratio(exact_sum("profit_per_order"), exact_sum("sales")).alias("margin"),
    )


def weekday_sales_profile(current: DataFrame) -> DataFrame:
    """Lines and sales by English three-letter day of week of the order."""
    day = F.col("order_day")
    return (
        dated_lines(current)
        .groupBy(
            F.date_format(day, "E").alias("day_of_week"),
            F.dayofweek(day).isin(1, 7).alias("is_weekend"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("sales").alias("sales"),
            ratio(exact_sum("sales"), F.count(F.lit(1))).alias("avg_line_sales"),
        )
    )


PAYMENT_TYPES = ("DEBIT", "TRANSFER", "PAYMENT", "CASH")


def payment_type_sales_pivot(current: DataFrame) -> DataFrame:
    """Sales per market with one column per payment type, the rest, and the total."""
    pt = F.col("payment_type")

    def part(cond: Column) -> Column:
        return F.coalesce(exact_sum(F.when(cond, F.col("sales"))), F.lit(0.0))

    return current.groupBy("market").agg(
        *[part(pt == p).alias(p.lower()) for p in PAYMENT_TYPES],
        part(~pt.isin(*PAYMENT_TYPES) | pt.isNull()).alias("other"),
        part(F.lit(True)).alias("total"),
    )


def customer_order_summary(current: DataFrame) -> DataFrame:
    """Lifetime orders, lines, sales, profit and first/last order day per customer."""
    return (
        dated_lines(current)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum("sales").alias("sales"),
            exact_sum("profit_per_order").alias("profit"),
            F.min("order_day").alias("first_order_day"),
            F.max("order_day").alias("last_order_day"),
        )
    )


def customer_cohort_retention(current: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later."""
    active = (
        dated_lines(current)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_of(F.col("order_day")).alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        )
    )


def order_totals(current: DataFrame) -> DataFrame:
    """Order-level lines, units, sales, total, profit, first order time and market."""
    return (
        current.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            exact_sum("sales").alias("sales"),
            exact_sum("total_amount").alias("total_amount"),
            exact_sum("profit_per_order").alias("profit"),
            F.min("order_date").alias("order_date"),
            F.min("market").alias("market"),
        )
    )


def loss_making_orders(current: DataFrame) -> DataFrame:
    """Orders whose lines together lose money."""
    return (
        current.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("market").alias("market"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum("sales").alias("sales"),
            exact_sum("profit_per_order").alias("p"),
        )
        .where(F.col("p") < 0)
        .select("order_id", "customer_id", "market", "lines", "sales", F.col("p").alias("profit"))
    )


def sales_rollup_by_geography(current: DataFrame) -> DataFrame:
    """Sales with subtotals over market > region > destination country and a grand total."""
    return (
        current.rollup("market", "shipping_region", "shipping_country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("sales").alias("sales"),
            F.grouping_id().alias("gid"),
        )
        .select(
            "market",
            "shipping_region",
            "shipping_country",
            (F.lit(3) - F.bit_count(F.col("gid"))).cast("int").alias("level"),
            "lines",
            "sales",
        )
    )


def sales_cube_segment_mode(current: DataFrame) -> DataFrame:
    """Sales for every grouping of customer segment and shipping mode, with subtotals."""
    return current.cube("customer_segment", "shipping_mode").agg(
        (F.grouping("customer_segment") == 0).alias("grouped_segment"),
        (F.grouping("shipping_mode") == 0).alias("grouped_mode"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("sales"),
        F.count_if(F.col("is_late") == 1).alias("late_lines"),
    ).select(
        "customer_segment", "shipping_mode", "grouped_segment", "grouped_mode",
        "lines", "sales", "late_lines",
    )


def country_sales_rank(current: DataFrame) -> DataFrame:
    """Destination countries ranked by sales within each market (dense rank)."""
    per_country = current.groupBy("market", "shipping_country").agg(exact_sum("sales").alias("s"))
    market = Window.partitionBy("market")
    ranked = Window.partitionBy("market").orderBy(F.col("s").desc())
    return per_country.select(
        "market",
        "shipping_country",
        F.col("s").alias("sales"),
        ratio(F.col("s"), exact_sum("s", market)).alias("share"),
        F.dense_rank().over(ranked).cast("int").alias("sales_rank"),
    )


def _daily_market_sales(current: DataFrame) -> DataFrame:
    return dated_lines(current).groupBy("market", "order_day").agg(exact_sum("sales").alias("s"))


def daily_running_sales(current: DataFrame) -> DataFrame:
    """Daily sales per market with a running total that restarts each calendar year."""
    daily = _daily_market_sales(current)
    ytd = (
        Window.partitionBy("market", F.year("order_day"))
        .orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "market",
        "order_day",
        F.col("s").alias("day_sales"),
        exact_sum("s", ytd).alias("ytd_sales"),
    )


def sales_7day_moving_average(current: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of daily sales per market (gaps count as 0)."""
    daily = _daily_market_sales(current).withColumn(
        "day_number", F.datediff("order_day", F.lit("1970-01-01").cast("date"))
    )
    week = Window.partitionBy("market").orderBy("day_number").rangeBetween(-6, 0)
    return daily.select(
        "market",
        "order_day",
        F.col("s").alias("day_sales"),
        (exact_sum("s", week) / 7.0).alias("avg_7d"),
    )


def department_yoy_growth(current: DataFrame) -> DataFrame:
    """Yearly sales per department with the previous year's sales and the growth."""
    yearly = (
        dated_lines(current)
        .groupBy("department_name", F.year("order_day").alias("year"))
        .agg(exact_sum("sales").alias("s"))
    )
    prior = yearly.select(
        "department_name", (F.col("year") + 1).alias("year"), F.col("s").alias("p")
    )
    return yearly.join(prior, ["department_name", "year"], "left").select(
        "department_name",
        F.col("year").cast("int"),
        F.col("s").alias("sales"),
        F.col("p").alias("prior_sales"),
        (ratio(F.col("s"), F.col("p")) - 1).alias("growth"),
    )


def warehouse_late_share(current: DataFrame) -> DataFrame:
    """Late-delivery share per customer-address location (city, state, country)."""
    return current.groupBy("city_wh", "state_wh", "country_wh").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_late") == 1).alias("late_lines"),
        ratio(F.count_if(F.col("is_late") == 1), F.count(F.lit(1))).alias("late_share"),
    )


def delivery_status_matrix(current: DataFrame) -> DataFrame:
    """Lines per shipping mode and delivery status, with the share within the mode."""
    counts = current.groupBy("shipping_mode", "delivery_status").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(
        "shipping_mode",
        "delivery_status",
        "lines",
        ratio(F.col("lines"), F.sum("lines").over(Window.partitionBy("shipping_mode"))).alias(
            "share_of_mode"
        ),
    )


def repeat_customer_rate(current: DataFrame) -> DataFrame:
    """Share of each market's customers with at least two distinct orders there."""
    per_customer = (
        current.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("market", "customer_id")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    return per_customer.groupBy("market").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        ratio(F.count_if(F.col("orders") >= 2), F.count(F.lit(1))).alias("repeat_rate"),
    )


def basket_size_by_market(current: DataFrame) -> DataFrame:
    """Average lines, units and sales per order in each market."""
    orders = F.countDistinct("order_id")
    return current.groupBy("market").agg(
        orders.alias("orders"),
        ratio(F.count(F.lit(1)), orders).alias("avg_lines"),
        ratio(F.coalesce(F.sum("quantity"), F.lit(0)), orders).alias("avg_units"),
        ratio(exact_sum("sales"), orders).alias("avg_sales"),
    )


def top_customers_by_profit(current: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by profit (ties by smaller customer_id), ranked 1..top.

    The limit runs as a per-partition top-k followed by one merge of at most
    ``top`` rows per partition, never a global sort of all customers.
    """
    per_customer = (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            exact_sum("profit_per_order").alias("p"),
            F.countDistinct("order_id").alias("orders"),
            exact_sum("sales").alias("sales"),
        )
    )
    best = per_customer.orderBy(F.col("p").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("p").desc(), F.col("customer_id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        F.col("p").alias("profit"),
        "orders",
        "sales",
    )


def product_daily_sales(current: DataFrame) -> DataFrame:
    """Lines, units and sales per product and order day (demand-planning input)."""
    return (
        dated_lines(current)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("units"),
            exact_sum("sales").alias("sales"),
        )
    )


def product_price_history(current: DataFrame) -> DataFrame:
    """Distinct unit prices per product, with lines and first/last order day of each."""
    return (
        dated_lines(current)
        .where(F.col("product_id").isNotNull() & F.col("product_price").isNotNull())
        .groupBy("product_id", "product_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )


def shipping_mode_mix_by_region(current: DataFrame) -> DataFrame:
    """Share of each shipping mode in each destination region, with scheduled days."""
    counts = current.groupBy("shipping_region", "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("scheduled_shipping_days").alias("avg_scheduled_days"),
    )
    return counts.select(
        "shipping_region",
        "shipping_mode",
        "lines",
        ratio(F.col("lines"), F.sum("lines").over(Window.partitionBy("shipping_region"))).alias("share"),
        "avg_scheduled_days",
    )


def order_status_by_market(latest_with_status: DataFrame) -> DataFrame:
    """Source order status per market from the latest version of each line."""
    counts = latest_with_status.groupBy("market", "order_status").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select(
        "market",
        "order_status",
        "lines",
        ratio(F.col("lines"), F.sum("lines").over(Window.partitionBy("market"))).alias("share"),
    )
