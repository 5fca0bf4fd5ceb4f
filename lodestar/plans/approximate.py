"""Approximate reports over current lines: distinct customers, delay quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.sketches import heavy_hitter_candidates
from lodestar.plans.reports import dated_lines, month_of


def approx_distinct_customers_by_market_month(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per market and order month."""
    return (
        dated_lines(current)
        .groupBy("market", month_of(F.col("order_day")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_shipping_delay_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of (actual - scheduled) days per shipping mode.

    Each quantile is an observed delay whose rank is within lines / accuracy of exact.
    """
    delay = F.col("actual_shipping_days") - F.col("scheduled_shipping_days")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(delay.isNotNull())
        .groupBy("shipping_mode")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "shipping_mode",
            "lines",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_hitter_products(current: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Products with at least ``share`` of all units, found with bounded memory.

    Per-partition Misra-Gries summaries of ``k`` counters nominate candidates (every true
    heavy hitter's estimate is within total/(k+1) of its units); only candidates, a set
    bounded by 1 / (share - 1/(k+1)), are then counted exactly with a broadcast semi-join.
    """
    units = F.coalesce(F.col("quantity"), F.lit(0))
    lines = current.where(F.col("product_id").isNotNull()).select("product_id", units.alias("units"))
    total = lines.agg(F.sum("units")).first()[0] or 0
    if total <= 0:
        return lines.sparkSession.createDataFrame([], "product_id int, units bigint, share double")
    slack = total / (k + 1)
    candidates = heavy_hitter_candidates(lines, "product_id", "units", k).where(
        F.col("estimate") >= share * total - slack
    )
    exact = (
        lines.join(F.broadcast(candidates.select(F.col("item").cast("int").alias("product_id"))), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )
    return exact.where(F.col("units") >= share * total).select(
        "product_id", "units", (F.col("units") / F.lit(float(total))).alias("share")
    )
