"""Fulfilment and stock planning: lines that wait for shipment, and products by their share of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum
from lodestar.operators.keys import rank_with_total
from lodestar.plans.order_lines import CALENDAR_END, CALENDAR_START
from lodestar.plans.reports import dated_lines, ratio


def daily_shipping_backlog(current: DataFrame) -> DataFrame:
    """Per market and calendar day: lines ordered, lines shipped, and lines that wait at the day's end.

    A line waits from its order day until the day before it ships.  Each line adds one on the first
    of these days and takes one away on the other, so the work does not grow with how long lines
    wait.  Lines with an unknown order or shipping date are left out; lines ordered before the
    calendar starts are carried into it.
    """
    lines = dated_lines(current)
    known = F.col("shipping_date") > F.lit("1900-01-02").cast("timestamp")
    lines = lines.where(known).select("market", "order_day", F.to_date("shipping_date").alias("ship_day"))
    waits = (F.col("ship_day") > F.col("order_day")).cast("int")
    events = F.array(
        F.struct(F.col("order_day").alias("day"), F.lit(1).alias("ordered"), F.lit(0).alias("shipped"), waits.alias("waiting")),
        F.struct(F.col("ship_day").alias("day"), F.lit(0).alias("ordered"), F.lit(1).alias("shipped"), (-waits).alias("waiting")),
    )
    counts = ("ordered", "shipped", "waiting")
    days = lines.select("market", F.explode(events).alias("e")).select("market", "e.*")
    days = days.groupBy("market", "day").agg(*[F.sum(c).alias(c) for c in counts])
    start, end = (F.lit(d).cast("date") for d in (CALENDAR_START, CALENDAR_END))
    calendar = days.select("market").distinct().select("market", F.explode(F.sequence(start, end)).alias("day"), *[F.lit(0).cast("long").alias(c) for c in counts])
    days = days.unionByName(calendar).groupBy("market", "day").agg(*[F.sum(c).alias(c) for c in counts])
    waiting = F.sum("waiting").over(Window.partitionBy("market").orderBy("day"))
    return days.select(
        "market", "day", F.col("ordered").alias("ordered_lines"), F.col("shipped").alias("shipped_lines"), waiting.alias("waiting_lines")
    ).where(F.col("day").between(start, end))


def product_abc_classes(current: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """All products by sales, with their running share of all sales and the class it puts them in.

    The product that crosses a limit still belongs to the better class.  Without positive sales in
    total there are no shares, and every product is in class C.
    """
    sales = F.round(F.coalesce(exact_sum("sales"), F.lit(0.0)), 5)
    products = current.where("product_id IS NOT NULL").groupBy("product_id").agg(sales.alias("sales"))
    ranked = rank_with_total(products.withColumn("__order", -F.col("sales")), "sales_rank", ["__order", "product_id"], "sales", "__upto")
    whole = F.when(F.lit(ranked.total) > 0, F.lit(ranked.total))
    before = ratio(F.col("__upto") - F.col("sales"), whole)
    kind = F.when(before < a - 1e-12, "A").when(before < b - 1e-12, "B").otherwise("C")
    return ranked.df.select("product_id", "sales_rank", "sales", ratio(F.col("__upto"), whole).alias("cumulative_share"), kind.alias("abc_class"))
