"""What was known about a customer at some moment: order histories, and who will order again."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum
from lodestar.operators.timelines import totals_before
from lodestar.plans.order_lines import SENTINEL_TIMESTAMP
from lodestar.plans.reports import dated_lines, ratio

SCORING_DAY = "2024-07-01"
# Columns of a line that each job reads.
HISTORY_COLUMNS = ("customer_id", "order_id", "order_date", "shipping_date", "sales", "is_late")
PURCHASE_COLUMNS = ("customer_id", "order_id", "order_date", "sales")
_FEATURES = ("recency", "tenure", "orders", "spent", "orders_90", "orders_365", "orders_730", "pace", "overdue")


def _customer_lines(current: DataFrame) -> DataFrame:
    return dated_lines(current).where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())


def customer_history_at_order(current: DataFrame) -> DataFrame:
    """One row per order: what the customer had ordered and received before it was placed.

    An order is placed with its earliest line.  Earlier orders are the customer's with an earlier
    time; their lines count as shipped once their shipping date has passed and it is known whether
    they came late.  Orders and shipments form one timeline per customer, so later rows change nothing.
    """
    zero = F.lit(0.0)
    shipments = _customer_lines(current).groupBy("customer_id", "order_id", "shipping_date").agg(
        F.min("order_date").alias("order_date"),
        exact_sum("sales").alias("sales"),
        F.count("is_late").cast("double").alias("shipped"),
        F.count_if(F.col("is_late") == 1).cast("double").alias("late"),
    )
    known = (F.col("shipped") > 0) & (F.col("shipping_date") != F.lit(SENTINEL_TIMESTAMP).cast("timestamp"))
    orders = shipments.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("placed"),
        F.coalesce(exact_sum("sales"), zero).alias("sales"),
        F.collect_list(F.when(known, F.struct("shipping_date", "shipped", "late"))).alias("shipments"),
    )

    def event(at: Column, order_id: Column, orders: Column, sales: Column, placed: Column, shipped: Column, late: Column) -> Column:
        names = {"at": at, "order_id": order_id, "orders": orders, "sales": sales, "placed": placed, "shipped": shipped, "late": late}
        return F.struct(*[c.alias(name) for name, c in names.items()])

    placed = F.col("placed")
    order = event(placed, F.col("order_id"), F.lit(1.0), F.col("sales"), placed, zero, zero)
    none = F.lit(None)
    arrived = F.transform(
        "shipments",
        lambda s: event(F.greatest(placed, s["shipping_date"]), none.cast("int"), zero, zero, none.cast("timestamp"), s["shipped"], s["late"]),
    )
    events = orders.select("customer_id", F.explode(F.concat(F.array(order), arrived)).alias("e")).select("customer_id", "e.*")
    past = totals_before(events, "customer_id", "at", ["orders", "sales", "shipped", "late"], ["placed"])
    return past.where("order_id IS NOT NULL").select(
        "customer_id",
        "order_id",
        F.col("at").alias("order_time"),
        F.col("orders").cast("bigint").alias("earlier_orders"),
        F.col("sales").alias("earlier_sales"),
        F.datediff("at", "placed").alias("days_since_previous"),
        F.col("shipped").cast("bigint").alias("shipped_lines"),
        ratio(F.col("late"), F.col("shipped")).alias("late_share"),
    )


def purchase_features(current: DataFrame, day: Column) -> DataFrame:
    """What each customer had bought before ``day``: how often, how much, how recently and how regularly."""
    lines = _customer_lines(current).where(F.col("order_date") < day)
    # Lines to orders first, so that a customer with many lines is small before orders are counted.
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_day").alias("placed"), exact_sum("sales").alias("sales"))
    age = F.datediff(day, "placed")
    counted = orders.groupBy("customer_id").agg(
        F.min(age).cast("double").alias("last"),
        F.max(age).cast("double").alias("first"),
        F.count("*").cast("double").alias("n"),
        F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("sales"),
        *[F.log1p(F.count_if(age <= days)).alias(f"orders_{days}") for days in (90, 365, 730)],
    )
    gap = F.col("first") / F.col("n")
    return counted.select(
        "customer_id",
        F.log1p("last").alias("recency"),
        F.log1p("first").alias("tenure"),
        F.log1p("n").alias("orders"),
        F.log1p(F.greatest("sales", F.lit(0.0))).alias("spent"),
        *[f"orders_{days}" for days in (90, 365, 730)],
        F.log1p(gap).alias("pace"),
        F.log1p(F.col("last") / (gap + 1)).alias("overdue"),
    )


def train_repurchase_model(current: DataFrame, day: str = SCORING_DAY) -> PipelineModel | None:
    """Learn from the year before ``day`` which customers order again within a year.

    Features end where that year begins and labels end with it, so nothing from ``day`` on is read.
    None if nobody had ordered before that year.
    """
    end = F.lit(day).cast("timestamp")
    start = F.add_months(F.lit(day).cast("date"), -12).cast("timestamp")
    again = _customer_lines(current).where((F.col("order_date") >= start) & (F.col("order_date") < end)).select("customer_id").distinct()
    known = purchase_features(current, start).join(again.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    if known.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(known)


def score_repurchase(current: DataFrame, model: PipelineModel | None, day: str = SCORING_DAY) -> DataFrame:
    """For every customer with an order before ``day``, how likely the next one follows within a year.

    Without a model nothing is known, and each customer gets one half.
    """
    customers = purchase_features(current, F.lit(day).cast("timestamp"))
    if model is None:
        return customers.select("customer_id", F.lit(0.5).alias("repurchase_probability"))
    return model.transform(customers).select("customer_id", vector_to_array("probability")[1].alias("repurchase_probability"))
