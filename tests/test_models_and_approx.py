"""Held-out quality of the models and error bounds of the approximate reports."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lodestar.jobs import analytics, common
from lodestar.plans import customers


def test_late_delivery_classifier_auc(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    cur = common.current(spark, d)
    scored = analytics.late_delivery_classifier(spark, d).join(
        cur.select("order_item_id", F.col("is_late").cast("double").alias("label")), "order_item_id"
    ).where("label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(scored)
    assert auc >= 0.65


def test_shipping_days_regressor_beats_median(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    cur = common.current(spark, d)
    train = cur.where("order_date < '2024-01-01' AND order_date <> '1900-01-01' AND actual_shipping_days IS NOT NULL")
    median = train.agg(F.percentile("actual_shipping_days", 0.5)).first()[0]
    got = analytics.shipping_days_regressor(spark, d).join(cur.select("order_item_id", "actual_shipping_days"), "order_item_id")
    mae, base = got.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_shipping_days"))),
        F.avg(F.abs(F.lit(median) - F.col("actual_shipping_days"))),
    ).first()
    assert mae <= 0.95 * base


def test_approximate_distinct_customers_within_bounds(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    cur = common.current(spark, d)
    est = analytics.approx_distinct_customers_by_market_month(spark, d)
    exact = (
        cur.where("order_date <> '1900-01-01'")
        .groupBy("market", F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    both = est.join(exact, ["market", "month"], "full").collect()
    assert all(r.customers is not None and r.exact is not None for r in both)
    errors = [abs(r.customers - r.exact) / max(r.exact, 1) for r in both]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_are_exactly_the_products_over_one_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    cur = common.current(spark, d).where("product_id IS NOT NULL")
    units = cur.select("product_id", F.coalesce("quantity", F.lit(0)).alias("u"))
    total = units.agg(F.sum("u")).first()[0]
    exact = {r.product_id: r.s for r in units.groupBy("product_id").agg(F.sum("u").alias("s")).collect()}
    got = {r.product_id: r.units for r in analytics.approx_heavy_hitter_products(spark, d).collect()}
    assert set(got) == {p for p, s in exact.items() if s >= 0.01 * total}
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_delay_quantiles_rank_within_one_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    cur = common.current(spark, d)
    delays = {}
    for r in cur.select("shipping_mode", (F.col("actual_shipping_days") - F.col("scheduled_shipping_days")).alias("x")).where("x IS NOT NULL").collect():
        delays.setdefault(r.shipping_mode, []).append(r.x)
    for r in analytics.approx_shipping_delay_quantiles(spark, d).collect():
        xs = sorted(delays[r.shipping_mode])
        n = len(xs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_shipping_days_are_learned_from_stored_features(spark, data_dir):
    predicted = analytics.shipping_days_regressor(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in predicted.inputFiles() if "order_feed" in f]
