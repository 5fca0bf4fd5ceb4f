"""Recommended products on made-up purchases, and their hits in the year after the scoring day."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.jobs import analytics, warehouse
from lodestar.plans.recommendations import recommend_products

SCHEMA = "customer_id int, product_id int, category_id int, order_date timestamp"
BEFORE, AFTER = dt.datetime(2024, 6, 30, 23), dt.datetime(2024, 7, 1)


def _by_customer(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.customer_id, r["rank"])):
        found.setdefault(r.customer_id, []).append(r.product_id)
        assert r["rank"] == len(found[r.customer_id])
    return found


def test_tastes_lead_and_later_lines_change_nothing(spark):
    # Products 0-19 belong to category 0, 20-39 to category 1; each customer buys ten of one category only.
    bought = {c: [20 * (c % 2) + (c // 2 + i) % 20 for i in range(10)] for c in range(40)}
    rows = [(c, p, p // 20, BEFORE) for c, products in bought.items() for p in products]
    odd = [(None, 1, 0, BEFORE), (1, None, 0, BEFORE), (99, 1, 0, AFTER), (98, 1, 0, dt.datetime(1900, 1, 1))]
    got = _by_customer(recommend_products(spark.createDataFrame(rows + rows[:5] + odd, SCHEMA)))
    assert set(got) == set(bought)
    for customer, products in got.items():
        assert set(products) == set(range(20 * (customer % 2), 20 * (customer % 2) + 20)) - set(bought[customer])
    later = [(c, 39, 1, AFTER) for c in range(40)]
    assert _by_customer(recommend_products(spark.createDataFrame(rows + rows[:5] + later, SCHEMA))) == got


def test_fewer_products_than_wanted_and_no_lines(spark):
    rows = [(1, 1, None, BEFORE), (1, 2, 5, BEFORE), (2, 2, 5, BEFORE), (3, 3, 5, BEFORE)]
    assert _by_customer(recommend_products(spark.createDataFrame(rows, SCHEMA))) == {1: [3], 2: [3, 1], 3: [2, 1]}  # customer 2 knows the category of product 3
    assert recommend_products(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_hits_keep_up_with_the_most_sold_products(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = warehouse.current_order_lines(spark, folder).select("customer_id", "product_id", "order_date").dropna().cache()
    old = lines.where("order_date < '2024-07-01' AND order_date <> '1900-01-01'")
    new = lines.where("order_date >= '2024-07-01' AND order_date < '2025-07-01'").select("customer_id", "product_id").distinct()
    known = old.select("customer_id", "product_id").distinct()
    missing = known.select("customer_id").distinct().crossJoin(old.groupBy("product_id").count()).join(known, ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("count"), "product_id")
    plain = missing.withColumn("rank", F.row_number().over(order)).where("rank <= 10")
    got = analytics.customer_product_recommendations(spark, folder)

    def hits(df):
        return df.join(new, ["customer_id", "product_id"]).count()

    assert got.groupBy("customer_id").count().exceptAll(plain.groupBy("customer_id").count()).isEmpty()
    assert got.join(known, ["customer_id", "product_id"]).isEmpty()
    assert hits(got) >= 0.9 * hits(plain) > 0
