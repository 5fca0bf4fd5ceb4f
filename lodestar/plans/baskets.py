"""Basket and network analysis: co-purchase pairs, product PageRank, address clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.graph import connected_components, pagerank
from lodestar.session import materialize


def order_products(current: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of current lines with both present."""
    return (
        current.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def product_copurchase_pairs(current: DataFrame) -> DataFrame:
    """Product pairs bought in the same order, with support counts and lift.

    The pairs are the query's own output; they come from joining each order's distinct
    products with themselves on order_id (AQE splits an order that is very large).
    """
    basket = order_products(current)
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = basket.select("order_id").distinct().count()
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders",
            "orders_a",
            "orders_b",
            (F.col("orders") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def product_affinity_rank(current: DataFrame) -> DataFrame:
    """PageRank of products over the co-purchase graph, with each product's degree."""
    pairs = materialize(product_copurchase_pairs(current))
    nodes = current.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("id")).distinct()
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("orders").cast("double").alias("weight"))
    ranks = pagerank(nodes, edges)
    degree = (
        edges.select(F.col("src").alias("id"))
        .unionAll(edges.select(F.col("dst").alias("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return ranks.join(degree, "id", "left").select(
        F.col("id").cast("int").alias("product_id"),
        "rank",
        F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"),
    )


def customer_address_components(current: DataFrame) -> DataFrame:
    """Clusters of customers linked by sharing an exact address, transitively.

    Each address links its customers to the address's smallest customer (a star, never
    all pairs), so a very common address adds one edge per customer.
    """
    addr = ["street_wh", "city_wh", "zipcode_wh"]
    known = F.lit(True)
    for c in addr:
        known = known & F.col(c).isNotNull() & (F.col(c) != "-1")
    customers = current.where(F.col("customer_id").isNotNull())
    located = customers.where(known).select("customer_id", *addr).distinct()
    hub = located.groupBy(*addr).agg(F.min("customer_id").alias("hub"))
    edges = located.join(hub, addr).select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    nodes = customers.select(F.col("customer_id").alias("id")).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").cast("int").alias("customer_id"),
        F.col("component").cast("int").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


def late_delivery_by_customer_cluster(current: DataFrame) -> DataFrame:
    """Lines and late lines of each cluster of customers who share addresses.

    Shows households and shared premises that deliveries reach late as a group.  The share is of the lines
    that are known to be late or not.  Lines are counted per customer before they meet the clusters.
    """
    per_customer = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_late") == 1).alias("late_lines"), F.count("is_late").alias("known_lines")
    )
    return (
        customer_address_components(current)
        .join(per_customer, "customer_id")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lines").alias("lines"),
            F.sum("late_lines").alias("late_lines"),
            F.try_divide(F.sum("late_lines"), F.sum("known_lines")).alias("late_share"),
        )
    )
