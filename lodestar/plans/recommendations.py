"""Recommend products that a customer has not bought yet, learned from what all customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.keys import assign_dense_keys
from lodestar.plans.customers import SCORING_DAY
from lodestar.plans.reports import dated_lines
from lodestar.session import materialize

LINE_COLUMNS = ("customer_id", "product_id", "category_id", "order_date")
# Stands for customers without tastes of their own: no purchases outweigh it.
NO_TASTES = 1e12


def taste_prior(tastes: DataFrame, categories: DataFrame) -> float:
    """How many purchases of an average customer a customer's own ones have to outweigh.

    ``tastes``: products per customer and category (``known``); ``categories``: each category's ``share``
    of all purchases.  Where customers have tastes, two purchases of one customer share a category more often
    than two of different customers; the more often, the fewer purchases tell a taste.
    """
    pairs = F.col("known").cast("double") * (F.col("known") - 1)
    alike = tastes.agg(F.sum(pairs)).first()[0] or 0.0
    every = tastes.groupBy("customer_id").agg(F.sum("known").alias("known")).agg(F.sum(pairs)).first()[0] or 0.0
    by_chance = categories.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0
    excess = alike / every - by_chance if every else 0.0
    return min((1 - by_chance) / excess, NO_TASTES) if excess > 0 else NO_TASTES


def recommend_products(current: DataFrame, day: str = SCORING_DAY, wanted: int = 10) -> DataFrame:
    """The ``wanted`` best products for every customer with a line before ``day``, best first.

    A product's score is its number of lines times the customer's taste for its category: the share
    of the category in the customer's purchases against its share in all, drawn towards 1 as far as
    ``taste_prior`` finds that few purchases tell little.  Ties go to the smaller product_id.  Only lines before ``day`` count;
    those without a customer, product or order date are left out.

    Within a category, and among all categories the customer never bought from, only the number of lines
    decides.  So the best products lie among the first of the overall list and of each list of a bought
    category, each read as far as the customer's own products may push it: the candidates grow
    with what customers bought, not with customers times products.
    """
    lines = dated_lines(current).where((F.col("order_date") < F.lit(day).cast("timestamp")) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    category = F.coalesce("category_id", F.lit(-1))
    variants = lines.groupBy("product_id", category.alias("category")).agg(F.count("*").alias("n"))
    products = variants.groupBy("product_id").agg(F.sum("n").alias("lines"), F.max_by("category", F.struct("n", "category")).alias("category"))
    ranked = assign_dense_keys(products.withColumn("fewer", -F.col("lines")), "place", ["fewer", "product_id"]).df
    category_place = F.row_number().over(Window.partitionBy("category").orderBy("place"))
    ranked = materialize(ranked.select("product_id", "category", "lines", "place", category_place.alias("category_place")))

    bought = materialize(lines.select("customer_id", "product_id").distinct().join(ranked.select("product_id", "category"), "product_id"))
    tastes = materialize(bought.groupBy("customer_id", "category").agg(F.count("*").alias("known")))
    purchases = bought.count()
    categories = materialize(bought.groupBy("category").agg((F.count("*") / F.lit(purchases)).alias("share")))
    prior = taste_prior(tastes, categories)
    customers = tastes.groupBy("customer_id").agg(F.sum("known").alias("known"))

    def places(name: str):
        return F.explode(F.sequence(F.lit(1), (F.col("known") + wanted).cast("int"))).alias(name)

    overall = customers.select("customer_id", places("place")).join(ranked, "place")
    liked = tastes.select("customer_id", "category", places("category_place")).join(ranked, ["category", "category_place"])
    candidates = overall.select("customer_id", "product_id").unionByName(liked.select("customer_id", "product_id")).distinct()
    candidates = candidates.join(bought, ["customer_id", "product_id"], "left_anti").join(ranked, "product_id")
    taste = F.coalesce("known", F.lit(0)) / F.col("share") + F.lit(prior)
    scored = candidates.join(categories, "category").join(tastes, ["customer_id", "category"], "left").withColumn("score", F.col("lines") * taste)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.select("customer_id", F.row_number().over(best).alias("rank"), "product_id").where(F.col("rank") <= wanted)
