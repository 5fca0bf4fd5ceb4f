"""Shared inputs of the jobs: the landed feed, its column contract and current lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans.order_lines import (
    clean_order_lines,
    current_order_lines,
    feed_fields,
    normalize_order_fields,
)
from lodestar.sources.tables import read_table, spread


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "order_feed"))


def fields(spark: SparkSession, folder: str):
    return feed_fields(read_table(spark, folder, "feed_columns"))


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_order_fields(feed(spark, folder), fields(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_lines(feed(spark, folder), fields(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    return current_order_lines(feed(spark, folder), fields(spark, folder))
