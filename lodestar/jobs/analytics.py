"""Approximate, graph, sampling and model jobs over current lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.jobs import common
from lodestar.plans import approximate as AP
from lodestar.plans import baskets as B
from lodestar.plans import customers as C
from lodestar.plans import hotspots as H
from lodestar.plans import models as M
from lodestar.plans import places as P
from lodestar.plans import planning as PL
from lodestar.plans import recommendations as R
from lodestar.plans import sampling as S
from lodestar.session import materialize, scratch_path


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The columns of the current lines that a job uses more than once, stored."""
    return materialize(common.current(spark, folder).select(*columns))


def approx_distinct_customers_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_customers_by_market_month(common.current(spark, folder))


def approx_shipping_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_shipping_delay_quantiles(common.current(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_heavy_hitter_products(_current(spark, folder, "product_id", "quantity"))


def product_copurchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return B.product_copurchase_pairs(_current(spark, folder, "order_id", "product_id"))


def product_affinity_rank(spark: SparkSession, folder: str) -> DataFrame:
    return B.product_affinity_rank(_current(spark, folder, "order_id", "product_id"))


def customer_address_components(spark: SparkSession, folder: str) -> DataFrame:
    return B.customer_address_components(_current(spark, folder, "customer_id", "street_wh", "city_wh", "zipcode_wh"))


def late_delivery_by_customer_cluster(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("customer_id", "street_wh", "city_wh", "zipcode_wh", "is_late")
    return B.late_delivery_by_customer_cluster(_current(spark, folder, *columns))


def stratified_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    return S.stratified_line_sample(common.current(spark, folder))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return M.late_delivery_classifier(_current(spark, folder, *M.USED, "is_late"), scratch_path(spark, "late-model"))


def shipping_days_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return M.shipping_days_regressor(_current(spark, folder, *M.USED, "actual_shipping_days"), scratch_path(spark, "days-model"))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return M.customer_rfm_segments(_current(spark, folder, "customer_id", "order_id", "order_date", "sales"))


def weekly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return M.weekly_sales_forecast(_current(spark, folder, "department_name", "order_date", "sales"))


def customer_history_at_order(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_history_at_order(common.current(spark, folder).select(*C.HISTORY_COLUMNS))


def customer_repurchase_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the model, save it (``lodestar.plans.models.load_model`` reads it), and score all customers."""
    lines = _current(spark, folder, *C.PURCHASE_COLUMNS)
    model = C.train_repurchase_model(lines)
    if model is not None:
        model.write().overwrite().save(model_path or scratch_path(spark, "repurchase-model"))
    return C.score_repurchase(lines, model)


def daily_shipping_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return PL.daily_shipping_backlog(common.current(spark, folder).select("market", "order_date", "shipping_date"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return PL.product_abc_classes(common.current(spark, folder).select("product_id", "sales"))


def nearby_warehouse_locations(spark: SparkSession, folder: str) -> DataFrame:
    return P.nearby_warehouse_locations(common.current(spark, folder).select("latitude", "longitude", "sales"))


def late_delivery_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return H.late_delivery_hotspots(_current(spark, folder, *H.ATTRIBUTES, "is_late"))


def customer_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return R.recommend_products(_current(spark, folder, *R.LINE_COLUMNS))
