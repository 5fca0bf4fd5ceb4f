import os

import pytest

from lodestar.jobs import warehouse
from lodestar.plans import order_lines_sql as S

from .oracle import assert_same, duck

CASES = {
    "normalize_order_fields": (warehouse.normalize_order_fields, S.NORMALIZE_ORDER_FIELDS_SQL),
    "clean_order_lines": (warehouse.clean_order_lines, S.CLEAN_ORDER_LINES_SQL),
    "current_order_lines": (warehouse.current_order_lines, S.CURRENT_ORDER_LINES_SQL),
    "impute_order_measures": (warehouse.impute_order_measures, S.IMPUTE_ORDER_MEASURES_SQL),
    "product_dim": (warehouse.product_dim, S.PRODUCT_DIM_SQL),
    "warehouse_dim": (warehouse.warehouse_dim, S.WAREHOUSE_DIM_SQL),
    "customer_dim": (warehouse.customer_dim, S.CUSTOMER_DIM_SQL),
    "department_dim": (warehouse.department_dim, S.DEPARTMENT_DIM_SQL),
    "shipping_destination_dim": (warehouse.shipping_destination_dim, S.SHIPPING_DESTINATION_DIM_SQL),
    "delivery_dim": (warehouse.delivery_dim, S.DELIVERY_DIM_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, data_dir, folder, name):
    d = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, d), duck(d), sql)
