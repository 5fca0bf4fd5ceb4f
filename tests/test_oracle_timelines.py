import os

import pytest

from lodestar.jobs import analytics, warehouse
from lodestar.plans import timelines_sql as S

from .oracle import assert_same, duck

CASES = {
    "customer_history_at_order": (analytics.customer_history_at_order, S.CUSTOMER_HISTORY_AT_ORDER_SQL),
    "daily_shipping_backlog": (analytics.daily_shipping_backlog, S.DAILY_SHIPPING_BACKLOG_SQL),
    "product_abc_classes": (analytics.product_abc_classes, S.PRODUCT_ABC_CLASSES_SQL),
    "product_dim_history": (warehouse.product_dim_history, S.PRODUCT_DIM_HISTORY_SQL),
    "order_line_changes": (warehouse.order_line_changes, S.ORDER_LINE_CHANGES_SQL),
}


def test_restated_sales_match_lines_picked_anew_each_month(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    assert_same(warehouse.sales_restatement_by_month(spark, d), duck(d), S.SALES_RESTATEMENT_BY_MONTH_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, data_dir, folder, name):
    d = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, d), duck(d), sql)
