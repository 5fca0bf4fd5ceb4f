import os

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import common
from lodestar.plans.order_lines import DIMENSIONS, build_star, clean_order_lines
from lodestar.session import materialize


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(os.path.dirname(data_dir.rstrip("/")) if data_dir.rstrip("/").endswith("sf0.001") else data_dir, "odd")


@pytest.fixture(scope="module")
def built(spark, odd):
    clean = materialize(common.clean(spark, odd))
    return clean, build_star(clean)


def test_fact_rows_equal_clean_rows(built):
    clean, star = built
    n = clean.count()
    assert star["sales_fact"].count() == n
    assert star["shipment_fact"].count() == n


def test_dimension_keys_are_dense(built):
    _, star = built
    for spec in DIMENSIONS:
        dim = star[spec.name]
        n = dim.count()
        keys = dim.agg(F.min(spec.key), F.max(spec.key), F.countDistinct(spec.key)).first()
        assert tuple(keys) == (1, n, n), spec.name


def test_fact_keys_join_back_to_line_attributes(built):
    clean, star = built
    spec = next(d for d in DIMENSIONS if d.name == "customer_dim")
    fact = star["sales_fact"].select("order_item_id", "customer_key").where(F.col("customer_key").isNotNull())
    via_key = fact.join(star["customer_dim"], "customer_key").select("order_item_id", *spec.attrs)
    direct = clean.select("order_item_id", *spec.attrs)
    assert via_key.exceptAll(direct).count() == 0


def test_clean_lines_are_the_deduplicated_normalized_rows(spark, odd):
    feed = common.feed(spark, odd)
    fields = common.fields(spark, odd)
    clean = clean_order_lines(feed, fields)
    assert clean.count() == common.normalized(spark, odd).distinct().count()
