"""Values that occur rarely but must not change or stop a result."""

import datetime

import pytest
from pyspark.sql import functions as F

from lodestar.functions.parsing import parse_double, parse_int
from lodestar.operators.dimensions import build_dimension, lookup_key
from lodestar.plans.feed_audit import late_arriving_lines
from lodestar.plans.reports import exact_sum


@pytest.mark.parametrize(
    ("text", "whole", "real"),
    [
        ("1.9999999999999999999999", 1, 2.0),
        ("-0.99999999999999999999999", 0, -1.0),
        ("12\n", None, None),
        ("12", 12, 12.0),
        (".5", 0, 0.5),
    ],
)
def test_numbers_are_cut_not_rounded(spark, text, whole, real):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_int("t"), parse_int(F.col("t")), parse_double("t")).first()[:] == (whole, whole, real)


def test_a_huge_amount_does_not_stop_a_sum(spark):
    df = spark.createDataFrame([("a", 1.1), ("a", 2.2), ("b", 1e40), ("b", 1.0), ("c", None)], "k string, v double")
    rows = dict(df.groupBy("k").agg(exact_sum("v")).collect())
    assert rows == {"a": 3.3, "b": 1e40, "c": None}


def _weekly_lines(spark):
    start = datetime.datetime(2024, 1, 1)
    rows = [(d, start + datetime.timedelta(days=i), 10.0 + i) for i in range(140) for d in ("x", "y")]
    return rows, lambda r: spark.createDataFrame(r, "department_name string, order_date timestamp, sales double")


def test_lookup_of_members_with_nulls(spark):
    lines = spark.createDataFrame([(1, "a", None), (2, "a", "b"), (3, None, None)], "line int, p string, q string")
    dim = build_dimension(lines, "key", ["p", "q"])
    assert {r.line: r.key for r in lookup_key(lines, dim, "key", ["p", "q"]).collect()} == {1: None, 2: 3, 3: None}
    assert {r.line: r.key for r in lookup_key(lines, dim, "key", ["p", "q"], null_safe=True).collect()} == {1: 2, 2: 3, 3: 1}


def test_lines_late_by_less_than_a_second_are_late(spark):
    ordered = datetime.datetime(2024, 1, 1)
    lags = [datetime.timedelta(days=30), datetime.timedelta(days=30, microseconds=1)]
    rows = [("f", ordered, ordered + lag) for lag in lags]
    df = spark.createDataFrame(rows, "source_file string, order_date timestamp, extracted_at timestamp")
    assert [tuple(r) for r in late_arriving_lines(df).collect()] == [("f", 1, 30)]
