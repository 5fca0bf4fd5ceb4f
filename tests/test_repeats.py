import os
import re

from pyspark.sql import functions as F

from lodestar.jobs import common, reports
from lodestar.operators import dimensions
from lodestar.operators.dimensions import build_dimension, lookup_key, lookup_keys
from lodestar.operators.repeats import split_by_repeats
from lodestar.plans.order_lines import build_dimensions, keyed_lines
from lodestar.session import materialize


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_split_keeps_every_row_and_all_rows_of_a_repeated_key_together(spark):
    rows = [("a", 1), ("b", 2), ("a", 1), (None, 3), ("c", 4), (None, 5)]
    alone, shared = split_by_repeats(spark.createDataFrame(rows, "k string, v int"), F.col("k"))
    assert sorted(map(tuple, alone.collect())) == [("b", 2), ("c", 4)]
    assert sorted(r.v for r in shared.collect()) == [1, 1, 3, 5]


def test_reports_move_only_their_own_columns_of_lines_that_came_once(spark, data_dir):
    plan = _plan(reports.sales_by_department_quarter(spark, os.path.join(data_dir, "sf0.001")))
    single, resent = plan.split("max(struct(")
    assert "AS department_name" in single and "AS customer_segment" not in single
    assert "AS customer_segment" in resent


def test_lines_meet_dimensions_without_their_attributes(spark, data_dir):
    clean = materialize(common.clean(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(keyed_lines(clean, build_dimensions(clean)))
    met = re.findall(r"Join LeftOuter, \((.*?)\)", plan)
    assert len(met) == 6 and all("_key_code" in condition for condition in met)


def test_keys_by_code_equal_keys_by_attributes(spark):
    values = [None, "", "x", "y"]
    rows = [(i, a, b, n) for i, (a, b, n) in enumerate((a, b, n) for a in values for b in values for n in (None, 0.0, 1.5))]
    lines = spark.createDataFrame(rows, "line int, a string, b string, n double")
    dims = [(build_dimension(lines, "ab_key", ["a", "b"]), "ab_key", ["a", "b"]), (build_dimension(lines, "bn_key", ["b", "n"]), "bn_key", ["b", "n"])]
    for null_safe in (False, True):
        expected = lines
        for dim, key, attrs in dims:
            expected = lookup_key(expected, dim, key, attrs, null_safe)
        found = lookup_keys(lines, dims, ["line"], null_safe).select("line", "ab_key", "bn_key")
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.select("line", "ab_key", "bn_key").collect()))


def test_lines_are_moved_only_for_dimensions_with_very_many_members(spark, monkeypatch):
    lines = spark.createDataFrame([(i, i % 5, i % 3) for i in range(30)], "line int, a int, b int")
    dims = [(build_dimension(lines, f"{c}_key", [c]), f"{c}_key", [c]) for c in "ab"]
    for most, stay in ((5, 2), (4, 1), (2, 0)):
        monkeypatch.setattr(dimensions, "MOST_SENT_MEMBERS", most)
        found = lookup_keys(lines, dims, ["line"])
        assert len(re.findall(r"Join LeftOuter, .*rightHint=\(strategy=broadcast\)", _plan(found))) == stay
        assert sorted(map(tuple, found.select("line", "a_key", "b_key").collect())) == [(i, i % 5 + 1, i % 3 + 1) for i in range(30)]
