import datetime as dt
import re

from lodestar.jobs import common
from lodestar.operators.cleaning import (
    drop_duplicate_rows,
    fill_missing_strings,
    fill_missing_timestamps,
    reconcile_day_count,
    replace_values,
)
from lodestar.plans.order_lines import normalize_order_fields
from lodestar.sources.tables import read_table


def test_country_replacement_is_exact_and_column_specific(spark):
    df = spark.createDataFrame([("EE. UU.", "EE. UU."), ("EE. UU. x", "a")], "country_wh string, other string")
    out = replace_values(df, "country_wh", {"EE. UU.": "United States"}).collect()
    assert [tuple(r) for r in out] == [("United States", "EE. UU."), ("EE. UU. x", "a")]


def test_day_count_from_dates(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1), 0),
        (dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1), None),
        (dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 2), 3),
        (dt.datetime(2020, 1, 5), None, 4),
        (dt.datetime(2020, 1, 5), None, None),
    ]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, d int")
    got = [r.d for r in reconcile_day_count(df, "d", "s", "e").collect()]
    assert got == [1, 1, -3, 4, None]


def test_dedup_before_sentinels_keeps_new_identical_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "x string, last_name string")
    deduped = drop_duplicate_rows(df)
    assert deduped.count() == 2
    filled = fill_missing_strings(deduped).collect()
    assert sorted(tuple(r) for r in filled) == [("a", "-1"), ("a", "-1")]


def test_string_sentinels_are_case_sensitive(spark):
    df = spark.createDataFrame([("null",), ("NaN",), ("NULL",), ("nan",), (None,), ("",)], "v string")
    assert [r.v for r in fill_missing_strings(df).collect()] == ["-1", "-1", "NULL", "nan", "-1", "-1"]


def test_timestamp_sentinel(spark):
    df = spark.createDataFrame([(None,), (dt.datetime(2020, 1, 1),)], "t timestamp")
    got = [r.t for r in fill_missing_timestamps(df).collect()]
    assert got == [dt.datetime(1900, 1, 1), dt.datetime(2020, 1, 1)]


def test_all_fields_are_read_by_methods_that_the_jvm_compiles(spark, data_dir, capsys):
    """The JVM leaves methods of over 8000 bytes uncompiled, which made wide feeds slow."""
    folder = f"{data_dir}/sf0.001"
    normalize_order_fields(read_table(spark, folder, "order_feed"), common.fields(spark, folder)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
