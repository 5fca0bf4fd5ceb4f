import datetime as dt

from pyspark.sql import functions as F

from lodestar.functions import (
    parse_double,
    parse_int,
    parse_timestamp,
    standardize_text,
    zipcode_text,
)


def _one(spark, values, fn, as_name=False):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    col = fn("v") if as_name else fn(F.col("v"))
    return [r[0] for r in df.select(col).collect()]


def test_missing_tokens_then_trim(spark):
    values = ["NA", " NA", "  a  ", "a\t", " a", "", " ", "null", "NULL", None]
    want = [None, "NA", "a", "a\t", " a", None, "", None, None, None]
    assert _one(spark, values, standardize_text) == want
    assert _one(spark, values, standardize_text, as_name=True) == want


def test_int_rule_truncates_and_rejects(spark):
    values = ["2.7", "-2.7", "x", "3000000000", "725.0", "00725", "-0.5", "1e3", "one", None]
    want = [2, -2, None, None, 725, 725, 0, 1000, None, None]
    assert _one(spark, values, parse_int) == want
    assert _one(spark, values, parse_int, as_name=True) == want


def test_double_rule_rounds_half_up_and_rejects_non_finite(spark):
    values = ["0.30000000000000004", "1.000005", "2.5", "1e400", "NaN", "Infinity", "abc", "-3"]
    want = [0.3, 1.00001, 2.5, None, None, None, None, -3.0]
    assert _one(spark, values, parse_double) == want
    assert _one(spark, values, parse_double, as_name=True) == want


def test_timestamp_rule(spark):
    values = [
        "1/5/2018 3:07",
        "01/05/2018 03:07",
        "1/5/2018 3:07:59",
        "2/30/2018 3:07",
        "not a date",
        "2019-04-11 10:15",
        "13/45/2020 1:00",
        None,
    ]
    t = dt.datetime(2018, 1, 5, 3, 7)
    want = [t, t, t, None, None, None, None, None]
    assert _one(spark, values, parse_timestamp) == want
    assert _one(spark, values, parse_timestamp, as_name=True) == want


def test_zipcodes(spark):
    assert _one(spark, ["00725", "725.0", "K1A 0B1", None], zipcode_text) == ["725", "725", None, None]


def test_quick_number_rules_equal_the_general_ones(spark):
    """The texts are made up: each is near the border between the quick and the general reading."""
    texts = ["7", "-7", "-0", "+7", "007", "7.", ".7", "\t7", "7\n", "7d", "0x7", "1e2", "2147483647", "2147483648",
             "-2147483648", "-0.0", "12.34567", "12.345675", "999999999.99999", "1234567890.12345", "-0.000001", "1,5", ""]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for rule in (parse_int, parse_double):
        rows = df.select(rule("v").cast("string"), rule(F.col("v")).cast("string")).collect()
        assert [r[0] for r in rows] == [r[1] for r in rows]
