import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.dimensions import date_dim, lookup_date_key
from lodestar.operators.keys import assign_dense_keys


def test_dense_keys_match_global_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 400)) for _ in range(1500)]
    members = spark.createDataFrame(rows, "x string, y int").distinct()
    keyed = assign_dense_keys(members, "k", ["x", "y"], partitions=5)
    want = members.select("x", "y", F.row_number().over(Window.orderBy(F.col("x").asc_nulls_first(), "y")).alias("k"))
    assert keyed.rows == members.count()
    assert keyed.df.select("k", "x", "y").exceptAll(want.select("k", "x", "y")).count() == 0
    again = assign_dense_keys(members.repartition(7), "k", ["x", "y"], partitions=3)
    assert again.df.exceptAll(keyed.df).count() == 0


def test_date_dim_shape(spark):
    d = date_dim(spark)
    assert d.count() == 5844
    assert d.where("is_weekend").count() == 1670
    first = d.orderBy("date").first()
    assert (first.date_key, first.day_of_week) == (20100101, "Fri")


def test_date_key_outside_calendar_is_null(spark):
    df = spark.createDataFrame([("1900-01-01 00:00:00",), ("2026-01-01 00:00:00",), ("2015-03-04 10:00:00",)], "t string")
    got = [r[0] for r in df.select(lookup_date_key(F.col("t").cast("timestamp"))).collect()]
    assert got == [None, None, 20150304]
