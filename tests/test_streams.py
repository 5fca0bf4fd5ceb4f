"""Streamed tables: hand-worked changes, a restart between two landings, and an empty feed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodestar.operators.versions import latest_versions
from lodestar.plans.order_lines import feed_fields, versioned_lines
from lodestar.session import scratch_path
from lodestar.sources.tables import read_table
from lodestar.streaming import current, ingest
from lodestar.streaming.ingest import LineStore


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return read_table(spark, folder, "order_feed"), feed_fields(read_table(spark, folder, "feed_columns"))


# Invented versions of three order lines: item 2 moves to another hour and changes its sales,
# item 1 is sent again in an older version, item 3 arrives late.
FIRST = [
    ("1", "1/5/2018 3:07", "10.0", "0", 5),
    ("2", "1/5/2018 3:59", "20.5", "1", 5),
]
SECOND = [
    ("2", "1/5/2018 4:00", "30.25", "0", 6),
    ("1", "1/5/2018 9:00", "99.0", "1", 4),
    ("3", "1/5/2018 3:00", "1.5", "1", 6),
]


def _land(spark, feed, root, name, lines):
    """Rows with the feed's columns, all else missing."""
    given = {"order_item_id": 0, "order_date_dateorders": 1, "sales": 2, "late_delivery_risk": 3}
    rows = []
    for line in lines:
        row = {c: None for c in feed.columns} | {c: line[i] for c, i in given.items()}
        row |= {"market": "Europe", "shipping_mode": "First Class", "source_file": name}
        row |= {"extracted_at": dt.datetime(2018, 2, line[4]), "received_at": dt.datetime(2018, 3, 1)}
        rows.append(tuple(row[c] for c in feed.columns))
    spark.createDataFrame(rows, feed.schema).coalesce(1).write.parquet(f"{root}/{name}")


def _stream(spark, feed, root):
    return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/*/")


def test_windows_follow_late_and_resent_lines_across_a_restart(spark, tables):
    feed, fields = tables
    root, hourly, daily = (scratch_path(spark, n) for n in ("landed", "hourly", "daily"))
    _land(spark, feed, root, "a", FIRST)
    hours = current.hourly_sales_by_market(_stream(spark, feed, root), fields, hourly)
    assert [(r.window_start.hour, r.lines, r.sales) for r in hours.collect()] == [(3, 2, 30.5)]
    current.late_deliveries_by_day(_stream(spark, feed, root), fields, daily)
    _land(spark, feed, root, "b", SECOND)
    hours = current.hourly_sales_by_market(_stream(spark, feed, root), fields, hourly)
    got = sorted((r.market, r.window_start.hour, r.lines, r.sales) for r in hours.collect())
    assert got == [("Europe", 3, 2, 11.5), ("Europe", 4, 1, 30.25)]
    days = current.late_deliveries_by_day(_stream(spark, feed, root), fields, daily)
    assert [tuple(r) for r in days.collect()] == [(dt.date(2018, 1, 5), "First Class", 3, 1)]


def test_clean_lines_drop_copies_that_land_after_a_restart(spark, tables):
    feed, fields = tables
    root, folder = scratch_path(spark, "landed"), scratch_path(spark, "clean")
    _land(spark, feed, root, "a", FIRST)
    assert current.clean_lines(_stream(spark, feed, root), fields, folder).count() == 2
    _land(spark, feed, root, "b", FIRST + SECOND)
    lines = current.clean_lines(_stream(spark, feed, root), fields, folder)
    assert lines.groupBy("order_item_id").count().orderBy("order_item_id").collect() == [(1, 2), (2, 2), (3, 1)]


def test_an_empty_feed_gives_empty_tables(spark, tables):
    feed, fields = tables
    root = scratch_path(spark, "landed")
    feed.where(F.lit(False)).write.parquet(f"{root}/none")
    for table in (current.clean_lines, current.current_lines, current.hourly_sales_by_market, current.late_deliveries_by_day):
        got = table(_stream(spark, feed, root), fields, scratch_path(spark, "empty"))
        assert got.count() == 0 and got.columns


def _keeps_state_files(folder):
    """Whether Spark keeps a small state file for every partition and batch."""
    return os.path.exists(f"{folder.removeprefix('file:')}/checkpoint/state")


def test_file_counts_add_up_from_the_stored_batches(spark, tables):
    feed, _ = tables
    root, folder = scratch_path(spark, "landed"), scratch_path(spark, "counts")
    _land(spark, feed, root, "a", FIRST)
    _land(spark, feed, root, "b", SECOND)
    found = current.file_line_counts(_stream(spark, feed, root), folder)
    assert sorted(map(tuple, found.collect())) == [("a", 2), ("b", 3)]
    assert not _keeps_state_files(folder)


def test_copies_are_known_from_the_stored_lines(spark, tables):
    feed, fields = tables
    root, folder = scratch_path(spark, "landed"), scratch_path(spark, "clean")
    _land(spark, feed, root, "a", FIRST)
    _land(spark, feed, root, "b", FIRST)
    assert current.clean_lines(_stream(spark, feed, root), fields, folder).count() == 2
    assert not _keeps_state_files(folder)


def test_new_lines_meet_no_stored_versions(spark, tables):
    feed, fields = tables
    root = scratch_path(spark, "landed")
    _land(spark, feed, root, "a", FIRST)
    _land(spark, feed, root, "b", SECOND)
    lines = versioned_lines(spark.read.schema(feed.schema).parquet(f"{root}/*/"), fields)
    store = LineStore(spark, scratch_path(spark, "versions"))
    store.apply(lines.where("source_file = 'a' AND order_item_id = 1"), 0)
    stored, replaced = store.apply(lines.where("source_file = 'a' AND order_item_id = 2"), 1)
    assert stored.count() == 1 and replaced is None
    stored, replaced = store.apply(lines.where("source_file = 'b'"), 2)
    assert sorted(r.order_item_id for r in stored.collect()) == [2, 3]
    assert [(r.order_item_id, r.sales) for r in replaced.collect()] == [(2, 20.5)]


def test_only_resent_lines_are_compared_whole(spark, tables, monkeypatch):
    feed, fields = tables
    root = scratch_path(spark, "landed")
    _land(spark, feed, root, "a", FIRST)
    _land(spark, feed, root, "b", SECOND)
    compared = set()

    def noted(df, key, versions):
        compared.update(r[0] for r in df.select(key).collect())
        return latest_versions(df, key, versions)

    monkeypatch.setattr(ingest, "latest_versions", noted)
    lines = current.current_lines(_stream(spark, feed, root), fields, scratch_path(spark, "current"))
    assert sorted((r.order_item_id, r.sales) for r in lines.collect()) == [(1, 10.0), (2, 30.25), (3, 1.5)]
    days = current.late_deliveries_by_day(_stream(spark, feed, root), fields, scratch_path(spark, "daily"))
    assert [tuple(r) for r in days.collect()] == [(dt.date(2018, 1, 5), "First Class", 3, 1)]
    assert compared == {1, 2}
