"""Loads that are stopped, repeated and extended end with the same tables as one clean run."""

import os

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import common
from lodestar.jobs import loading as jobs
from lodestar.plans import loading
from lodestar.plans.order_lines import CLEAN_COLUMN_NAMES, DIMENSIONS, clean_order_lines
from lodestar.session import scratch_path
from lodestar.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    """The small tables, with one pending file announced a second time."""
    given = os.path.join(data_dir, "sf0.01")
    made = scratch_path(spark, "loading-tables")
    feed = read_table(spark, given, "order_feed")
    files = read_table(spark, given, "feed_files")
    log = read_table(spark, given, "load_log")
    todo = loading.pending_files(files, log, feed).where("lines > 0").orderBy("file_id").first()
    again = files.where(F.col("file_id") == todo.file_id).withColumn("file_id", F.lit(10**6).cast("bigint"))
    files.unionByName(again).write.parquet(f"{made}/feed_files.parquet")
    for name, table in {"order_feed": feed, "load_log": log, "feed_columns": read_table(spark, given, "feed_columns")}.items():
        table.write.parquet(f"{made}/{name}.parquet")
    return made


def _lines_by_file(spark, folder, target):
    stored = spark.read.parquet(f"{target}/clean_lines")
    return {r.source_file: r["count"] for r in stored.groupBy("source_file").count().collect()}


@pytest.fixture(scope="module")
def expected(spark, folder):
    """Distinct normalized lines of each pending file that landed."""
    feed = common.feed(spark, folder)
    todo = loading.pending_files(
        read_table(spark, folder, "feed_files"), read_table(spark, folder, "load_log"), feed
    ).select("source_file")
    lines = loading.normalize_order_fields(feed, common.fields(spark, folder), keep=("source_file",)).distinct()
    return {r.source_file: r["count"] for r in lines.join(todo, "source_file", "left_semi").groupBy("source_file").count().collect()}


@pytest.mark.parametrize("stopped_at", [None, "write_clean_lines", "before_ok", "after_some_ok"])
def test_each_file_is_loaded_once_whatever_stops_the_first_run(spark, folder, expected, monkeypatch, stopped_at):
    target = scratch_path(spark, "load-test")
    append = loading.append_entries

    def stop(*_):
        raise RuntimeError("stopped")

    def stop_at_ok(path, files, status):
        if status == "ok":
            if stopped_at == "after_some_ok":
                append(path, files.orderBy("file_id").limit(1), status)
            stop()
        append(path, files, status)

    if stopped_at:
        with monkeypatch.context() as patch:
            if stopped_at == "write_clean_lines":
                patch.setattr(loading, "write_clean_lines", stop)
            else:
                patch.setattr(loading, "append_entries", stop_at_ok)
            with pytest.raises(RuntimeError, match="stopped"):
                jobs.resume_feed_load(spark, folder, target)
    assert jobs.resume_feed_load(spark, folder, target).count() > 0
    assert jobs.resume_feed_load(spark, folder, target).count() == 0
    assert _lines_by_file(spark, folder, target) == expected
    log = spark.read.parquet(f"{target}/load_log")
    assert log.where("status = 'ok'").groupBy("file_id").count().where("count > 1").count() == 0
    assert log.groupBy("log_id").count().where("count > 1").count() == 0


def _facts_with_members(spark, target):
    facts = spark.read.parquet(f"{target}/sales_fact").drop("batch")
    for spec in DIMENSIONS:
        dim = spark.read.parquet(f"{target}/{spec.name}").select(spec.key, *spec.attrs)
        facts = facts.join(dim, spec.key, "left").drop(spec.key)
    return facts


def test_extended_star_equals_a_full_build_and_keeps_its_keys(spark, folder):
    parts, whole = scratch_path(spark, "star-parts"), scratch_path(spark, "star-whole")
    report = {r.table_name: r for r in jobs.incremental_star_load(spark, folder, parts).collect()}
    feed, fields = common.feed(spark, folder), common.fields(spark, folder)
    loading.extend_star(feed, fields, whole, batch=0)
    assert report["sales_fact"].rows_after == clean_order_lines(feed, fields).count()
    assert report["sales_fact"].rows_added > 0
    a, b = _facts_with_members(spark, parts), _facts_with_members(spark, whole)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for spec in DIMENSIONS:
        dim = spark.read.parquet(f"{parts}/{spec.name}")
        assert dim.groupBy(spec.key).count().where("count > 1").count() == 0

    stored = {t: spark.read.parquet(f"{parts}/{t}").collect() for t in ("customer_dim", "sales_fact")}
    again = jobs.incremental_star_load(spark, folder, parts)
    assert {r.table_name: r for r in again.collect()} == report
    for table, rows in stored.items():
        assert sorted(map(str, rows)) == sorted(map(str, spark.read.parquet(f"{parts}/{table}").collect()))


def test_lines_sent_again_add_nothing(spark, folder):
    target = scratch_path(spark, "star-again")
    feed, fields = common.feed(spark, folder), common.fields(spark, folder)
    loading.extend_star(feed, fields, target, batch=0)
    assert {r.rows_added for r in loading.extend_star(feed, fields, target, batch=1).collect()} == {0}


def test_clean_lines_keep_the_contract_columns(spark, folder):
    target = scratch_path(spark, "load-columns")
    jobs.resume_feed_load(spark, folder, target)
    assert spark.read.parquet(f"{target}/clean_lines").columns == [*CLEAN_COLUMN_NAMES, "source_file", "run_id"]
