"""What changed when: periods of product attributes, and the fields that re-sent lines changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import sql_name
from lodestar.functions.parsing import (
    parse_double_sql,
    parse_int_sql,
    parse_timestamp_sql,
    standardize_text_sql,
    zipcode_text_sql,
)
from lodestar.operators.cleaning import FieldSpec
from lodestar.operators.keys import assign_dense_keys
from lodestar.functions.sums import exact_sum
from lodestar.operators.timelines import first_of_runs
from lodestar.plans.order_lines import VERSION_COLUMNS, ZIPCODE_COLUMNS, feed_line_id, finish_clean_lines, versioned_lines
from lodestar.plans.reports import dated_lines, month_of, ratio

_READERS = {"int": parse_int_sql, "double": parse_double_sql, "timestamp": parse_timestamp_sql}


def attribute_history(lines: DataFrame, key: str, attrs: Sequence[str], seen_at: str, number: str) -> DataFrame:
    """One row per key and period in which its ``attrs`` stayed the same, numbered from 1 as ``number``.

    ``valid_from`` is when the period's attributes were first seen, ``valid_to`` when the next
    period starts, NULL for the current one, and ``is_current`` marks it.  Attributes that return
    start a new period.  Where a key shows several at one time, the smallest count (in the order of
    ``attrs``, NULL first).  Rows without a key or time drop out; copies change nothing.
    """
    seen = (
        lines.where(F.col(key).isNotNull() & F.col(seen_at).isNotNull())
        .groupBy(key, F.col(seen_at).alias("valid_from"))
        .agg(F.min(F.struct(*attrs)).alias("state"))
    )
    periods = first_of_runs(seen, key, "valid_from", "state")
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    periods = periods.select(key, "state.*", "valid_from", following.alias("valid_to"))
    periods = periods.withColumn("is_current", F.col("valid_to").isNull())
    return assign_dense_keys(periods, number, [key, "valid_from"]).df


def order_line_changes(feed: DataFrame, fields: Sequence[FieldSpec], extra: Sequence[str] = ("order_status",)) -> DataFrame:
    """Every field that a later version of an order line changed: when, from what and to what.

    A version is what one extract says about a line; where its rows disagree, the smallest text of a field
    counts.  Texts are compared after missing tokens and outer spaces are gone, and by what they
    mean: numbers, times and postal codes as the feed's rules read them.  Only lines with several
    versions are read in full width.
    """
    line = next(f for f in fields if f.clean_name == "order_item_id")
    kinds = {f.raw_header: "zipcode" if f.clean_name in ZIPCODE_COLUMNS else f.clean_type for f in fields if f is not line}
    kinds |= {c: "string" for c in extra}
    number = feed_line_id(fields).alias("order_item_id")
    resent = feed.select(number, "extracted_at").groupBy("order_item_id")
    resent = resent.agg(F.min("extracted_at").alias("low"), F.max("extracted_at").alias("high")).where("low < high").select("order_item_id")

    texts = [F.expr(f"nullif({standardize_text_sql(sql_name(c))}, '')").alias(c) for c in kinds]
    rows = feed.select(number, "extracted_at", *texts).join(resent, "order_item_id", "left_semi")
    versions = rows.groupBy("order_item_id", F.col("extracted_at").alias("changed_at")).agg(F.struct(*[F.min(c).alias(c) for c in kinds]).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_item_id").orderBy("changed_at"))
    versions = versions.withColumn("before", before).where("before IS NOT NULL")

    def change(field: str, kind: str) -> Column:
        old, new = (f"{side}.{sql_name(field)}" for side in ("before", "now"))
        same = f"{old} <=> {new}"
        if kind != "string":
            read = zipcode_text_sql if kind == "zipcode" else _READERS[kind]
            same = f"({same} OR {read(old)} <=> {read(new)})"
        entry = F.struct(F.lit(field).alias("field"), F.expr(old).alias("old_value"), F.expr(new).alias("new_value"))
        return F.when(~F.expr(same), entry)

    changes = F.explode(F.array_compact(F.array(*[change(c, k) for c, k in kinds.items()]))).alias("c")
    return versions.select("order_item_id", "changed_at", changes).select("order_item_id", "changed_at", "c.*")


def sales_restatement_by_month(feed: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """The sales of each order month as they were known at the end of every later month.

    Late and corrected lines change the sales of months that are over.  Per order month there is one
    row for each report month, from the first that knew a line of it to the last with arrivals:
    ``lines``, ``sales``, and ``final_share``, their share of the sales known last (NULL if those are 0).
    A line counts in its latest version received by then; an older version that arrives late
    replaces nothing.  Lines without an id, order date or time of arrival are left out.

    A line's versions are reduced to one per month of arrival first.  Each change then takes the
    old version away and adds the new one, so the work grows with changes, not with months.
    """
    lines = finish_clean_lines(versioned_lines(feed, fields).where("order_item_id IS NOT NULL AND received_at IS NOT NULL"))
    version = F.struct(*VERSION_COLUMNS, "order_date", "sales").alias("version")
    monthly = lines.groupBy("order_item_id", month_of(F.to_date("received_at")).alias("report_month")).agg(F.max(version).alias("version"))
    by_line = Window.partitionBy("order_item_id").orderBy("report_month")
    known = monthly.withColumn("version", F.max("version").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("before", F.lag("version").over(by_line)).where("NOT version <=> before")
    sides = F.array(
        F.struct(F.lit(1).alias("lines"), F.col("version.order_date"), F.col("version.sales")),
        F.when(F.col("before").isNotNull(), F.struct(F.lit(-1).alias("lines"), F.col("before.order_date"), (-F.col("before.sales")).alias("sales"))),
    )
    changes = dated_lines(known.select("report_month", F.explode(F.array_compact(sides)).alias("c")).select("report_month", "c.*"))
    changes = changes.groupBy(month_of(F.col("order_day")).alias("order_month"), "report_month").agg(
        F.sum("lines").alias("lines"), exact_sum("sales").alias("sales")
    )

    last = feed.agg(month_of(F.to_date(F.max("received_at")))).first()[0]
    months = F.sequence(F.min("report_month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    calendar = changes.groupBy("order_month").agg(months.alias("months")).select("order_month", F.explode("months").alias("report_month"))
    upto = Window.partitionBy("order_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    known_sales = F.coalesce(exact_sum("sales", upto), F.lit(0.0))
    known_lines = F.coalesce(F.sum("lines").over(upto), F.lit(0))
    totals = calendar.join(changes, ["order_month", "report_month"], "left").select(
        "order_month", "report_month", known_lines.alias("lines"), known_sales.alias("sales")
    )
    final = F.max_by("sales", "report_month").over(Window.partitionBy("order_month"))
    return totals.withColumn("final_share", ratio(F.col("sales"), final))
