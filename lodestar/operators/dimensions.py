"""Star-schema builders: calendar dimension, attribute dimensions and key lookups."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.keys import KeyedTable, assign_dense_keys

# Codes and keys of up to this many members go to every task (about 60 bytes each in its memory).
MOST_SENT_MEMBERS = 2_000_000


def date_dim(spark: SparkSession, start: str = "2010-01-01", end: str = "2025-12-31") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Columns: date_key (yyyyMMdd int), date, year, month, quarter, day, day_of_week
    (English three-letter name) and is_weekend (Saturday or Sunday).  The row count is
    fixed by the bounds, not by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "E").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def date_key(d: Column) -> Column:
    """The calendar key of a date: year * 10000 + month * 100 + day."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def lookup_date_key(ts: Column, start: str = "2010-01-01", end: str = "2025-12-31") -> Column:
    """The date_dim key of a timestamp's calendar date, NULL outside the calendar span.

    Equal to a left join against ``date_dim(start, end)``, computed without a join
    because the key is a pure function of the date.
    """
    d = F.to_date(ts)
    lo = _dt.date.fromisoformat(start)
    hi = _dt.date.fromisoformat(end)
    return F.when((d >= F.lit(lo)) & (d <= F.lit(hi)), date_key(d))


def distinct_members(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """The distinct attribute tuples (NULL equals NULL) of a dimension."""
    return df.select(*attrs).distinct()


def build_dimension(
    lines: DataFrame,
    key: str,
    attrs: Sequence[str],
    columns: Sequence[str] | None = None,
    derived: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> KeyedTable:
    """Distinct members of ``attrs`` keyed 1..N ascending by ``attrs`` (NULLs first).

    ``derived`` adds columns computed from the member attributes (not part of its
    identity); ``columns`` gives the output order (key first by default).
    """
    keyed = assign_dense_keys(distinct_members(lines, attrs), key, list(attrs), partitions)
    df = keyed.df
    if derived:
        df = df.withColumns(derived)
    if columns:
        df = df.select(*columns)
    return KeyedTable(df, keyed.rows)


def lookup_key(
    lines: DataFrame, dim: KeyedTable, key: str, attrs: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left-join ``lines`` to a dimension on all ``attrs`` to fetch its key.

    Plain equality by default: a NULL attribute matches nothing and gives a NULL key.  With
    ``null_safe`` NULL equals NULL, so every line finds its member.  The dimension is unique on
    ``attrs``, so the row count never changes.  Spark picks the join from the measured size of
    the dimension and splits products or places that hold many lines.
    """
    if not null_safe:
        return lines.join(dim.df.select(key, *attrs), list(attrs), "left")
    right = dim.df.select(key, *[F.col(c).alias(f"__{c}") for c in attrs])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in attrs]
    return lines.join(right, same, "left").select(*lines.columns, key)


def _member_code(attrs: Sequence[str], types: dict[str, str], null_safe: bool) -> Column:
    """A 64-bit code of a member's attributes, read as the lines' types; NULL where plain equality finds nothing."""
    values = [F.col(a).cast(types[a]) for a in attrs]
    missing = [v.isNull() for v in values]
    if null_safe:
        return F.xxhash64(*values, *missing)
    return F.when(~reduce(or_, missing), F.xxhash64(*values))


def lookup_keys(
    lines: DataFrame, dims: Sequence[tuple[KeyedTable, str, Sequence[str]]], keep: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """The columns ``keep`` of ``lines`` and their keys in several dimensions that hold the members of all lines.

    ``dims`` gives each dimension's table, key and attributes.  The result is that of ``lookup_key``, but
    a line travels with 8 bytes for each dimension instead of all attributes.  Lines stay where they are
    unless a dimension has very many members; beyond that bound Spark chooses the join.  Small dimensions
    come first, so that lines carry little when they are moved to meet the large ones.  Members that share a
    code are rare beyond measure; a dimension with such members is looked up by its attributes.
    """
    types = dict(lines.dtypes)
    narrow, codes = [], {}
    for dim, key, attrs in sorted(dims, key=lambda d: d[0].rows):
        code = f"__{key}_code"
        members = dim.df.select(_member_code(attrs, types, null_safe).alias(code), key).where(F.col(code).isNotNull())
        if members.groupBy(code).count().where("count > 1").isEmpty():
            codes[code] = _member_code(attrs, types, null_safe)
            if dim.rows <= MOST_SENT_MEMBERS:
                members = F.broadcast(members)
            narrow.append((members, code))
        else:
            lines = lookup_key(lines, dim, key, attrs, null_safe)
            keep = [*keep, key]
    out = lines.select(*keep, *[value.alias(code) for code, value in codes.items()])
    for members, code in narrow:
        out = out.join(members, code, "left").drop(code)
    return out
