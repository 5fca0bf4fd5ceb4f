"""Cleaning operators: rename and type fields, standardise values, fill sentinels.

Each operator is one projection (or one aggregate for de-duplication), so chains
collapse into a single whole-stage-codegen span.  Wide projections are declared as SQL
expression text, which Spark analyses in one call per operator however many columns
it touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from lodestar.functions import (
    MISSING_TOKENS,
    parse_double_sql,
    parse_int_sql,
    parse_timestamp_sql,
    sql_name,
    sql_string,
    standardize_text_sql,
)


@dataclass(frozen=True)
class FieldSpec:
    """One raw field of a feed: where it comes from, what it is called and its type."""

    raw_header: str
    clean_name: str
    clean_type: str  # "int", "double", "string" or "timestamp"
    position: int = 0


def typed_value_sql(e: str, clean_type: str, scale: int = 5) -> str:
    """SQL for the typed value of standardised text under the feed's type rules."""
    if clean_type == "int":
        return parse_int_sql(e)
    if clean_type == "double":
        return parse_double_sql(e, scale)
    if clean_type == "timestamp":
        # With a lambda in it, Spark compiles a wide projection as many small methods; the JVM leaves
        # one large method uncompiled.
        return f"transform(array({e}), t -> {parse_timestamp_sql('t')})[0]"
    if clean_type == "string":
        return e
    raise ValueError(f"unsupported clean type {clean_type!r}")


def _replace(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """One projection that swaps the named columns for SQL expressions, order kept."""
    return df.selectExpr(
        *[f"{exprs[c]} AS {sql_name(c)}" if c in exprs else sql_name(c) for c in df.columns]
    )


def standardize_fields(
    df: DataFrame,
    fields: Sequence[FieldSpec],
    tokens: tuple[str, ...] = MISSING_TOKENS,
    scale: int = 5,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the contract's fields in order, renamed and typed; other columns drop.

    Per field: missing tokens become NULL, outer spaces are trimmed, then the text is
    read as its declared type.  ``keep`` names raw columns carried through unchanged
    after the typed fields.  An absent raw header raises an analysis error.
    """
    ordered = sorted(fields, key=lambda f: f.position)
    # Two projections: the standardised text once per field, then its typed value, so
    # each field's text expression is evaluated once however often the type rule uses it.
    text = df.selectExpr(
        *[
            f"{standardize_text_sql(sql_name(f.raw_header), tokens)} AS {sql_name(f.clean_name)}"
            for f in ordered
        ],
        *[sql_name(c) for c in keep],
    )
    return text.selectExpr(
        *[
            f"{typed_value_sql(sql_name(f.clean_name), f.clean_type, scale)} AS {sql_name(f.clean_name)}"
            for f in ordered
        ],
        *[sql_name(c) for c in keep],
    )


def normalize_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Postal-code style columns: int rule, then back to text ('00725', '725.0' -> '725')."""
    return _replace(df, {c: f"CAST({parse_int_sql(sql_name(c))} AS STRING)" for c in columns})


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of one column (exact match), leaving others unchanged."""
    c = sql_name(column)
    cases = " ".join(f"WHEN {c} = {sql_string(o)} THEN {sql_string(n)}" for o, n in mapping.items())
    return _replace(df, {column: f"CASE {cases} ELSE {c} END"})


def reconcile_day_count(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Whole calendar days from ``start`` to ``end`` when both exist, else the stated value.

    Negative gaps are kept.
    """
    gap = f"datediff(to_date({sql_name(end)}), to_date({sql_name(start)}))"
    return _replace(df, {column: f"CAST(coalesce({gap}, {sql_name(column)}) AS INT)"})


def _literal(value: object, type_sql: str) -> str:
    if isinstance(value, str):
        return f"CAST({sql_string(value)} AS {type_sql})"
    return f"CAST({value!r} AS {type_sql})"


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL values of the named columns become the given constants."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return _replace(
        df, {c: f"coalesce({sql_name(c)}, {_literal(v, types[c])})" for c, v in values.items()}
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL), keeping one.

    Runs as a partial + final hash aggregate, so repeated rows collapse map-side
    before the shuffle even when one row value is very frequent.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest (16 bytes) of all columns; rows equal in every column share it."""
    # Adding zero turns -0.0 into 0.0, which count as equal; times would lose their microseconds as text.
    exact = {"double": "{0} + 0.0D AS {0}", "timestamp": "unix_micros({0}) AS {0}"}
    parts = [exact.get(t, "{0}").format(sql_name(c)) for c, t in df.dtypes]
    return F.expr(f"unhex(md5(to_json(struct({', '.join(parts)}))))")


# Values that count as missing text once fields are standardised (case-sensitive).
STRING_SENTINEL_SOURCES: tuple[str, ...] = ("", "null", "NaN")


def fill_missing_strings(
    df: DataFrame,
    sentinel: str = "-1",
    tokens: tuple[str, ...] = STRING_SENTINEL_SOURCES,
) -> DataFrame:
    """In every string column, NULL and the given tokens become ``sentinel``."""
    listed = ", ".join(sql_string(t) for t in tokens)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return _replace(
        df,
        {
            c: f"coalesce(CASE WHEN {sql_name(c)} IN ({listed}) THEN NULL ELSE {sql_name(c)} END, "
            f"{sql_string(sentinel)})"
            for c in cols
        },
    )


def fill_missing_timestamps(df: DataFrame, sentinel: str = "1900-01-01 00:00:00") -> DataFrame:
    """NULL timestamps become the sentinel instant (in the session time zone)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    # The lambda keeps the methods of a wide projection small (see typed_value_sql).
    return _replace(
        df, {c: f"transform(array({sql_name(c)}), t -> coalesce(t, TIMESTAMP {sql_string(sentinel)}))[0]" for c in cols}
    )
