"""Table-contract checks that report violations as DataFrames.

Parquet tables accept NOT NULL and key declarations without enforcing them, so these
queries do the enforcement after a load: NULL counts, repeated primary keys and fact
keys that point to no dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_count), from a single scan."""
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, null_count bigint")
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def key_text(columns: Sequence[str]) -> F.Column:
    """Key columns' values joined by '|' in the given order, NULL written as 'NULL'."""
    return F.concat_ws(
        "|", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in columns]
    )


def repeated_keys(df: DataFrame, table_name: str, key_columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row: (table_name, key_value, occurrences)."""
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in key_columns])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            key_text(key_columns).alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def orphan_keys(
    fact: DataFrame,
    table_name: str,
    column: str,
    dim: DataFrame,
    ref_table: str,
    ref_column: str,
) -> DataFrame:
    """Count fact rows whose non-NULL ``column`` has no equal ``ref_column`` in ``dim``.

    The fact is first reduced to (value, rows) with a partial aggregate, so the anti
    join touches each distinct value once however skewed the fact is.  Output: one row
    (table_name, column_name, ref_table, orphan_rows, null_rows).
    """
    per_value = fact.groupBy(F.col(f"`{column}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    refs = (
        dim.select(F.col(f"`{ref_column}`").alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .withColumn("found", F.lit(True))
    )
    marked = per_value.join(refs, "v", "left")
    return marked.agg(
        F.sum(F.when(F.col("v").isNotNull() & F.col("found").isNull(), F.col("n"))).alias("o"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("z"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(ref_table).alias("ref_table"),
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("z"), F.lit(0)).cast("bigint").alias("null_rows"),
    )
