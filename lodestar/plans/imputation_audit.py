"""Audit of measure imputation: what was missing, derived, zero-filled or left NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.imputation import ImputeRule, imputed_value


def imputation_audit(
    lines: DataFrame, rules: Sequence[ImputeRule], zero_filled_columns: Sequence[str] = ()
) -> DataFrame:
    """One row per measure: missing_before, derived, zero_filled, still_null.

    The rules are replayed in order with per-row flags (was the target missing, were its
    inputs present), then everything is counted in a single aggregate.
    """
    out = lines
    flags = []
    for rule in rules:
        t = rule.target
        cols = {name: F.col(name) for name in (t, *rule.inputs)}
        present = F.lit(True)
        for name in rule.inputs:
            present = present & F.col(name).isNotNull()
        out = out.withColumns(
            {
                f"__missing_{t}": F.col(t).isNull(),
                f"__inputs_{t}": present,
            }
        ).withColumn(t, imputed_value(rule, cols).cast(lines.schema[t].dataType))
        flags.append(t)
    for c in zero_filled_columns:
        out = out.withColumns({f"__missing_{c}": F.col(c).isNull(), f"__inputs_{c}": F.lit(False)})
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(lines.schema[c].dataType)))
        flags.append(c)
    aggs = []
    for t in flags:
        miss = F.col(f"__missing_{t}")
        inputs = F.col(f"__inputs_{t}")
        aggs += [
            F.count_if(miss).alias(f"{t}__m"),
            F.count_if(miss & inputs & F.col(t).isNotNull()).alias(f"{t}__d"),
            F.count_if(miss & ~inputs).alias(f"{t}__z"),
            F.count_if(F.col(t).isNull()).alias(f"{t}__n"),
        ]
    counts = out.agg(*aggs)
    pairs = ", ".join(f"'{t}', `{t}__m`, `{t}__d`, `{t}__z`, `{t}__n`" for t in flags)
    return counts.selectExpr(
        f"stack({len(flags)}, {pairs}) AS (measure, missing_before, derived, zero_filled, still_null)"
    ).select(
        "measure",
        *[F.col(c).cast("bigint").alias(c) for c in ("missing_before", "derived", "zero_filled", "still_null")],
    )
