"""Keep the latest version of each business key (upsert semantics) and merge batches.

The pick is an aggregate (``max`` of a struct led by the version columns), not a
window: Spark aggregates partially before the shuffle, so a key re-sent many times is
reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import sql_name

_PICK = "__latest"


def latest_versions(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version_cols`` tuple.

    Rows with a NULL key form no group and are dropped.  Remaining ties (exact copies)
    count once; ties that differ elsewhere are broken by the other columns, so the result
    does not depend on row order.
    """
    others = [c for c in df.columns if c != key and c not in version_cols]
    ordered = ", ".join(sql_name(c) for c in [*version_cols, *others])
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.expr(f"max(struct({ordered}))").alias(_PICK))
    )
    return picked.selectExpr(
        *[sql_name(c) if c == key else f"{_PICK}.{sql_name(c)} AS {sql_name(c)}" for c in df.columns]
    )


def merge_latest(
    existing: DataFrame, incoming: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` rows into a latest-version table ``existing``.

    Keys that the batch does not touch are carried over without re-aggregation (an
    anti join); touched keys are re-picked from the stored row and the batch.  The result
    equals ``latest_versions`` over both inputs, whatever the batch boundaries, and an
    older version never replaces a newer one.
    """
    incoming = incoming.select(*existing.columns)
    touched = incoming.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = existing.join(touched, key, "left_anti")
    contested = existing.join(touched, key, "left_semi").unionByName(incoming)
    return untouched.unionByName(latest_versions(contested, key, version_cols))
