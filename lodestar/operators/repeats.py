"""Tell rows that hold their key alone from rows that share it with others.

Where few keys repeat, work that compares rows of the same key (dropping copies, picking a
version) concerns few rows.  All other rows pass without being moved, and later steps read only
the columns that they use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize

_CODE = "__key_code"

# Up to this many repeated keys go to every task (8 bytes each); beyond it Spark chooses the join.
MOST_SENT_KEYS = 4_000_000


def sent_to_all(keys: DataFrame) -> DataFrame:
    """Stored keys to join with: sent to every task where they are few."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT_KEYS else keys


def split_by_repeats(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` no other row holds, and the rest.

    Best used on rows as they were read, before costly expressions that few of them need.
    All rows of a repeated key are in the second part.  NULL counts as a key.  Keys are compared by
    64-bit codes: where two keys share one, their rows are in the second part too.
    """
    coded = df.withColumn(_CODE, F.xxhash64(key))
    repeated = materialize(coded.groupBy(_CODE).agg(F.count("*").alias("n")).where("n > 1").select(_CODE))
    repeated = sent_to_all(repeated)
    alone = coded.join(repeated, _CODE, "left_anti")
    shared = coded.join(repeated, _CODE, "left_semi")
    return alone.select(*df.columns), shared.select(*df.columns)
