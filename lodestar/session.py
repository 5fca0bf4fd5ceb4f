"""Session-level helpers: reliable checkpoints and shared scratch locations.

Everything here reads the caller's session settings and never changes engine
options, so operators behave the same on a laptop and on a large cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Frames that materialize returned, with the folder each one reads.
_MATERIALIZED: dict[int, tuple[DataFrame, str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext's checkpoint directory wins when it is already set; otherwise the
    ``spark.checkpoint.dir`` setting is applied to the context.  A missing setting is an
    error: lineage must be cut on storage every executor can reach, never on a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) so materialised intermediates survive executor loss"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a result feeds several outputs (so it is computed once) or where later
    steps must see exactly the same rows as earlier ones (sampled range bounds,
    monotonically increasing ids).  One job writes the rows; later scans read only the
    columns they use, and lost executors recompute nothing upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _MATERIALIZED[id(stored)] = (stored, path)
    return stored


def discard(df: DataFrame) -> None:
    """Delete the files behind a frame that ``materialize`` returned in this process.

    For intermediates that nothing will read again.  Any other frame is left alone.
    """
    path = _MATERIALIZED.pop(id(df), (None, None))[1]
    if path:
        jvm = df.sparkSession.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lodestar-{name}-{uuid.uuid4().hex[:12]}"
