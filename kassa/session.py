"""Spark session settings and shared storage locations.

The library never picks machine-local folders on its own: tables go under the
session's ``spark.sql.warehouse.dir`` and lineage cuts under the checkpoint
directory the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings the jobs are written for: ANSI semantics (bad casts fail instead of
# silently becoming NULL), UTC timestamps and adaptive query execution so that
# shuffle partition counts, join strategies and skewed partitions are re-planned
# from runtime statistics. Spark's cleaner removes the checkpoint files of
# numbered ledgers once nothing refers to them any more.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "kassa",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, shared storage on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir")


def table_path(spark: SparkSession, namespace: str, table: str, root: str | None = None) -> str:
    """Location of ``namespace.table``, laid out like Spark's managed tables."""
    return posixpath.join(root or warehouse_root(spark), f"{namespace}.db", table)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory, setting one only if none is configured.

    The cluster's ``spark.checkpoint.dir`` wins. Only when it is unset (a local
    session, a test) is a folder under the warehouse directory used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
