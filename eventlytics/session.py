"""Session settings and work locations.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; that setting is read from the session.  Only a local
session without it (as in tests) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time (results never depend on
# it, but zoneless inputs would), adaptive execution with skew handling,
# Parquet timestamps with min/max statistics, Arrow transfer for pandas tasks
# and cleanup of checkpoints.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpointed copies once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _shared_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    return os.path.dirname(current) if current else None


def share_package(spark: SparkSession) -> None:
    """Let this machine's Python workers import the package wherever the session was started.

    On a cluster the package comes with ``--py-files`` or is installed.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; returns the shared root."""
    share_package(spark)
    root = _shared_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventlytics-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/eventlytics/{name}-{uuid.uuid4().hex}"
