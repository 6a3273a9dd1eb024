"""Session settings and shared work folders.

Every job in this library reads and writes trip times as UTC instants, so the
session time zone is pinned to UTC before any plan is built (Spark binds the
zone to time expressions when a DataFrame is analysed).  Parquet output keeps
timestamps as microsecond instants, which also lets Parquet row-group
statistics prune time-range filters.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` - shared storage that every
executor can reach.  Each run takes a fresh sub-folder there and never
deletes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session (one machine) without the setting gets a fresh
    temporary folder, set as its checkpoint directory.  A cluster session
    without it is an error: jobs must not fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs "
                "that write work tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/triplake/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database stored under this run's shared folder.

    Tables saved into it (``saveAsTable``) are managed Parquet tables whose
    files live beside the run's other work files.
    """
    location = run_folder(spark, label)
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
