"""Session settings and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "dailywx", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session may
    run without one; it then gets a private folder on this machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="dailywx-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/dailywx/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df, purpose: str = "stage"):
    """Cut lineage by writing ``df`` as Parquet under the shared folder and reading it back.

    The rows are computed once, survive the loss of any executor, and later
    reads get column pruning and filter push-down.
    """
    spark = df.sparkSession
    target = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
