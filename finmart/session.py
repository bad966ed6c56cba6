"""Spark session settings the jobs are written for, and the shared work folder.

Times in the data are UTC, so the session time zone is pinned to UTC.
Adaptive execution re-plans joins and coalesces shuffle partitions at run
time, and splits skewed join partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "finmart", conf: dict | None = None) -> SparkSession:
    """A session with `BASE_CONF`, then `conf` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`, also made the checkpoint folder.

    Jobs that cut lineage or keep state write there, never to a machine-local
    folder. A local-mode session runs on one machine, so when it names no
    folder a fresh temporary one is set; any other session must name one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="finmart-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/finmart-{purpose}-{uuid.uuid4().hex[:12]}"
