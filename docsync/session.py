"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and splits skewed
# partitions at run time; timestamps are stored without a time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the settings above that the session does not already pin."""
    pinned = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.session.timeZone" and not pinned.contains(key):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). When it
    is unset and Spark runs in local mode, a fresh local folder is created and
    registered, so tests and single-machine runs work without setup.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; docsync needs a shared folder "
            "for snapshots, logs and streaming checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docsync-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
