"""Session settings and work folders shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job relies on.  Times are interpreted in UTC (dates, header
#: text).  Adaptive execution re-plans joins and shuffle partition counts from
#: measured sizes and splits skewed join partitions.  Joins are broadcast only
#: on sizes measured at run time (or after an explicit bounded check), never
#: on estimates made before the data is read.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # A JSON record may repeat a field that no job reads.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for durable intermediate tables, sinks and streaming checkpoints.

    It is the cluster's shared ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, so that
    nothing on a cluster ever lands on a machine-local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="haulage-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root, unique to one run of ``job``."""
    return f"{shared_root(spark)}/haulage/{job}/{uuid.uuid4().hex}"


def landing_file(landing_dir: str, table: str) -> str:
    """Path of one landed topic table inside a landing folder."""
    return os.path.join(landing_dir, f"{table}.parquet")
