"""Session settings the jobs rely on, and the shared folder for lineage cuts and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all months, days and hours in reports are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a cluster session
    without it is refused, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storeflow jobs")
    folder = tempfile.mkdtemp(prefix="storeflow-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh path under the shared folder, for a warehouse or stream state of one run."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
