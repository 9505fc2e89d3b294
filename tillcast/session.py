"""Session helpers: the shared work folder and runtime facts about the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own; a cluster session must
    name a shared folder, since executors on other hosts cannot see a
    machine-local one.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tillcast-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark)}/tillcast/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the work root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
