"""Spark session set-up and the shared working folder of jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC calendar days, adaptive
# execution (runtime join strategy, partition coalescing, skew splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "forumtone",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` as None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate tables and cut lineage there. The folder is
    read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one, such as a test
    or a laptop run, gets a fresh folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="forumtone-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's stored tables."""
    return os.path.join(checkpoint_root(spark), "forumtone", *parts)


def fresh_work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return work_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
