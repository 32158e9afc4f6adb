"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock, adaptive execution with partition
# coalescing and skew-join splitting, and the vectorized Parquet reader.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillpoint",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Iterative jobs cut their lineage there. On a cluster the setting must name storage
    that every executor can reach, and it is an error to run such a job without it. A
    local-mode session (one machine) without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
        path = tempfile.mkdtemp(prefix="tillpoint-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_output(spark: SparkSession, job: str) -> str:
    """A fresh folder on shared storage for the tables that one run of a job writes."""
    return join_path(checkpoint_dir(spark), "snapshots", f"{job}-{uuid.uuid4().hex}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts]) if "://" in base else os.path.join(base, *parts)
