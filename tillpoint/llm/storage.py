"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillpoint.session import checkpoint_dir, join_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under `spark.checkpoint.dir`, which all executors reach."""
    return join_path(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame to the shared folder and reads it back.

    This cuts the lineage, and it survives lost executors. The table stays for as long as
    results that depend on it may be read; clear the checkpoint folder between runs.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
