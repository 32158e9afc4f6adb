"""Shared pieces of the streaming jobs: file sources, work folders and replay-safe sinks.

Every streaming job writes each micro-batch into its own `batch=<id>` folder with
overwrite semantics. Spark re-runs a micro-batch after a failure or restart with the same
id and the same input, so a replay rewrites that folder instead of adding to it; the
final result is read back as the newest row per key across batch folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.schemas import ALL_TABLES
from tillpoint.session import checkpoint_dir, join_path

# Streaming state can hold every key seen so far (exact de-duplication), so it lives in
# RocksDB rather than on the executor heap.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a table's files, oldest first, with its declared schema.

    `<name>*.parquet` in `folder` may be single files or folders such as Spark writes.
    """
    reader = spark.readStream.schema(ALL_TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(join_path(folder, f"{name}*.parquet"))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a streaming job."""
    return join_path(checkpoint_dir(spark), "streams", f"{job}-{uuid.uuid4().hex}")


def use_rocksdb_state(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def batch_folder_writer(output: str):
    """foreachBatch function writing each micro-batch to `<output>/batch=<id>` (replays overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(output, f"batch={batch_id}"))

    return write


def start_to_folder(updates: DataFrame, work_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Starts `updates` (update output mode) into the work folder's `out` with its checkpoint."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", join_path(work_dir, "checkpoint"))
              .foreachBatch(batch_folder_writer(join_path(work_dir, "out"))))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The newest row per key across the batch folders of a job's output."""
    rows = spark.read.parquet(output)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
