"""Checkout over a stream of request files, carrying stock, points and used references forward.

Each micro-batch runs the whole batch checkout (`plans.checkout_batch.run_checkout`)
against the state the previous micro-batch left:

- stock levels: the units each batch sold (`stock_delta/batch=<id>`), with a full
  snapshot (`state/v=<id>`) every `snapshot_every` batches; a batch starts from the last
  snapshot before it minus the deltas since, so it never reads more than
  `snapshot_every - 1` delta folders and never rewrites the stock table per batch;
- payments (for used gateway references), processed request ids and loyalty points
  earned: append-only folders partitioned by batch id, read with `batch < id` so only
  earlier batches count. Points never affect a checkout decision, so the customers
  table is not rewritten per batch; `current_customers` adds the earned points to it.

A batch reads only what earlier batches wrote and writes only under its own id, and all
ids derive from request ids, so when Spark replays a batch after a stop or failure it
rewrites exactly the same rows. Requests already processed by an earlier batch (a
delivery repeated in a later file) are skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.plans.checkout_batch import CheckoutState, run_checkout
from tillpoint.session import join_path
from tillpoint.sources.requests import ingest_gateway_feed
from tillpoint.sources.tables import read_table
from tillpoint.streaming.common import new_work_dir, read_stream

OUTCOMES_SCHEMA = ("request_id string, seq bigint, status string, reason string, sale_id string, "
                   "sale_code string, total_amount decimal(12,2)")


def _earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Rows that micro-batches before `batch_id` wrote under `folder`."""
    return spark.read.parquet(folder).filter(F.col("batch") < batch_id).drop("batch")


def _stock_before(spark: SparkSession, initial: DataFrame, work_dir: str, batch_id: int,
                  snapshot_every: int) -> DataFrame:
    """Stock levels as the batches before `batch_id` left them."""
    last = (batch_id // snapshot_every) * snapshot_every - 1
    base = initial if last < 0 else spark.read.parquet(join_path(work_dir, "state", f"v={last}",
                                                                 "stock_levels.parquet"))
    if batch_id - 1 <= last:
        return base
    deltas = (spark.read.parquet(join_path(work_dir, "stock_delta"))
              .filter((F.col("batch") > last) & (F.col("batch") < batch_id))
              .groupBy("product_id").agg(F.sum("change").alias("_change"), F.max("moved_at").alias("_moved_at")))
    return base.join(deltas, "product_id", "full").select(
        "product_id", (F.coalesce("quantity", F.lit(0)) + F.coalesce("_change", F.lit(0))).cast("int").alias("quantity"),
        F.coalesce("low_stock_threshold", F.lit(6)).cast("int").alias("low_stock_threshold"),
        F.coalesce("_moved_at", "updated_at").alias("updated_at"))


def checkout_batch_writer(spark: SparkSession, location: str, work_dir: str, snapshot_every: int = 8):
    """foreachBatch function applying the checkout to one micro-batch of raw requests."""
    initial = {n: read_table(spark, location, n) for n in ("users", "customers", "products", "stock_levels",
                                                           "payments")}
    feed = ingest_gateway_feed(read_table(spark, location, "gateway_feed"))

    def part(name: str, batch_id: int) -> str:
        return join_path(work_dir, name, f"batch={batch_id}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds seven writes; keep it for their duration only.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        customers = initial["customers"]
        stock = _stock_before(spark, initial["stock_levels"], work_dir, batch_id, snapshot_every)
        if batch_id == 0:
            used, done = initial["payments"], spark.createDataFrame([], "request_id string")
        else:
            used = initial["payments"].unionByName(_earlier(spark, join_path(work_dir, "payments"), batch_id))
            done = _earlier(spark, join_path(work_dir, "outcomes"), batch_id).select("request_id")
        fresh = batch.join(done, "request_id", "left_anti")
        state = CheckoutState(initial["users"], customers, initial["products"], stock, used)
        result = run_checkout(spark, state, fresh, feed)
        for name, df in (("outcomes", result.outcomes), ("payments", result.payments), ("sales", result.sales),
                         ("sale_items", result.sale_items), ("ledger", result.ledger), ("points", result.points)):
            df.write.mode("overwrite").parquet(part(name, batch_id))
        moved = result.ledger.groupBy("product_id").agg(F.sum("quantity_change").alias("change"),
                                                        F.max("created_at").alias("moved_at"))
        moved.write.mode("overwrite").parquet(part("stock_delta", batch_id))
        if batch_id % snapshot_every == snapshot_every - 1:
            here = join_path(work_dir, "state", f"v={batch_id}")
            result.stock_levels.write.mode("overwrite").parquet(join_path(here, "stock_levels.parquet"))

    return apply


def run_checkout_stream(spark: SparkSession, source: str, location: str, work_dir: str,
                        max_files_per_trigger: int | None = None, snapshot_every: int = 8) -> DataFrame:
    """Processes the request files available under `source` against the store under `location`.

    Returns every request's outcome so far. Re-running with the same `work_dir` resumes
    after the last completed micro-batch.
    """
    requests = read_stream(spark, source, "checkout_requests", max_files_per_trigger)
    query = (requests.writeStream.option("checkpointLocation", join_path(work_dir, "checkpoint"))
             .foreachBatch(checkout_batch_writer(spark, location, work_dir, snapshot_every))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    outcomes = spark.read.parquet(join_path(work_dir, "outcomes"))
    return outcomes.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], OUTCOMES_SCHEMA).schema])


def current_customers(spark: SparkSession, location: str, work_dir: str) -> DataFrame:
    """Customers of `location` with the loyalty points earned by the processed micro-batches added."""
    earned = (spark.read.parquet(join_path(work_dir, "points")).groupBy(F.col("customer_id").alias("id"))
              .agg(F.sum("points").alias("_earned")))
    customers = read_table(spark, location, "customers")
    return customers.join(earned, "id", "left").withColumn(
        "loyalty_points", (F.col("loyalty_points") + F.coalesce("_earned", F.lit(0))).cast("int")).drop("_earned")


def stream_checkout(spark: SparkSession, location: str, work_dir: str | None = None) -> DataFrame:
    """Checkout of the request files under `location`, read as a stream."""
    return run_checkout_stream(spark, location, location, work_dir or new_work_dir(spark, "checkout"))
