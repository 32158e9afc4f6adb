"""Live daily revenue and live stock levels as Structured Streaming jobs.

Both de-duplicate by row id in streaming state without a watermark: a row delivered
twice counts once however far apart the copies arrive, and a late row still counts in
its own day (or against its product), so the final result equals the batch computation
over the whole table whatever the arrival order. The state holds one key per distinct
id and is kept in RocksDB; the aggregates hold one row per day or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, StoreConfig
from tillpoint.functions.times import utc_day
from tillpoint.schemas import SUM_AMOUNT
from tillpoint.session import join_path
from tillpoint.sources.tables import read_table
from tillpoint.streaming.common import latest_per_key, new_work_dir, read_stream, start_to_folder, use_rocksdb_state


def daily_revenue_updates(sales: DataFrame) -> DataFrame:
    """Streaming revenue and sale count per UTC day (tumbling one-day windows), each sale id once."""
    once = sales.select("id", "created_at", "total_amount").dropDuplicates(["id"])
    per_day = once.groupBy(F.window("created_at", "1 day")).agg(
        F.sum("total_amount").cast(SUM_AMOUNT).alias("revenue"), F.count(F.lit(1)).cast("long").alias("transactions"))
    return per_day.select(utc_day(F.col("window.start")).alias("day"), "revenue", "transactions")


def stock_delta_updates(ledger: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Streaming sum of stock movements per product made after its stock snapshot row, each ledger id once."""
    once = ledger.select("id", "product_id", "quantity_change", "created_at").dropDuplicates(["id"])
    snap = stock_levels.select("product_id", "updated_at")
    after = once.join(snap, "product_id", "left").filter(
        F.col("updated_at").isNull() | (F.col("created_at") > F.col("updated_at")))
    return after.groupBy("product_id").agg(F.sum("quantity_change").cast("long").alias("delta"))


def run_daily_revenue(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Processes every available sales file under `source`, then returns the per-day totals.

    Re-running with the same `work_dir` resumes from its checkpoint and processes only new
    files; a micro-batch interrupted mid-way is replayed into the same output folder.
    """
    use_rocksdb_state(spark)
    updates = daily_revenue_updates(read_stream(spark, source, "pos_sales", max_files_per_trigger))
    start_to_folder(updates, work_dir).awaitTermination()
    return latest_per_key(spark, join_path(work_dir, "out"), ["day"]).select("day", "revenue", "transactions")


def run_stock_levels(spark: SparkSession, source: str, stock_levels: DataFrame, work_dir: str,
                     max_files_per_trigger: int | None = None, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Processes every available ledger file under `source`, then returns stock and low-stock flag per product."""
    use_rocksdb_state(spark)
    updates = stock_delta_updates(read_stream(spark, source, "stock_ledger", max_files_per_trigger), stock_levels)
    start_to_folder(updates, work_dir).awaitTermination()
    deltas = latest_per_key(spark, join_path(work_dir, "out"), ["product_id"])
    levels = stock_levels.select("product_id", "quantity", "low_stock_threshold").join(deltas, "product_id", "full")
    level = (F.coalesce("quantity", F.lit(0)).cast("long") + F.coalesce("delta", F.lit(0))).alias("level")
    return levels.select("product_id", level, (level <= F.coalesce("low_stock_threshold",
                                                                  F.lit(config.low_stock_threshold))).alias("low_stock"))


def stream_daily_revenue(spark: SparkSession, location: str, work_dir: str | None = None) -> DataFrame:
    """Live revenue per day over the sales files under `location`, as of the files present now."""
    return run_daily_revenue(spark, location, work_dir or new_work_dir(spark, "daily-revenue"))


def stream_stock_levels(spark: SparkSession, location: str, work_dir: str | None = None) -> DataFrame:
    """Live stock per product from the ledger files under `location`, starting from the stock snapshot."""
    return run_stock_levels(spark, location, read_table(spark, location, "stock_levels"),
                            work_dir or new_work_dir(spark, "stock-levels"))


STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       count(*)::BIGINT AS transactions
FROM (SELECT DISTINCT * FROM pos_sales) s GROUP BY 1
"""

STREAM_STOCK_LEVELS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity_change, created_at FROM stock_ledger),
d AS (SELECT l.product_id, sum(l.quantity_change) AS delta FROM l LEFT JOIN stock_levels s ON s.product_id = l.product_id
      WHERE s.updated_at IS NULL OR l.created_at > s.updated_at GROUP BY 1)
SELECT coalesce(s.product_id, d.product_id) AS product_id,
       (coalesce(s.quantity, 0) + coalesce(d.delta, 0))::BIGINT AS level,
       coalesce(s.quantity, 0) + coalesce(d.delta, 0) <= coalesce(s.low_stock_threshold, 6) AS low_stock
FROM stock_levels s FULL OUTER JOIN d ON d.product_id = s.product_id
"""
