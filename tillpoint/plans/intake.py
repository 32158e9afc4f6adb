"""Intake jobs: typed table loads, request ingestion and payment schema unification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schemas import STORE_TABLES
from tillpoint.session import new_output
from tillpoint.sources import requests as req
from tillpoint.sources.sinks import bulk_seed_load as write_seed
from tillpoint.sources.sinks import payments_unified as unify_payments
from tillpoint.sources.sinks import write_tables
from tillpoint.sources.tables import read_clean, read_table, table_inventory


def load_pos_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Rows read and rows kept per store table; writes the cleaned tables."""
    output = output or new_output(spark, "load_pos_tables")
    write_tables({n: read_clean(spark, location, n) for n in STORE_TABLES}, output)
    return table_inventory(spark, location)


def ingest_checkout_requests(spark: SparkSession, location: str, quarantine: str | None = None) -> DataFrame:
    """Checkout requests once each with a quarantine flag; quarantined rows go to `quarantine`."""
    out = req.ingest_checkout_requests(read_table(spark, location, "checkout_requests"),
                                       read_table(spark, location, "users"))
    quarantine = quarantine or new_output(spark, "ingest_checkout_requests")
    out.filter("quarantined").write.mode("overwrite").parquet(quarantine)
    return out.drop("actor_id", "ts", "items")


def ingest_gateway_feed(spark: SparkSession, location: str, quarantine: str | None = None) -> DataFrame:
    """Parsed provider verifications; payloads that are not JSON go to `quarantine`."""
    feed = read_table(spark, location, "gateway_feed")
    out = req.ingest_gateway_feed(feed)
    quarantine = quarantine or new_output(spark, "ingest_gateway_feed")
    bad = feed.dropDuplicates().filter(~req.json_object_ok("payload"))
    bad.write.mode("overwrite").parquet(quarantine)
    return out


def coerce_admin_requests(spark: SparkSession, location: str) -> DataFrame:
    """Back-office request bodies as typed fields."""
    return req.coerce_admin_requests(read_table(spark, location, "admin_requests"))


def payments_unified(spark: SparkSession, location: str, legacy_location: str | None = None) -> DataFrame:
    """Payments in one schema; rows from a legacy folder lacking provider columns are merged in."""
    legacy = None
    if legacy_location:
        legacy = spark.read.option("mergeSchema", "true").parquet(legacy_location)
    return unify_payments(read_table(spark, location, "payments"), legacy)


def bulk_seed_load(spark: SparkSession, location: str, target: str | None = None, reset: bool = False) -> DataFrame:
    """Copies a complete store data set into `target` when its users table is empty.

    Returns the per-table row counts of the source data set; with a target, the tables
    are written (or left alone when the target already has users).
    """
    frames = {n: read_table(spark, location, n) for n in STORE_TABLES if n != "user_sessions"}
    target = target or new_output(spark, "bulk_seed_load")
    write_seed(spark, frames, target, reset)
    return table_inventory(spark, location, list(frames))


LOAD_POS_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n})::BIGINT AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n}) d)::BIGINT AS rows_kept"
    for n in STORE_TABLES
)

INGEST_CHECKOUT_REQUESTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
                          FROM checkout_requests) x WHERE rn = 1)
SELECT r.request_id, r.seq, CAST(coalesce(len(r.items), 0) AS INTEGER) AS line_count,
       (coalesce(len(r.items), 0) = 0 OR u.id IS NULL) AS quarantined,
       r.customer_id, r.discount_rate, r.payment_method, r.amount_tendered, r.payment_reference
FROM r LEFT JOIN users u ON u.id = r.actor_id
"""

PAYMENTS_UNIFIED_SQL = "SELECT DISTINCT * FROM payments"
