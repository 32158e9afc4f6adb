"""The store's logged requests, run day by day.

Each day starts from the newest committed version of the tables, applies the day's requests job by
job, and commits all tables together (see `sources.versions`). A run that was stopped goes on after
the last committed day. Tables that only grow get a folder per day instead of a rewrite, and ledger
rows of deleted products are left out when the ledger is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.times import utc_day
from tillpoint.operators import maintenance as m
from tillpoint.plans.checkout_batch import CheckoutState, run_checkout
from tillpoint.schemas import STORE_TABLES
from tillpoint.session import checkpoint_dir, new_output
from tillpoint.sources.requests import admin_requests_for, ingest_gateway_feed
from tillpoint.sources.tables import read_table, table_path
from tillpoint.sources.versions import Version, VersionedStore

DELETED_PRODUCTS = "deleted_products"
# A broadcast table passes through Spark's driver. The days' jobs have hundreds of joins, so only tables up to this size are broadcast.
BROADCAST_LIMIT = "256KB"
REPORT = T.ArrayType(T.StructType([
    T.StructField("day", T.DateType()), T.StructField("job", T.StringType()), T.StructField("requests", T.LongType()),
    T.StructField("accepted", T.LongType()), T.StructField("units_on_hand", T.LongType())]))


class _Day:
    """The tables during a day: what the last version holds, and what the day's jobs have changed so far."""

    def __init__(self, store: VersionedStore, folders: dict[str, list[str]]):
        self.store, self.folders = store, {k: list(v) for k, v in folders.items()}

    def read(self, name: str) -> DataFrame:
        df = self.store.spark.read.schema(STORE_TABLES[name]).parquet(*self.folders[name])
        if name == "stock_ledger" and self.folders.get(DELETED_PRODUCTS):
            gone = self.store.spark.read.schema("product_id string").parquet(*self.folders[DELETED_PRODUCTS])
            df = df.join(gone, "product_id", "left_anti").select(*STORE_TABLES[name].names)
        return df

    def replace(self, **tables: DataFrame) -> None:
        self.folders |= {name: [self._write(name, df)] for name, df in tables.items()}

    def append(self, **tables: DataFrame) -> None:
        for name, df in tables.items():
            self.folders.setdefault(name, []).append(self._write(name, df))

    def _write(self, name: str, df: DataFrame) -> str:
        if name in STORE_TABLES:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in STORE_TABLES[name].fields])
        return self.store.write(name, df)


def _sync_identities(day: _Day, requests: DataFrame) -> None:
    day.replace(users=m.sync_identities(requests, day.read("users")))


def _upsert_users(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, users = m.upsert_users(requests, day.read("users"))
    day.replace(users=users)
    return outcomes


def _upsert_customers(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, customers = m.upsert_customers(requests, day.read("customers"))
    day.replace(customers=customers)
    return outcomes


def _upsert_products(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, products, levels, ledger = m.upsert_products(requests, day.read("products"), day.read("stock_levels"))
    day.replace(products=products, stock_levels=levels)
    day.append(stock_ledger=ledger)
    return outcomes


def _adjust_inventory(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, levels, ledger = m.adjust_inventory(requests, day.read("products"), day.read("stock_levels"))
    day.replace(stock_levels=levels)
    day.append(stock_ledger=ledger)
    return outcomes


def _delete_products(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, products, levels, _ = m.delete_products(
        requests, *[day.read(t) for t in ("products", "sale_items", "stock_levels", "stock_ledger")])
    outcomes = outcomes.checkpoint()
    day.replace(products=products, stock_levels=levels)
    day.append(**{DELETED_PRODUCTS: outcomes.filter("status = 'deleted'").select("product_id").distinct()})
    return outcomes


def _delete_customers(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, customers = m.delete_customers(requests, day.read("customers"), day.read("pos_sales"))
    outcomes = outcomes.checkpoint()
    day.replace(customers=customers)
    return outcomes


def _delete_users(day: _Day, requests: DataFrame) -> DataFrame:
    outcomes, users, sessions = m.delete_users(requests, *[day.read(t) for t in ("users", "pos_sales", "stock_ledger", "user_sessions")])
    outcomes = outcomes.checkpoint()
    day.replace(users=users, user_sessions=sessions)
    return outcomes


# The day's back-office jobs in their order, with the route each one serves.
BACK_OFFICE: dict[str, tuple[str, Callable[[_Day, DataFrame], DataFrame | None]]] = {
    "sync_identities": ("identity_sync", _sync_identities),
    "upsert_users_batch": ("user_upsert", _upsert_users),
    "upsert_customers_batch": ("customer_upsert", _upsert_customers),
    "upsert_products_batch": ("product_upsert", _upsert_products),
    "adjust_inventory_batch": ("stock_adjust", _adjust_inventory),
    "delete_products_batch": ("product_delete", _delete_products),
    "delete_customers_batch": ("customer_delete", _delete_customers),
    "delete_users_batch": ("user_delete", _delete_users),
}


def _checkout(day: _Day, requests: DataFrame, verifications: DataFrame) -> DataFrame:
    state = CheckoutState(*[day.read(t) for t in ("users", "customers", "products", "stock_levels", "payments")])
    result = run_checkout(day.store.spark, state, requests, verifications)
    day.replace(stock_levels=result.stock_levels, customers=result.customers)
    day.append(pos_sales=result.sales, sale_items=result.sale_items, payments=result.payments, stock_ledger=result.ledger)
    return result.outcomes


@contextmanager
def _few_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins planned meanwhile broadcast small tables only; the session's own limit is restored after."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if not before.startswith("-"):
        spark.conf.set(name, BROADCAST_LIMIT)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_store_days(spark: SparkSession, location: str, store: str | None = None, last_day: date | None = None) -> DataFrame:
    """Runs every day of the request logs; returns what each job did: day, job, requests, accepted, units_on_hand.

    `store` is the folder of the versions, by default a new one. With a folder of an earlier run,
    committed days are reported as they were and the rest is run. `last_day` stops after that day.
    The tables under `location` are only read.
    """
    checkpoint_dir(spark)
    versions = VersionedStore(spark, store or new_output(spark, "store-days"), REPORT)
    with _few_broadcasts(spark):
        _run_days(spark, location, versions, last_day)
    return versions.commits().select(F.explode("note").alias("r")).select("r.*")


def _run_days(spark: SparkSession, location: str, versions: VersionedStore, last_day: date | None) -> None:
    """Runs and commits the days after the newest version."""
    newest = versions.newest() or Version(0, {t: [table_path(location, t)] for t in STORE_TABLES})
    admin = read_table(spark, location, "admin_requests").withColumn("day", utc_day("ts"))
    tills = read_table(spark, location, "checkout_requests").withColumn("day", utc_day("ts"))
    # A row per day and route; days are few, however many requests they have.
    asked = (admin.select("day", "route", "request_id").unionByName(tills.select("day", F.lit("checkout").alias("route"), "request_id"))
             .groupBy("day", "route").agg(F.count_distinct("request_id").alias("n")))
    counts = {(r.day, r.route): r.n for r in asked.collect()}
    done = newest.note[-1].day if newest.note else date.min
    days = sorted({d for d, _ in counts if d > done and (last_day is None or d <= last_day)})
    verifications = ingest_gateway_feed(read_table(spark, location, "gateway_feed")).checkpoint() if days else None
    for today in days:
        day, report, units = _Day(versions, newest.folders), [], None
        for job, (route, apply) in {**BACK_OFFICE, "checkout_batch": ("checkout", None)}.items():
            requests = counts.get((today, route))
            if not requests:
                continue
            before = day.folders["stock_levels"]
            if apply:
                outcomes = apply(day, admin_requests_for(admin.filter(F.col("day") == today).drop("day"), route))
            else:
                outcomes = _checkout(day, tills.filter(F.col("day") == today).drop("day"), verifications)
            accepted = outcomes.filter("status IN ('accepted', 'deleted')").count() if outcomes is not None else requests
            if units is None or day.folders["stock_levels"] != before:
                units = day.read("stock_levels").agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0]
            report.append((today, job, requests, accepted, units))
        newest = Version(newest.number + 1, day.folders, report)
        versions.commit(newest)
