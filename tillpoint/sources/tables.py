"""Typed reads of the store tables and raw feeds.

Every table is read with its declared schema, so a file written with a drifting type
fails loudly instead of changing results. Fact tables may contain rows delivered twice
(identical copies under one id); `once_per_key` keeps one of each. Filters and
projections should be applied before `once_per_key` so the de-duplicating shuffle only
moves the rows and columns a query needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.schemas import ALL_TABLES, STORE_TABLES, TABLE_KEYS
from tillpoint.session import join_path


def table_path(location: str, name: str) -> str:
    return join_path(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The raw table `name` under `location`, read with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(location, name))


def once_per_key(df: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """One row per key value, for tables whose rows sharing a key are identical copies.

    `df` must be a projection of such a table that keeps the key. Because copies agree
    on every column, a plain `distinct` is exact here, and it plans as a hash aggregate
    on the row (a key-only `dropDuplicates` would sort to pick a first value per key).
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"once_per_key needs the key columns {missing}")
    return df.distinct()


# Column defaults the store database fills on insert.
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"phone": "", "email": "", "address": "", "loyalty_points": 0, "is_default": False},
    "products": {"description": ""},
    "stock_levels": {"quantity": 0, "low_stock_threshold": 6},
    "pos_sales": {"discount_rate": 0, "discount_amount": 0, "tax_amount": 0, "change_due": 0},
    "payments": {"change_due": 0},
    "stock_ledger": {"note": ""},
}


def fill_defaults(df: DataFrame, name: str) -> DataFrame:
    """Nulls in columns with a declared default take that default, keeping the column type."""
    fills = DEFAULTS.get(name, {})
    if not fills:
        return df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fills.items() if c in types})


def read_clean(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Declared schema, defaults filled and repeated deliveries removed."""
    df = fill_defaults(read_table(spark, location, name), name)
    return df.dropDuplicates() if name in STORE_TABLES else once_per_key(df, TABLE_KEYS[name])


@dataclass(frozen=True)
class Tables:
    """Lazy, raw frames of the nine store tables."""

    users: DataFrame
    customers: DataFrame
    products: DataFrame
    stock_levels: DataFrame
    pos_sales: DataFrame
    sale_items: DataFrame
    payments: DataFrame
    stock_ledger: DataFrame
    user_sessions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STORE_TABLES}


def load_tables(spark: SparkSession, location: str) -> Tables:
    """All nine store tables under `location`, typed and with defaults filled."""
    return Tables(**{n: fill_defaults(read_table(spark, location, n), n) for n in STORE_TABLES})


def table_inventory(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """Rows stored and rows kept after removing exact repeats, one row per table.

    Each table is grouped by all of its columns once: the number of groups is the rows
    kept and the sum of their sizes the rows read. No rows reach the driver.
    """
    parts = []
    for name in names or list(STORE_TABLES):
        raw = fill_defaults(read_table(spark, location, name), name)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
            F.count(F.lit(1)).cast("long").alias("rows_kept"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
