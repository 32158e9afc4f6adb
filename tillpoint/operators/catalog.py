"""Catalog views: products with stock, text search, barcode resolution and stock backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, StoreConfig
from tillpoint.functions.text import normalize_key
from tillpoint.operators.reports import stock_of_products

SEARCH_FIELDS = ("name", "category", "supplier", "barcode", "description")


def product_catalog(products: DataFrame, stock_levels: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every product with its stock (0 without a stock row) and the store-wide low-stock flag."""
    base = stock_of_products(products.select("id", "name", "category", "supplier", "price", "barcode"),
                             stock_levels, config)
    return base.select("id", "name", "category", "supplier", "price", "barcode", "stock",
                       (F.col("stock") <= config.low_stock_threshold).alias("low_stock"))


def search_pattern(term: str | None) -> str | None:
    """LIKE pattern of a search term: trimmed, lower-cased, wrapped in '%'.

    '%' and '_' in the term keep their wildcard meaning; a backslash is matched literally.
    Returns None for a blank term, which matches everything.
    """
    t = (term or "").strip().lower()
    if not t:
        return None
    return "%" + t.replace("\\", "\\\\") + "%"


def product_search(products: DataFrame, stock_levels: DataFrame, term: str | None,
                   config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Products whose joined text fields contain the term, case-insensitively.

    The haystack is name, category, supplier, barcode and description joined by single
    spaces, so a match may span two fields. The text filter runs before the stock join.
    """
    pattern = search_pattern(term)
    found = products
    if pattern is not None:
        haystack = F.lower(F.concat_ws(" ", *[F.col(c) for c in SEARCH_FIELDS]))
        found = products.filter(haystack.like(pattern))
    base = stock_of_products(found.select("id", "name", "category", "price"), stock_levels, config)
    return base.select("id", "name", "category", "price", "stock",
                       (F.col("stock") <= config.low_stock_threshold).alias("low_stock"))


def barcode_lookup(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Scanned barcodes resolved to products by exact match after trimming and lower-casing.

    `scans` has a `barcode` column; unmatched scans give no row.
    """
    keyed_scans = scans.select("barcode").withColumn("_key", normalize_key("barcode"))
    keyed_products = products.select(F.col("id").alias("product_id"), "name", "price",
                                     normalize_key("barcode").alias("_key"))
    return keyed_scans.join(keyed_products, "_key", "inner").select("barcode", "product_id", "name", "price")


def backfill_inventory(products: DataFrame, stock_levels: DataFrame, config: StoreConfig = DEFAULT_CONFIG,
                       legacy_quantity: str | None = None) -> DataFrame:
    """Stock rows for every product: existing rows unchanged, missing ones added with the default threshold.

    A missing row starts at 0, or, when `legacy_quantity` names a stock column still on
    the products table, at that value (null and negatives read as 0). Stock rows of
    unknown products are kept as they are.
    """
    existing = stock_levels.select("product_id", "quantity", "low_stock_threshold", F.lit(False).alias("added"))
    start = (F.greatest(F.coalesce(F.col(legacy_quantity).cast("int"), F.lit(0)), F.lit(0)) if legacy_quantity
             else F.lit(0)).alias("_start")
    missing = (products.select(F.col("id").alias("product_id"), start)
               .join(stock_levels.select("product_id"), "product_id", "left_anti")
               .select("product_id", F.col("_start").cast("int").alias("quantity"),
                       F.lit(config.low_stock_threshold).cast("int").alias("low_stock_threshold"),
                       F.lit(True).alias("added")))
    return existing.unionByName(missing)
