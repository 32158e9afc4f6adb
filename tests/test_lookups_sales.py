"""Catalog, access, sales-view and intake jobs against their SQL statements at sf0.01."""

import pytest
from pyspark.sql import functions as F


def test_search_term_rules(spark):
    from tillpoint.operators.catalog import product_search, search_pattern

    assert search_pattern("  ") is None
    assert search_pattern(" Wa_er ") == "%wa_er%"
    assert search_pattern("a\\b") == "%a\\\\b%"
    # Made-up catalog rows: a wildcard match, a match across two fields, a literal backslash.
    products = spark.createDataFrame(
        [("p1", "Water Sachet", "Drinks", "Kana", 1.0, "111", ""),
         ("p2", "Malt", "Drinks", "Kana", 2.0, "222", "tin"),
         ("p3", "Pen", "Stationery", "Ink\\Co", 3.0, "333", None)],
        "id string, name string, category string, supplier string, price double, barcode string, "
        "description string").withColumn("price", F.col("price").cast("decimal(10,2)"))
    levels = spark.createDataFrame([("p1", 2, 6)], "product_id string, quantity int, low_stock_threshold int")
    def ids(term):
        return sorted(r.id for r in product_search(products, levels, term).collect())

    assert ids("WA_ER") == ["p1"]
    assert ids("drinks kana") == ["p1", "p2"]
    assert ids("ink\\co") == ["p3"]
    assert ids("") == ["p1", "p2", "p3"]
    assert ids("m%t") == ["p2"]
