"""Numbers beyond their columns are refused alone, and written stock keeps its dates."""

import json
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillpoint.operators import checkout, maintenance
from tillpoint.plans import checkout_stages
from tillpoint.sources.tables import read_table

NOON = dt.datetime(2026, 4, 1, 12)
REQUEST = "request_id string, seq long, actor_id string, ts timestamp, route string, target_id string, body string"
PRODUCT = ("id string, name string, category string, supplier string, price decimal(10,2), barcode string, "
           "description string, created_at timestamp")
STOCK = "product_id string, quantity int, low_stock_threshold int, updated_at timestamp"


def made_up_requests(spark, *bodies):
    """Back-office requests invented for these tests, in arrival order."""
    return spark.createDataFrame([(f"r{i}", i, "u1", NOON, "", None, json.dumps(b)) for i, b in enumerate(bodies)], REQUEST)


def statuses(outcomes):
    return [r.status for r in outcomes.orderBy("seq").collect()]


def products(spark):
    return spark.createDataFrame([("p1", "Water", "Drinks", "S", Decimal("1.00"), "111", "", NOON)], PRODUCT)


def test_huge_points_refuse_one_customer_only(spark):
    customers = spark.createDataFrame([], "id string, name string, phone string, email string, address string, "
                                          "loyalty_points int, is_default boolean, created_at timestamp")
    outcomes, after = maintenance.upsert_customers(made_up_requests(
        spark, {"name": "A", "loyaltyPoints": "1e12"}, {"name": "B", "loyaltyPoints": "7"}), customers)
    assert statuses(outcomes) == ["bad_points", "accepted"]
    assert [(r.name, r.loyalty_points) for r in after.collect()] == [("B", 7)]


def test_refused_products_claim_no_barcode(spark):
    item = {"name": "Soap", "category": "Home", "supplier": "S", "price": "2", "stock": "1", "barcode": "222", "description": "d"}
    stock = spark.createDataFrame([("p1", 5, 6, NOON)], STOCK)
    outcomes = maintenance.upsert_products(made_up_requests(
        spark, {**item, "id": "unknown"}, {**item, "price": "1e12"}, item, item), products(spark), stock)[0]
    assert statuses(outcomes) == ["not_found", "bad_price", "accepted", "barcode_taken"]


def test_a_line_too_large_leaves_its_basket_without_a_total(spark):
    lines = spark.createDataFrame([("r1", "p1", 2_000_000_000), ("r1", "p1", 1), ("r2", "p1", 10)],
                                  "request_id string, product_id string, quantity long")
    heads = spark.createDataFrame([(r, Decimal("0.00"), "cash", 50.0) for r in ("r1", "r2")],
                                  "request_id string, discount_rate decimal(5,2), payment_method string, tendered_raw double")
    catalog = products(spark).withColumn("price", F.lit(Decimal("100.00")).cast("decimal(10,2)"))
    totals = checkout.sale_totals(checkout.price_lines(lines, catalog)[0], heads)
    settled = {r.request_id: (r.total, r.covered) for r in checkout.settle_tender(totals, heads).collect()}
    assert settled == {"r1": (None, False), "r2": (Decimal("1125.00"), False)}


def test_huge_quantities_count_as_short_of_stock(spark):
    lines = spark.createDataFrame([("r1", "p1", 2 ** 63 - 1), ("r1", "p1", 2 ** 63 - 1), ("r2", "p1", 2)],
                                  "request_id string, product_id string, quantity long")
    stock = spark.createDataFrame([("p1", 5, 6, NOON)], STOCK)
    assert {r.request_id: r.short for r in checkout.stock_check(lines, stock).collect()} == {"r1": True, "r2": False}


def test_unsold_products_keep_their_stock_date(spark, sf001, scratch_dir):
    result = checkout_stages.post_sale_stock(spark, sf001, output=scratch_dir)
    before = read_table(spark, sf001, "stock_levels").select("product_id", F.col("updated_at").alias("old"))
    written = spark.read.parquet(f"{scratch_dir}/stock_levels.parquet").join(result, "product_id").join(before, "product_id")
    assert written.where("sold = 0").count() > 0 < written.where("sold > 0").count()
    assert written.where("sold = 0 AND updated_at != old").count() == 0
    assert written.where("sold > 0 AND updated_at < '2026-03-31'").count() == 0
