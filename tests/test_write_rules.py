"""Laws of the write jobs and documents whose output no SQL statement fixes."""

import json
from decimal import Decimal
import os
from collections import Counter

from pyspark.sql import functions as F

from tillpoint.plans import checkout_stages as C
from tillpoint.plans import intake as I
from tillpoint.plans import maintenance as M
from tillpoint.plans import sales as S
from tillpoint.sources.tables import read_table


def _distinct_requests(spark, loc, route):
    return read_table(spark, loc, "admin_requests").filter(F.col("route") == route).select("request_id").distinct().count()


def test_upsert_products_laws(spark, sf001, scratch_dir):
    out = M.upsert_products_batch(spark, sf001, output=scratch_dir).collect()
    assert len(out) == len({r.request_id for r in out}) == _distinct_requests(spark, sf001, "product_upsert")
    assert {r.status for r in out} <= {"accepted", "missing_fields", "bad_price", "bad_stock", "barcode_taken",
                                       "not_found"}
    products = spark.read.parquet(f"{scratch_dir}/products.parquet")
    barcodes = Counter(r.barcode for r in products.collect())
    assert max(barcodes.values()) == 1
    levels = spark.read.parquet(f"{scratch_dir}/stock_levels.parquet")
    assert levels.filter(F.col("quantity") < 0).count() == 0
    assert levels.select("product_id").distinct().count() == levels.count()
    accepted = [r for r in out if r.status == "accepted"]
    assert accepted and all(r.price > 0 and r.stock >= 0 for r in accepted)
    ledger = spark.read.parquet(f"{scratch_dir}/stock_ledger_appended.parquet").collect()
    assert all(r.action_type in ("create", "adjustment") for r in ledger)
    assert all(r.quantity_change != 0 for r in ledger if r.action_type == "adjustment")


def test_upsert_users_laws(spark, sf001, scratch_dir):
    out = M.upsert_users_batch(spark, sf001, output=scratch_dir).collect()
    assert len(out) == len({r.request_id for r in out}) == _distinct_requests(spark, sf001, "user_upsert")
    users = spark.read.parquet(f"{scratch_dir}/users.parquet").collect()
    names = Counter(u.username.lower() for u in users)
    assert max(names.values()) == 1
    assert any(u.role == "admin" for u in users)
    for r in out:
        if r.status == "accepted":
            assert r.name and r.username and " " not in r.username and r.role in ("admin", "manager", "cashier")


def test_verify_payments_laws(spark, sf001):
    rows = C.verify_payments(spark, sf001).collect()
    assert rows and len(rows) == len({r.request_id for r in rows})
    for r in rows:
        assert r.payment_method in ("card", "mobile_money")
        if r.verified:
            assert r.reason is None and r.provider_status == "success" and r.amount_unit in ("minor", "major")
        else:
            assert r.reason in ("missing_reference", "not_successful", "reference_mismatch", "amount_mismatch",
                                "currency_mismatch")
        assert r.provider_channel


def test_payment_requests_laws(spark, sf001):
    rows = C.payment_requests(spark, sf001).collect()
    assert rows
    for r in rows:
        body = json.loads(r.payload)
        assert body["amount"] == r.amount and body["reference"] == r.reference and body["currency"] == "GHS"
        assert r.valid == (r.amount > 0)
        assert r.email and "@" in r.email
        assert r.email_source in ("customer", "generated")
        assert r.reference.startswith("PS-") or r.reference


def test_render_receipts_one_text_per_sale(spark, sf001):
    texts = S.render_receipts(spark, sf001)
    sales = read_table(spark, sf001, "pos_sales").select("id").distinct().count()
    rows = texts.collect()
    assert len(rows) == sales == len({r.sale_id for r in rows})
    for r in rows[:200]:
        assert r.sale_code in r.text and "Total: GHS " in r.text


def test_export_receipts_round_trip(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "receipts")
    S.export_receipts(spark, sf001, output=target)
    back = spark.read.json(target)
    docs = S.receipts(spark, sf001)
    assert back.count() == docs.count()
    want = {r.sale_id: len(r.items) for r in docs.select("sale_id", "items").collect()}
    got = {r.sale_id: len(r.items) for r in back.select("sale_id", "items").collect()}
    assert got == want


def test_exported_documents_are_read_from_the_written_files(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "receipts")
    result = S.export_receipts(spark, sf001, output=target)
    assert result.inputFiles() and all(target in f for f in result.inputFiles())
    docs = S.receipts(spark, sf001)
    want = docs.select("sale_id", F.to_json(F.struct(*docs.columns)).alias("document"))
    assert result.count() == want.count() and result.exceptAll(want).isEmpty()


def test_bulk_seed_load_only_into_empty_target(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "store")
    I.bulk_seed_load(spark, sf001, target=target).collect()
    users = spark.read.parquet(f"{target}/users.parquet").count()
    assert users == read_table(spark, sf001, "users").count()
    # A second load with another source leaves the non-empty target alone.
    I.bulk_seed_load(spark, data_dir_odd(), target=target).collect()
    assert spark.read.parquet(f"{target}/customers.parquet").count() == read_table(spark, sf001, "customers").count()
    I.bulk_seed_load(spark, data_dir_odd(), target=target, reset=True).collect()
    assert spark.read.parquet(f"{target}/pos_sales.parquet").count() == \
        read_table(spark, data_dir_odd(), "pos_sales").count()
    assert spark.read.parquet(f"{target}/user_sessions.parquet").count() == 0


def data_dir_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_small_operator_options(spark, sf001):
    from tillpoint.functions.ids import http_url, payment_reference, sale_code
    from tillpoint.operators.catalog import backfill_inventory
    from tillpoint.operators.maintenance import sync_identities
    from tillpoint.operators.sales_views import customer_history

    # Made-up rows: URLs with good and bad schemes, ids and times for derived codes.
    df = spark.createDataFrame([(" https://pos.example/cb ", "r1"), ("ftp://x", "r2"), ("not a url", "r3")],
                               "url string, rid string")
    got = {r.rid: r.u for r in df.select("rid", http_url("url").alias("u")).collect()}
    assert got == {"r1": "https://pos.example/cb", "r2": None, "r3": None}
    ts = spark.createDataFrame([("2026-04-01 10:20:30", "k")], "t string, k string").select(
        F.to_timestamp("t").alias("t"), "k")
    row = ts.select(sale_code("t", "k").alias("c"), payment_reference("t", "k").alias("p")).first()
    assert row.c.startswith("SALE-20260401102030-") and len(row.c) == 32
    assert row.p.startswith("PS-") and row.p == row.p.upper() and len(row.p.split("-")[2]) == 6

    products = read_table(spark, sf001, "products").withColumn("legacy", F.lit(-3))
    levels = read_table(spark, sf001, "stock_levels")
    added = backfill_inventory(products, levels, legacy_quantity="legacy").filter("added").collect()
    assert added and all(r.quantity == 0 for r in added)

    users = read_table(spark, sf001, "users")
    reqs = read_table(spark, sf001, "admin_requests").filter(F.col("route") == "identity_sync")
    up = {r.id: r for r in sync_identities(reqs, users).collect()}
    back = {r.id: r for r in sync_identities(reqs, users, mode="backfill").collect()}
    assert set(up) == set(back)
    for u in users.collect():
        assert back[u.id].name == u.name and back[u.id].username == u.username

    sales = read_table(spark, sf001, "pos_sales")
    one = sales.filter(F.col("customer_id").isNotNull()).select("customer_id").limit(1)
    hist = customer_history(sales, read_table(spark, sf001, "sale_items"), users, one).collect()
    assert hist and len({r.customer_id for r in hist}) == 1
    assert sorted(r.recency for r in hist) == list(range(1, len(hist) + 1))


def test_purge_with_logouts_and_legacy_payments(spark):
    from datetime import datetime, timezone

    from tillpoint.operators.access import purge_sessions
    from tillpoint.schemas import PAYMENTS, PAYMENTS_LEGACY
    from tillpoint.sources.sinks import payments_unified

    # Made-up sessions: one expired, one logged out, one still open.
    t = datetime(2026, 3, 31, 12, tzinfo=timezone.utc)
    sessions = spark.createDataFrame(
        [("s1", "u1", t.replace(hour=11), t), ("s2", "u1", t.replace(hour=20), t), ("s3", "u2", t.replace(hour=21), t)],
        "id string, user_id string, expires_at timestamp, created_at timestamp")
    logouts = spark.createDataFrame([("s2",)], "id string")
    assert [r.id for r in purge_sessions(sessions, "2026-03-31T12:00:00Z", logouts).collect()] == ["s3"]

    # Made-up payments written before the provider columns existed, one delivered twice.
    legacy = spark.createDataFrame(
        [("p1", "s1", "cash", Decimal("5.00"), Decimal("10.00"), Decimal("5.00"), t),
         ("p1", "s1", "cash", Decimal("5.00"), Decimal("10.00"), Decimal("5.00"), t)], PAYMENTS_LEGACY)
    current = spark.createDataFrame([], PAYMENTS)
    rows = payments_unified(current, legacy).collect()
    assert len(rows) == 1 and rows[0].provider is None and rows[0].provider_reference is None
    assert [f.name for f in payments_unified(current, legacy).schema.fields] == [f.name for f in PAYMENTS.fields]


def test_merge_recent_sales_rules(spark):
    from datetime import datetime, timezone

    from tillpoint.operators.sales_views import merge_recent_sales

    t = datetime(2026, 3, 31, 9, tzinfo=timezone.utc)
    # Made-up list of three recent sales and two new ones, one of them already listed.
    recent = spark.createDataFrame([(1, "a", Decimal("1.00")), (2, "b", Decimal("2.00")), (3, "c", Decimal("3.00"))],
                                   "position int, sale_id string, total_amount decimal(12,2)")
    new = spark.createDataFrame([("b", Decimal("2.50"), t.replace(hour=10)), ("n", Decimal("9.00"), t.replace(hour=11))],
                                "sale_id string, total_amount decimal(12,2), created_at timestamp")
    rows = [(r.position, r.sale_id, r.total_amount) for r in merge_recent_sales(recent, new, 3).collect()]
    assert rows == [(1, "n", Decimal("9.00")), (2, "b", Decimal("2.50")), (3, "a", Decimal("1.00"))]
    assert [r.sale_id for r in merge_recent_sales(recent, new, 0).collect()] == ["n"]


def test_unknown_roles(spark):
    from datetime import datetime, timezone

    from tillpoint.operators.access import receipt_access, role_views, sales_for_viewer

    t = datetime(2026, 3, 31, 9, tzinfo=timezone.utc)
    # Made-up staff with an unknown role and two sales.
    users = spark.createDataFrame([("u1", "A", "a", "cashier", t), ("u2", "B", "b", "owner", t)],
                                  "id string, name string, username string, role string, created_at timestamp")
    sales = spark.createDataFrame([("s1", "u1"), ("s2", "u2")], "id string, cashier_id string")
    views = sorted((r.user_id, r.position, r.view) for r in role_views(users).collect())
    assert views == [("u1", 0, "pos"), ("u1", 1, "sales"), ("u2", 0, "pos"), ("u2", 1, "sales")]
    pairs = sorted((r.viewer_id, r.sale_id) for r in sales_for_viewer(sales, users).collect())
    assert pairs == [("u1", "s1"), ("u2", "s1"), ("u2", "s2")]
    asked = spark.createDataFrame([("u1", "s2"), ("u1", "s1"), ("u2", "s1"), ("u1", "missing")],
                                  "viewer_id string, sale_id string")
    status = {(r.viewer_id, r.sale_id): r.status for r in receipt_access(asked, sales, users).collect()}
    assert status == {("u1", "s2"): 403, ("u1", "s1"): 200, ("u2", "s1"): 200, ("u1", "missing"): 404}


def test_stock_check_and_quote_on_made_up_baskets(spark):
    from tillpoint.operators.checkout import basket_lines, cart_quote, stock_check
    from tillpoint.schemas import CHECKOUT_REQUESTS

    # Made-up requests: one product on two lines, a basket over stock, an unknown product.
    def req(rid, seq, rate, items):
        return (rid, seq, "u", None, "", rate, "cash", "", None, [{"product_id": p, "quantity": q} for p, q in items])

    reqs = spark.createDataFrame([req("a", 1, "0", [("p1", "2"), (" p1 ", "1")]),
                                  req("b", 2, "12.345", [("p1", "5"), ("p2", "1")]),
                                  req("c", 3, "abc", [("zz", "1")])], CHECKOUT_REQUESTS)
    levels = spark.createDataFrame([("p1", 3, 6)], "product_id string, quantity int, low_stock_threshold int")
    short = {r.request_id: r.short for r in stock_check(basket_lines(reqs), levels).collect()}
    assert short == {"a": False, "b": True, "c": True}
    products = spark.createDataFrame([("p1", Decimal("10.00")), ("p2", Decimal("4.00"))],
                                     "id string, price decimal(10,2)")
    quote = {r.request_id: (r.line_count, r.subtotal, r.discount, r.total) for r in
             cart_quote(reqs, products, levels).collect()}
    # b: p1 capped at 3 (30.00), p2 has no stock row so it is capped to 0 and dropped.
    assert quote["a"] == (2, Decimal("30.00"), Decimal("0.00"), Decimal("33.75"))
    assert quote["b"] == (1, Decimal("30.00"), Decimal("3.70"), Decimal("29.59"))
    assert quote["c"] == (0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
