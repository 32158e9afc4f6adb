"""The whole checkout: laws over the sf0.01 batch, and reasons on made-up odd requests."""

from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tillpoint.plans.checkout_batch import CheckoutState, checkout_batch, load_state, run_checkout
from tillpoint.schemas import CHECKOUT_REQUESTS
from tillpoint.sources.requests import ingest_gateway_feed
from tillpoint.sources.tables import read_table


def test_batch_laws(spark, sf001, scratch_dir):
    out = checkout_batch(spark, sf001, output=scratch_dir)
    rows = out.collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    distinct = read_table(spark, sf001, "checkout_requests").select("request_id").distinct().count()
    assert len(ids) == distinct
    accepted = [r for r in rows if r.status == "accepted"]
    assert accepted and all(r.reason is None and r.sale_id for r in accepted)
    assert all(r.reason for r in rows if r.status == "rejected")
    stock = spark.read.parquet(f"{scratch_dir}/stock_levels.parquet")
    assert stock.filter(F.col("quantity") < 0).count() == 0
    sales = spark.read.parquet(f"{scratch_dir}/pos_sales_appended.parquet")
    pays = spark.read.parquet(f"{scratch_dir}/payments_appended.parquet")
    assert sales.count() == len(accepted) == pays.count()
    refs = pays.filter(F.col("provider_reference").isNotNull())
    assert refs.select("provider_reference").distinct().count() == refs.count()
    old = read_table(spark, sf001, "payments").select("provider_reference")
    assert refs.join(old, "provider_reference", "inner").count() == 0
    # Stock change equals the ledger's sale movements.
    ledger = spark.read.parquet(f"{scratch_dir}/stock_ledger_appended.parquet")
    start = {r.product_id: r.quantity for r in read_table(spark, sf001, "stock_levels").collect()}
    moved = defaultdict(int)
    for r in ledger.collect():
        moved[r.product_id] += r.quantity_change
    for r in stock.collect():
        assert r.quantity == start.get(r.product_id, 0) + moved.get(r.product_id, 0)


def test_reasons_on_made_up_requests(spark, sf001):
    state = load_state(spark, sf001)
    products = state.products.orderBy("id").limit(2).collect()
    actor = state.users.orderBy("id").first().id
    p1, p2 = products[0].id, products[1].id
    stock = spark.createDataFrame([(p1, 3, 6, None), (p2, 0, 6, None)], state.stock_levels.schema)
    state = CheckoutState(state.users, state.customers, state.products, stock, state.payments)
    ts = datetime(2026, 4, 2, 10, 0, tzinfo=timezone.utc)
    # Made-up requests covering each early reason, a repeated delivery and a stock race.
    rows = [
        ("a", 1, "nobody", ts, "", "0", "cash", "1000", None, [(p1, "1")]),
        ("b", 2, actor, ts, "", "0", "cash", "1000", None, [(" ", "1"), (p1, "abc")]),
        ("c", 3, actor, ts, "", "0", "cash", "1000", None, [("no-such-product", "1")]),
        ("d", 4, actor, ts, "", "0", "cash", "1000", None, [(p1, "2"), (p1, "1")]),
        ("d", 4, actor, ts, "", "0", "cash", "1000", None, [(p1, "2"), (p1, "1")]),
        ("e", 5, actor, ts, "", "0", "cash", "1000", None, [(p1, "1")]),
        ("f", 6, actor, ts, "", "0", "cash", "0", None, [(p2, "1")]),
        ("g", 7, actor, ts, "", "0", "card", "", "", [(p1, "1")]),
    ]
    reqs = spark.createDataFrame([(*r[:9], [{"product_id": a, "quantity": b} for a, b in r[9]]) for r in rows],
                                 CHECKOUT_REQUESTS)
    feed = ingest_gateway_feed(spark.createDataFrame([], "requested_reference string, payload string, received_at timestamp"))
    out = {r.request_id: r.reason for r in run_checkout(spark, state, reqs, feed).outcomes.collect()}
    assert out == {"a": "unknown_cashier", "b": "empty_basket", "c": "unknown_product", "d": None,
                   "e": "out_of_stock", "f": "out_of_stock", "g": "out_of_stock"}


def test_batch_laws_on_odd_tables(spark, scratch_dir):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = checkout_batch(spark, odd, output=scratch_dir).collect()
    distinct = read_table(spark, odd, "checkout_requests").select("request_id").distinct().count()
    assert len(out) == len({r.request_id for r in out}) == distinct
    stock = spark.read.parquet(f"{scratch_dir}/stock_levels.parquet")
    assert stock.filter(F.col("quantity") < 0).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/pos_sales_appended.parquet").count() == \
        sum(1 for r in out if r.status == "accepted")
