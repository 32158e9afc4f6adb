"""Batches whose answers depend on earlier ones, against a walk over the requests in order."""

import json
import random
from datetime import datetime, timezone
from decimal import Decimal

from tillpoint.operators import maintenance as M
from tillpoint.schemas import ADMIN_REQUESTS, PRODUCTS, STOCK_LEVELS, USERS

T = datetime(2026, 4, 2, tzinfo=timezone.utc)


def requests(spark, route, bodies, actors=None):
    """Made-up back-office requests, in a shuffled order."""
    rows = [(f"r{i}", i, (actors or {}).get(i, "boss"), T, route, body.get("id"), json.dumps(body)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), ADMIN_REQUESTS)


def test_products_take_and_free_barcodes_in_order(spark):
    rng = random.Random(5)
    held = {f"p{i}": str(i) for i in range(8)}
    bodies = [{"id": rng.choice(["", *held, "nobody"]), "name": "n", "category": "c", "supplier": "s", "price": "2",
               "stock": "1", "barcode": str(rng.randrange(14))} for _ in range(40)]
    products = spark.createDataFrame([(p, "n", "c", "s", Decimal("1.00"), b, "", T) for p, b in held.items()], PRODUCTS)
    levels = spark.createDataFrame([], STOCK_LEVELS)
    want = {}
    for i, body in enumerate(bodies):
        target = body["id"] or f"new{i}"
        if any(b == body["barcode"] and p != target for p, b in held.items()):
            want[f"r{i}"] = "barcode_taken"
        elif body["id"] == "nobody":
            want[f"r{i}"] = "not_found"
        else:
            held[target] = body["barcode"]
            want[f"r{i}"] = "accepted"
    outcomes, after, _, _ = M.upsert_products(requests(spark, "product_upsert", bodies), products, levels)
    assert {r.request_id: r.status for r in outcomes.collect()} == want
    assert sorted(r.barcode for r in after.collect()) == sorted(held.values())
    assert {"barcode_taken", "accepted"} <= set(want.values())


def test_staff_changes_follow_promotions_demotions_and_freed_names(spark):
    seen = set()
    for seed in range(2):
        rng = random.Random(seed)
        staff = {f"u{i}": (f"name{i}", "admin" if i < 1 else "cashier") for i in range(4)}
        bodies = [{"id": rng.choice(["", *staff]), "name": "n", "username": f"NAME{rng.randrange(9)}",
                   "role": rng.choice(["admin", "cashier", "cashier", "manager", "cashier"])} for _ in range(40)]
        users = spark.createDataFrame([(u, "n", n, r, T) for u, (n, r) in staff.items()], USERS)
        want = {}
        for i, body in enumerate(bodies):
            target, name = body["id"] or f"new{i}", body["username"].lower()
            admins = [u for u, (_, r) in staff.items() if r == "admin"]
            if any(n == name and u != target for u, (n, _) in staff.items()):
                want[f"r{i}"] = "username_taken"
            elif admins == [target] and body["role"] != "admin":
                want[f"r{i}"] = "last_admin"
            else:
                staff[target] = (name, body["role"])
                want[f"r{i}"] = "accepted"
        outcomes, after = M.upsert_users(requests(spark, "user_upsert", bodies), users)
        assert {r.request_id: r.status for r in outcomes.collect()} == want
        assert sorted((r.username, r.role) for r in after.collect()) == sorted(staff.values())
        seen |= set(want.values())
    assert seen == {"username_taken", "last_admin", "accepted"}


def test_deleting_staff_checks_the_last_admin_before_activity(spark):
    users = spark.createDataFrame([(u, u, u, "admin" if u in "abc" else "cashier", T) for u in "abcde"], USERS)
    sales = spark.createDataFrame([("b",), ("c",), ("e",)], "cashier_id string")
    ledger, sessions = spark.createDataFrame([], "user_id string"), spark.createDataFrame([("d", 1)], "user_id string, n int")
    ids = ["b", "d", "d", "a", "e", "x", "b", "c"]
    found = M.delete_users(requests(spark, "user_delete", [{"id": i} for i in ids], {2: "d", 6: "b"}), users, sales, ledger, sessions)
    status = [r.status for r in found[0].orderBy("seq").collect()]
    assert status == ["has_activity", "deleted", "not_found", "deleted", "has_activity", "not_found", "self", "has_activity"]
    one = users.filter("id IN ('b', 'd')")
    found = M.delete_users(requests(spark, "user_delete", [{"id": "b"}]), one, sales, ledger, sessions)
    assert [r.status for r in found[0].collect()] == ["last_admin"] and found[2].count() == 1


def test_stock_that_does_not_fit_is_refused(spark):
    products = spark.createDataFrame([("p", "n", "c", "s", Decimal("1.00"), "1", "", T)], PRODUCTS)
    levels = spark.createDataFrame([("p", 5, 6, T)], STOCK_LEVELS)
    bodies = [{"productId": "p", "quantity": q, "mode": m} for q, m in (
        ("2000000000", "add"), ("2000000000", "add"), ("7", "add"), ("1", "set"), ("2000000000", "add"))]
    outcomes, after, ledger = M.adjust_inventory(requests(spark, "stock_adjust", bodies), products, levels)
    rows = [(r.status, r.previous_stock, r.next_stock) for r in outcomes.orderBy("seq").collect()]
    assert rows == [("accepted", 5, 2000000005), ("stock_too_large", None, None), ("accepted", 2000000005, 2000000012),
                    ("accepted", 2000000012, 1), ("accepted", 1, 2000000001)]
    assert after.first().quantity == 2000000001 and ledger.count() == 4
