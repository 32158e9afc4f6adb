"""Refunds and erased customers on made-up rows and against plain Python."""

import json
from datetime import datetime, timedelta, timezone

from tests.helpers import data_dir
from tillpoint.operators import customer_care
from tillpoint.plans import customer_care as jobs
from tillpoint.sources.tables import read_table

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)


def test_refunds_follow_the_latest_verification(spark):
    # Made-up provider answers: reference, status, hours after NOW.
    says = lambda ref, status, **more: json.dumps({"status": status, "reference": ref, "amount": 5, "currency": "ghs", **more})
    feed = [("R1", says("R1", "failed"), 1), ("R1", says("R1", "success"), 2), ("R2", says("R2", "success"), 1),
            ("R2", says("R2", "failed"), 2), ("R3", says("R3", "success"), 1), ("", says("R4", " success "), 1),
            ("r1", says("r1", "Success"), 1), ("R5", says("", "success"), 1), ("R6", "no json", 1), ("R7", says("R7", "success", z=1), 1),
            ("other", says("R7", "success"), 1), ("R8", says("R8", "success"), 1), ("R8", says("R8", "success"), 1)]
    feed = spark.createDataFrame([(a, b, NOW + timedelta(hours=h)) for a, b, h in feed],
                                 "requested_reference string, payload string, received_at timestamp")
    asked = spark.createDataFrame([("q1", 2, " R1 "), ("q2", 1, "R1"), ("q3", 3, ""), ("q4", 4, None), ("q8", 5, "r8")],
                                  "request_id string, seq long, payment_reference string")
    recorded = spark.createDataFrame([("R3",), (None,)], "provider_reference string")
    outcomes = spark.createDataFrame([(f"q{k}", "rejected") for k in range(9)], "request_id string, status string")
    charged = spark.createDataFrame([(f"q{k}", f"c{k}") for k in range(9)], "request_id string, customer_id string")
    rows = customer_care.refunds_due(feed, asked, recorded, outcomes, charged).collect()
    none = (None, None, None)
    assert sorted((r.reference, (r.request_id, r.status, r.customer_id)) for r in rows) == [
        ("R1", ("q2", "rejected", "c2")), ("R4", none), ("R7", none), ("R8", none)]
    assert {(r.amount, r.currency) for r in rows} == {(5.0, "GHS")}


def test_refunds_are_successful_payments_without_a_record(spark):
    loc = data_dir("sf0.001")
    rows = jobs.refunds_due(spark, loc).collect()
    used = {r.provider_reference for r in read_table(spark, loc, "payments").collect()}
    assert rows and len({r.reference for r in rows}) == len(rows) and not used & {r.reference for r in rows}
    assert {r.status for r in rows} <= {"accepted", "rejected", None}


def test_only_asked_customers_are_erased(spark):
    # Made-up people and bodies.
    people = [("a", "Ama", "1", "a@x", "Hill"), ("b", "Ben", "2", "b@x", None)]
    customers = spark.createDataFrame(people, "id string, name string, phone string, email string, address string")
    bodies = [("r1", "customer_upsert", '{"id": " a ", "name": "Ama", "email": null, "loyaltyPoints": 1.5, "tags": [1, {"k": "é"}]}'),
              ("r2", "customer_upsert", '{"id": "b", "name": "Ben"}'), ("r3", "customer_delete", '{"id": "a", "name": "Ama"}'),
              ("r4", "customer_upsert", "no json"), ("r5", "customer_upsert", None), ("r6", "customer_upsert", '{"name": "New"}')]
    requests = spark.createDataFrame([bodies[0], *bodies], "request_id string, route string, body string")
    sales = spark.createDataFrame([("s1", "a"), ("s1", "a"), ("s2", "b"), ("s3", None)], "id string, customer_id string")
    payloads = [("p1", "s1", '{"amount": 5, "customer": {"email": "a@x"}}'), ("p2", "s2", '{"customer": 1}'), ("p3", "s3", '{"customer": 1}'),
                ("p4", "s1", None), ("p5", "s1", '{"amount": 5.0, "x": {"customer": 1}}'), ("p6", None, "no json")]
    payments = spark.createDataFrame(payloads, "id string, sale_id string, provider_payload string")
    asked = spark.createDataFrame([("a",), ("a",)], "customer_id string")
    report, *tables = customer_care.erase_customers(asked, customers, requests, sales, payments)
    assert list(map(tuple, report.collect())) == [("a", 1, 1)]
    rows = [sorted(map(tuple, t.collect()), key=str) for t in tables]
    assert rows[0] == [("a", "Erased customer", "", "", ""), people[1]]
    assert json.loads(rows[1][0][2]) == {"id": " a ", "name": "", "email": "", "loyaltyPoints": 1.5, "tags": [1, {"k": "é"}]}
    assert rows[1][0] == rows[1][1] and rows[1][2:] == bodies[1:]
    assert json.loads(rows[2][0][2]) == {"amount": 5} and rows[2][1:] == sorted(payloads[1:], key=str)
    again = customer_care.erase_customers(asked, tables[0], tables[1], sales, tables[2])[1:]
    assert [sorted(map(tuple, t.collect()), key=str) for t in again] == rows


def test_erased_tables_keep_their_rows(spark, scratch_dir):
    loc, out = data_dir("odd"), f"{scratch_dir}/erased"
    report = jobs.erase_customers(spark, loc, out).collect()
    assert len({r.customer_id for r in report}) == len(report) > 0
    for name in ("customers", "admin_requests", "payments"):
        before, after = read_table(spark, loc, name), read_table(spark, out, name)
        assert before.count() == after.count() and before.columns == after.columns
    erased = {r.id for r in read_table(spark, out, "customers").filter("name = 'Erased customer'").collect()}
    assert erased == {r.customer_id for r in report}
