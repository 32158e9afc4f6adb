"""What the store owes its customers: money back for unrecorded payments, and erased personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.text import clean_text
from tillpoint.sources.requests import body_field, ingest_gateway_feed, with_parsed_body
from tillpoint.sources.tables import once_per_key

ERASED_NAME = "Erased customer"
_CONTACT_FIELDS = ("phone", "email", "address")


def refunds_due(feed: DataFrame, requests: DataFrame, recorded: DataFrame, outcomes: DataFrame, charged: DataFrame) -> DataFrame:
    """Successful provider payments whose reference no recorded payment carries.

    `recorded` has the references (provider_reference) of all payments of the store, `outcomes`
    the status of each checkout request and `charged` its customer. The latest verification of a
    reference counts, of several the one with the larger payload. The request that asked for the
    payment is added where one is known, the earliest of several.
    """
    rows = ingest_gateway_feed(feed, keep=("payload",)).filter("parsed AND reference != ''")
    newest = rows.groupBy("reference").agg(F.max(F.struct(
        "received_at", "payload", "requested_reference", "status", "amount", "currency")).alias("v")).select("reference", "v.*")
    known = recorded.select(F.col("provider_reference").alias("reference")).filter("reference IS NOT NULL").distinct()
    due = newest.filter("status = 'success'").join(known, "reference", "left_anti")
    asked = once_per_key(requests.select("request_id", "seq", clean_text("payment_reference").alias("requested_reference")), "request_id")
    asked = asked.filter("requested_reference != ''").groupBy("requested_reference").agg(F.min(F.struct("seq", "request_id")).alias("r"))
    asked = asked.select("requested_reference", F.col("r.request_id").alias("request_id"))
    matched = due.join(asked, "requested_reference", "left").select("reference", "amount", "currency", "received_at", "request_id")
    known_requests = outcomes.select("request_id", "status").join(charged.select("request_id", "customer_id"), "request_id")
    return matched.join(known_requests, "request_id", "left").select(
        "reference", "amount", "currency", "received_at", "request_id", "status", "customer_id")


def _json_entries(text: str) -> Column:
    """The entries of a JSON object with their values as they are; null for anything else."""
    return F.from_json(text, "map<string,variant>")


def erase_customers(asked: DataFrame, customers: DataFrame, requests: DataFrame, sales: DataFrame,
                    payments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Erases the personal data of the customers in `asked` (customer_id) and keeps their sales.

    Returns (one row per customer with the requests and payments cleared, next customers, next
    requests, next payments). Names and contact data go from the account and from all requests to
    create or change it; the provider's customer entry goes from the payments of their sales.
    All rows stay, and erasing again changes nothing.
    """
    asked = asked.select("customer_id").distinct()
    mark = F.lit(True).alias("_erased")
    people = customers.join(asked.select(F.col("customer_id").alias("id"), mark), "id", "left").withColumns({
        "name": F.when(F.col("_erased"), ERASED_NAME).otherwise(F.col("name")),
        **{c: F.when(F.col("_erased"), "").otherwise(F.col(c)) for c in _CONTACT_FIELDS}}).select(*customers.columns)

    parsed = with_parsed_body(requests)
    named = (F.col("route") == "customer_upsert") & (clean_text(body_field("id")) != "")
    named = F.coalesce(named, F.lit(False))
    owned = parsed.filter(named).withColumn("customer_id", clean_text(body_field("id"))).join(
        asked.withColumn("_erased", F.lit(True)), "customer_id", "left")
    blank = F.transform_values(_json_entries("body"), lambda k, v: F.when(
        k.isin("name", *_CONTACT_FIELDS), F.parse_json(F.lit('""'))).otherwise(v))
    bodies = owned.withColumn("body", F.when(F.col("_erased"), F.to_json(blank)).otherwise(F.col("body")))
    # Only requests that name a customer are joined; the others share no key.
    next_requests = bodies.select(*requests.columns).unionByName(parsed.filter(~named).select(*requests.columns))

    theirs = sales.select(F.col("id").alias("sale_id"), "customer_id").join(asked, "customer_id", "left_semi").distinct()
    entries = _json_entries("provider_payload")
    personal = F.coalesce(F.map_contains_key(entries, "customer"), F.lit(False)) & F.col("customer_id").isNotNull()
    paid = payments.join(theirs, "sale_id", "left").withColumn("_personal", personal)
    next_payments = paid.withColumn("provider_payload", F.when(F.col("_personal"), F.to_json(
        F.map_filter(entries, lambda k, _: k != "customer"))).otherwise(F.col("provider_payload"))).select(*payments.columns)

    cleared = owned.filter("_erased").select("customer_id", "request_id").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("requests_cleared"))
    paid_by = paid.filter("_personal").select("customer_id", "id").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments_cleared"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    report = asked.join(cleared, "customer_id", "left").join(paid_by, "customer_id", "left").select(
        "customer_id", count("requests_cleared"), count("payments_cleared"))
    return report, people, next_requests, next_payments
