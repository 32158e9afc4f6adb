"""Jobs that find money to pay back and erase personal data on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import customer_care
from tillpoint.operators import maintenance as m
from tillpoint.operators.checkout import resolve_customer
from tillpoint.plans.checkout_batch import load_state, run_checkout
from tillpoint.session import new_output
from tillpoint.sources.requests import admin_requests_for, ingest_gateway_feed
from tillpoint.sources.sinks import write_tables
from tillpoint.sources.tables import read_table


def refunds_due(spark: SparkSession, location: str) -> DataFrame:
    """Gateway payments that succeeded although no sale was recorded for them, so that customers get their money back."""
    state = load_state(spark, location)
    requests, feed = (read_table(spark, location, t) for t in ("checkout_requests", "gateway_feed"))
    result = run_checkout(spark, state, requests, ingest_gateway_feed(feed))
    recorded = state.payments.select("provider_reference").unionByName(result.payments.select("provider_reference"))
    return customer_care.refunds_due(feed, requests, recorded, result.outcomes, resolve_customer(requests, state.customers))


def erase_customers(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Erases customers who asked to be deleted but must stay in the books because they have sales.

    Writes customers, admin_requests and payments without the erased data.
    """
    customers, requests, sales, payments = (
        read_table(spark, location, t) for t in ("customers", "admin_requests", "pos_sales", "payments"))
    refused = m.delete_customers(admin_requests_for(requests, "customer_delete"), customers, sales)[0].filter("status = 'has_sales'")
    report, people, next_requests, next_payments = customer_care.erase_customers(refused, customers, requests, sales, payments)
    write_tables({"customers": people, "admin_requests": next_requests, "payments": next_payments},
                 output or new_output(spark, "erase_customers"))
    return report
