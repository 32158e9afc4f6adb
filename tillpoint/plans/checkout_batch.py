"""The whole checkout over a batch of raw requests, in arrival order.

Stages, in the order the store checks them (the first failure is the reject reason):

1. unknown_cashier: the actor is not a staff account (the request is quarantined);
2. empty_basket: no clean line; 3. unknown_product: a line names no catalog product;
4. out_of_stock: earlier admitted baskets left too little of some product;
5. insufficient_tender: cash does not cover the total;
6. no_walk_in_customer: no customer to charge;
7. card and mobile money: missing_reference, not_successful, reference_mismatch,
   amount_mismatch, currency_mismatch (against the provider's verification feed);
8. reference_used: the reference is already in payments, or an earlier admitted sale
   of this batch used it.

Everything except stock and in-batch reference use is decided per request by joins.
The rest is one ordered admission (see `operators.admission`) in which every product is a
resource with its stock as capacity and every gateway reference a resource of capacity 1,
so a refused basket consumes neither. Accepted baskets become sales, lines, one payment
each, sale movements in the stock ledger, the next stock snapshot and loyalty points.
Ids derive from the request id, so re-running a batch reproduces the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, GATEWAY_METHODS, StoreConfig
from tillpoint.functions.ids import sale_code
from tillpoint.operators import checkout as co
from tillpoint.operators.admission import admit_in_order
from tillpoint.operators.maintenance import derived_id
from tillpoint.operators.scans import running_sums
from tillpoint.schemas import AMOUNT, TAX_FRACTION
from tillpoint.session import new_output
from tillpoint.sources.requests import ingest_gateway_feed
from tillpoint.sources.sinks import stored, write_tables
from tillpoint.sources.tables import read_table

STATIC_FIRST = ("unknown_cashier", "empty_basket", "unknown_product")


@dataclass(frozen=True)
class CheckoutState:
    """The snapshot a checkout batch starts from."""

    users: DataFrame
    customers: DataFrame
    products: DataFrame
    stock_levels: DataFrame
    payments: DataFrame


@dataclass(frozen=True)
class CheckoutResult:
    outcomes: DataFrame
    sales: DataFrame
    sale_items: DataFrame
    payments: DataFrame
    stock_levels: DataFrame
    ledger: DataFrame
    customers: DataFrame
    rejects: DataFrame
    points: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "pos_sales_appended": self.sales,
                "sale_items_appended": self.sale_items, "payments_appended": self.payments,
                "stock_levels": self.stock_levels, "stock_ledger_appended": self.ledger,
                "customers": self.customers, "rejects": self.rejects}


def run_checkout(spark: SparkSession, state: CheckoutState, requests: DataFrame, verifications: DataFrame,
                 config: StoreConfig = DEFAULT_CONFIG) -> CheckoutResult:
    """Runs the checkout over `requests` (raw rows, repeats allowed) against `state`.

    `verifications` are parsed provider verifications (see `ingest_gateway_feed`).
    """
    # Headers, clean lines and priced lines feed every later stage; each is computed once
    # and stored (request-sized) instead of being re-derived in every branch.
    heads = stored(co.checkout_headers(requests, config), "checkout-headers")
    lines = stored(co.basket_lines(requests), "basket-lines")
    priced, unknown = co.price_lines(lines, state.products)
    priced = stored(priced, "priced-lines")
    totals = co.sale_totals(priced, heads, config)
    customer = co.resolve_customer(requests, state.customers)
    latest = co.latest_verifications(verifications).withColumnRenamed("requested_reference", "payment_reference")
    recorded = state.payments.filter(F.col("provider_reference").isNotNull()).select(
        F.col("provider_reference").alias("payment_reference")).distinct().withColumn("_recorded", F.lit(True))
    staff = state.users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_staff"))
    line_counts = lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("_lines"))

    # One frame of every request with its totals, joined once to each lookup; the tender
    # and gateway rules are column expressions over it.
    base = heads.join(totals.drop("discount_rate"), "request_id", "left")
    f = (base.join(staff, "actor_id", "left").join(line_counts, "request_id", "left")
         .join(unknown.withColumn("_unknown", F.lit(True)), "request_id", "left")
         .join(customer, "request_id", "left")
         .join(latest.select("payment_reference", "status", "reference", "amount", "currency", "channel", "paid_at"),
               "payment_reference", "left")
         .join(recorded, "payment_reference", "left"))
    tender = co.tender_columns()
    check = co.gateway_columns(config)
    f = f.withColumns({
        "tendered": tender["tendered"], "change_due": tender["change_due"], "covered": tender["covered"],
        "_gateway_reason": check["reason"], "amount_unit": check["amount_unit"],
        "provider_channel": check["provider_channel"], "provider_status": F.col("status"),
        "provider_paid_at": F.col("paid_at")})
    gateway = F.col("payment_method").isin(*GATEWAY_METHODS)
    static = co.first_failure(
        (F.col("_staff").isNull(), "unknown_cashier"),
        (F.col("_lines").isNull(), "empty_basket"),
        (F.col("_unknown").isNotNull(), "unknown_product"),
        ((F.col("payment_method") == "cash") & ~F.coalesce(F.col("covered"), F.lit(False)), "insufficient_tender"),
        (F.col("customer_id").isNull(), "no_walk_in_customer"),
        (gateway & F.col("_gateway_reason").isNotNull(), F.col("_gateway_reason")),
        (gateway & F.col("_recorded").isNotNull(), "reference_used"),
    )
    f = stored(f.withColumn("_static", static), "checked-requests")

    product_demand = co.basket_demand(priced)
    eligible = f.filter(F.col("_static").isNull()).select("request_id", "seq", "payment_method", "payment_reference")
    demands = (product_demand.join(eligible.select("request_id", "seq"), "request_id", "inner")
               .select("request_id", "seq", F.col("product_id").alias("resource"), "units"))
    ref_demands = eligible.filter(F.col("payment_method").isin(*GATEWAY_METHODS)).select(
        "request_id", "seq", F.concat(F.lit("ref:"), F.col("payment_reference")).alias("resource"),
        F.lit(1).cast("long").alias("units"))
    capacity = (state.stock_levels.select(F.col("product_id").alias("resource"), F.col("quantity").alias("capacity"))
                .unionByName(ref_demands.select("resource").distinct().withColumn("capacity", F.lit(1))))
    admitted = admit_in_order(spark, demands.unionByName(ref_demands), capacity).select("request_id", "admitted")

    # Stock as each basket found it: admitted demand of earlier baskets per product.
    stock_lines = (product_demand.join(f.filter(~F.col("_static").isin(*STATIC_FIRST) | F.col("_static").isNull())
                                       .select("request_id", "seq"), "request_id", "inner")
                   .join(admitted, "request_id", "left")
                   .join(state.stock_levels.select("product_id", F.col("quantity").cast("long").alias("_cap")),
                         "product_id", "left"))
    seen = running_sums(stock_lines, ["product_id"], "seq", {
        "_before": F.when(F.coalesce(F.col("admitted"), F.lit(False)), F.col("units")).otherwise(F.lit(0))})
    short = seen.groupBy("request_id").agg(
        F.max(F.col("_before") + F.col("units") > F.coalesce(F.col("_cap"), F.lit(0))).alias("_short"))

    f = f.join(admitted, "request_id", "left").join(short, "request_id", "left")
    reason = (F.when(F.col("_static").isin(*STATIC_FIRST), F.col("_static"))
              .when(F.coalesce(F.col("_short"), F.lit(False)), F.lit("out_of_stock"))
              .when(F.col("_static").isNotNull(), F.col("_static"))
              .when(F.coalesce(F.col("admitted"), F.lit(False)), F.lit(None).cast("string"))
              .otherwise(F.lit("reference_used")))
    f = f.withColumn("reason", reason).withColumn("sale_id", F.when(F.col("reason").isNull(),
                                                                    derived_id("sale", "request_id")))
    f = stored(f.withColumn("sale_code", F.when(F.col("reason").isNull(), sale_code("ts", "request_id"))), "decided-requests")

    ok = f.filter(F.col("reason").isNull())
    sales = ok.select(
        "sale_id", "sale_code", F.col("actor_id").alias("cashier_id"), "customer_id", "subtotal", "discount_rate",
        "discount_amount", F.lit(config.tax_rate).cast(TAX_FRACTION).alias("tax_rate"), "tax_amount",
        "total_amount", "payment_method",
        F.when(gateway, F.col("total_amount")).otherwise(F.col("tendered")).cast(AMOUNT).alias("amount_tendered"),
        F.when(gateway, F.lit(0)).otherwise(F.col("change_due")).cast(AMOUNT).alias("change_due"),
        F.col("ts").alias("created_at")).withColumnRenamed("sale_id", "id")
    payments = ok.select(
        derived_id("payment", "request_id").alias("id"), "sale_id", F.col("payment_method").alias("method"),
        F.col("total_amount").alias("amount"),
        F.when(gateway, F.col("total_amount")).otherwise(F.col("tendered")).cast(AMOUNT).alias("amount_tendered"),
        F.when(gateway, F.lit(0)).otherwise(F.col("change_due")).cast(AMOUNT).alias("change_due"),
        F.when(gateway, F.lit(config.payment_provider)).alias("provider"),
        F.when(gateway, F.col("payment_reference")).alias("provider_reference"),
        F.when(gateway, F.col("provider_status")).alias("provider_status"),
        F.when(gateway, F.col("provider_channel")).alias("provider_channel"),
        F.when(gateway, F.try_to_timestamp(F.col("provider_paid_at"))).alias("provider_paid_at"),
        F.when(gateway, F.to_json(F.struct("provider_status", "payment_reference", "provider_channel",
                                           "provider_paid_at", "amount_unit"))).alias("provider_payload"),
        F.col("ts").alias("created_at"))
    sold = priced.join(f.filter(F.col("reason").isNull()).select("request_id", "sale_id", "sale_code", "actor_id", "ts"),
                       "request_id", "inner")
    items = sold.select(
        derived_id("line", "request_id", "position").alias("id"), "sale_id", "product_id", "product_name", "barcode",
        F.col("quantity").cast("int").alias("quantity"), "unit_price", "line_total")
    ledger = sold.select(
        derived_id("ledger", "request_id", "position").alias("id"), "product_id", F.col("actor_id").alias("user_id"),
        F.lit("sale").alias("action_type"), (-F.col("quantity")).cast("int").alias("quantity_change"),
        F.concat(F.lit("Sold in "), F.col("sale_code")).alias("note"), F.col("ts").alias("created_at"))
    used = sold.groupBy("product_id").agg(F.sum("quantity").alias("_sold"), F.max("ts").alias("_ts"))
    stock = state.stock_levels.join(used, "product_id", "full").select(
        "product_id", (F.coalesce("quantity", F.lit(0)) - F.coalesce("_sold", F.lit(0))).cast("int").alias("quantity"),
        F.coalesce("low_stock_threshold", F.lit(config.low_stock_threshold)).cast("int").alias("low_stock_threshold"),
        F.coalesce("_ts", "updated_at").alias("updated_at"))
    members = state.customers.filter(~F.coalesce("is_default", F.lit(False))).select(F.col("id").alias("customer_id"))
    earned = (ok.join(members, "customer_id", "inner").groupBy("customer_id")
              .agg((F.sum(F.floor(F.col("total_amount") / 10)) * config.points_per_ten).alias("_earned")))
    customers = state.customers.join(earned.withColumnRenamed("customer_id", "id"), "id", "left").withColumn(
        "loyalty_points", (F.col("loyalty_points") + F.coalesce("_earned", F.lit(0))).cast("int")).drop("_earned")
    accepted = F.col("reason").isNull()
    outcomes = f.select("request_id", "seq", F.when(accepted, "accepted").otherwise("rejected").alias("status"),
                        "reason", "sale_id", "sale_code", F.when(accepted, F.col("total_amount")).alias("total_amount"))
    rejects = outcomes.filter(F.col("status") == "rejected").select("request_id", "seq", "reason")
    points = earned.select("customer_id", F.col("_earned").cast("long").alias("points"))
    return CheckoutResult(outcomes, sales, items, payments, stock, ledger, customers, rejects, points)


def load_state(spark: SparkSession, location: str) -> CheckoutState:
    return CheckoutState(*[read_table(spark, location, n)
                           for n in ("users", "customers", "products", "stock_levels", "payments")])


def checkout_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Runs the checkout over every checkout request under `location`; writes all results."""
    result = run_checkout(spark, load_state(spark, location), read_table(spark, location, "checkout_requests"),
                          ingest_gateway_feed(read_table(spark, location, "gateway_feed")))
    output = output or new_output(spark, "checkout_batch")
    write_tables(result.tables(), output)
    return result.outcomes
