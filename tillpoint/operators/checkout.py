"""Checkout stages over whole tables of raw requests.

A checkout request is normalized into a header and clean basket lines, priced from the
catalog, checked against stock, tender, customer and the payment provider, and finally
admitted in arrival order (see `admission`). Every stage is a set of column expressions
and equi-joins; the catalog and customer tables are joined once per batch, never per
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, GATEWAY_METHODS, StoreConfig
from tillpoint.functions import money
from tillpoint.functions.ids import http_url, payment_reference
from tillpoint.functions.labels import is_known_payment_method
from tillpoint.functions.money import round_money, to_minor_units
from tillpoint.functions.numbers import clamp, parse_number, round_half_up
from tillpoint.functions.text import clean_text, slug
from tillpoint.operators.access import default_customer
from tillpoint.schemas import AMOUNT, RATE_PERCENT
from tillpoint.sources.tables import once_per_key


def safe_amount(c) -> F.Column:
    """Double money value as decimal(12,2); null when out of range."""
    return c.try_cast(AMOUNT) if isinstance(c, F.Column) else F.col(c).try_cast(AMOUNT)


def checkout_headers(requests: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """One header per distinct request: discount clamped after cent rounding, known method, tender.

    discount_rate: the number typed (junk reads 0) rounded to cents and clamped to 0-50.
    payment_method: the raw code when exactly cash, mobile_money or card, else cash.
    amount_tendered: the number typed rounded to cents (junk reads 0).
    """
    once = once_per_key(requests, "request_id")
    rate = clamp(round_money(parse_number("discount_rate", 0.0)), 0.0, config.max_discount_percent)
    method = F.when(is_known_payment_method("payment_method"), F.col("payment_method")).otherwise(F.lit("cash"))
    return once.select(
        "request_id", "seq", "actor_id", "ts",
        F.col("customer_id").alias("raw_customer_id"),
        rate.cast(RATE_PERCENT).alias("discount_rate"),
        method.alias("payment_method"),
        round_money(parse_number("amount_tendered", 0.0)).alias("tendered_raw"),
        clean_text("payment_reference").alias("payment_reference"),
        F.coalesce(F.size("items"), F.lit(0)).alias("item_entries"),
    )


def basket_lines(requests: DataFrame) -> DataFrame:
    """Clean lines of each distinct request: (request_id, position, product_id, quantity).

    The product id is trimmed; the quantity typed is read as a number (junk reads 0),
    rounded half up and floored at 0. Lines with a blank id or quantity 0 are dropped.
    """
    once = once_per_key(requests.select("request_id", "items"), "request_id")
    exploded = once.select("request_id", F.posexplode("items").alias("position", "item"))
    qty = F.greatest(round_half_up(parse_number(F.col("item.quantity"), 0.0)), F.lit(0).cast("long"))
    lines = exploded.select(
        "request_id", F.col("position").cast("int").alias("position"),
        clean_text(F.col("item.product_id")).alias("product_id"), qty.alias("quantity"))
    return lines.filter((F.col("product_id") != "") & (F.col("quantity") > 0))


def normalize_checkout_lines(requests: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean basket lines with their request's clamped discount and known payment method."""
    heads = checkout_headers(requests, config).select("request_id", "discount_rate", "payment_method")
    lines = basket_lines(requests).join(heads, "request_id", "inner")
    return lines.select("request_id", "position", "product_id", F.col("quantity").try_cast("int").alias("quantity"),
                        "discount_rate", "payment_method")


def price_lines(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices basket lines from the catalog.

    Returns (priced, rejected): priced lines carry name, barcode and unit price copied
    from the product and line_total = R(price * quantity); a basket naming any unknown
    product is rejected whole and listed in `rejected` (request_id).
    """
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                              "barcode", F.col("price").alias("unit_price"))
    joined = lines.join(catalog, "product_id", "left")
    unknown = joined.filter(F.col("unit_price").isNull()).select("request_id").distinct()
    priced = joined.join(unknown, "request_id", "left_anti").withColumn(
        "line_total", safe_amount(round_money(F.col("unit_price").cast("double") * F.col("quantity"))))
    return priced, unknown


def basket_demand(lines: DataFrame) -> DataFrame:
    """Units asked per (request, product); a product on several lines adds up.

    Demand far beyond any stock counts as 2^40 units, so that sums over requests stay in range.
    """
    units = F.least(F.sum(F.col("quantity").cast("decimal(38,0)")), F.lit(1 << 40)).cast("long")
    return lines.groupBy("request_id", "product_id").agg(units.alias("units"))


def opening_stock(stock_levels: DataFrame) -> DataFrame:
    return stock_levels.select("product_id", F.col("quantity").cast("long").alias("stock"))


def stock_check(lines: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Per request with lines: `short` when some product's units exceed the stock snapshot (0 without a row)."""
    demand = basket_demand(lines).join(opening_stock(stock_levels), "product_id", "left")
    over = F.col("units") > F.coalesce(F.col("stock"), F.lit(0))
    return demand.groupBy("request_id").agg(F.max(over).alias("short"))


def resolve_customer(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer each request is charged to: the named one when it exists, else the walk-in.

    A blank or unknown id falls back to the walk-in customer; with no walk-in the
    customer is null. The walk-in's one-row frame is broadcast.
    """
    once = once_per_key(requests.select("request_id", "customer_id"), "request_id")
    target = once.select("request_id", clean_text("customer_id").alias("target"))
    known = customers.select(F.col("id").alias("target"), F.col("is_default").alias("_target_default"))
    walk_in = F.broadcast(default_customer(customers).select(F.col("id").alias("_walk_in_id")))
    # Blank targets (most walk-in sales) skip the customer join instead of sharing one key.
    named = target.filter(F.col("target") != "").join(known, "target", "left")
    blank = target.filter(F.col("target") == "").withColumn("_target_default", F.lit(None).cast("boolean"))
    joined = named.unionByName(blank).join(walk_in, how="left")
    found = F.col("_target_default").isNotNull()
    return joined.select(
        "request_id",
        F.when(found, F.col("target")).otherwise(F.col("_walk_in_id")).alias("customer_id"),
        F.when(found, F.coalesce(F.col("_target_default"), F.lit(False))).otherwise(F.lit(True)).alias("is_walk_in"))


def sale_totals(priced: DataFrame, headers: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subtotal, discount, taxable amount, tax and total per priced basket, each step rounded.

    subtotal = R(sum line_total); discount = R(subtotal * rate / 100);
    taxable = R(subtotal - discount); tax = R(taxable * tax_rate); total = R(taxable + tax).
    """
    # A line too large for an amount makes the basket's totals unknown; it must not drop out.
    every_line = F.when(F.count("line_total") == F.count(F.lit(1)), F.sum("line_total"))
    sums = priced.groupBy("request_id").agg(every_line.alias("_lines_sum"), F.count(F.lit(1)).alias("line_count"))
    joined = sums.join(headers.select("request_id", "discount_rate"), "request_id", "inner")
    sub, discount, taxable, tax, total = money.sale_totals("_lines_sum", "discount_rate", config.tax_rate).values()
    return joined.select(
        "request_id", F.col("line_count").cast("int").alias("line_count"), "discount_rate",
        safe_amount(sub).alias("subtotal"), safe_amount(discount).alias("discount_amount"),
        safe_amount(taxable).alias("taxable_amount"), safe_amount(tax).alias("tax_amount"),
        safe_amount(total).alias("total_amount"))


def tender_columns(total_col: str = "total_amount") -> dict[str, F.Column]:
    """Tender rule as columns over a frame with payment_method, tendered_raw and the total.

    Cash must cover the total and earns change; other methods tender exactly the total.
    """
    total = F.col(total_col).cast("double")
    tendered = F.when(F.col("payment_method") == "cash", F.col("tendered_raw")).otherwise(total)
    return {"tendered": safe_amount(tendered), "change_due": safe_amount(round_money(F.greatest(tendered - total,
                                                                                                 F.lit(0.0)))),
            "covered": F.coalesce(tendered >= total, F.lit(False))}


def settle_tender(totals: DataFrame, headers: DataFrame) -> DataFrame:
    """Tender and change per priced basket: cash must cover the total; other methods pay it exactly."""
    joined = totals.select("request_id", "total_amount").join(
        headers.select("request_id", "payment_method", "tendered_raw"), "request_id", "inner")
    cols = tender_columns()
    return joined.select("request_id", F.col("total_amount").alias("total"), cols["tendered"].alias("tendered"),
                         cols["change_due"].alias("change_due"), cols["covered"].alias("covered"))


def cart_quote(requests: DataFrame, products: DataFrame, stock_levels: DataFrame,
               config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lenient price preview per request; never rejects.

    Unknown products are dropped, each line is capped at the product's stock, zero lines
    are dropped. The discount rate is clamped to 0-50 without rounding. Requests with no
    remaining line quote zeros.
    """
    once = once_per_key(requests.select("request_id", "discount_rate"), "request_id")
    rate = clamp(parse_number("discount_rate", 0.0), 0.0, config.max_discount_percent)
    catalog = products.select(F.col("id").alias("product_id"), "price").join(
        opening_stock(stock_levels), "product_id", "left")
    lines = basket_lines(requests).join(catalog, "product_id", "inner")
    capped = lines.withColumn("quantity", F.least(F.col("quantity"), F.coalesce(F.col("stock"), F.lit(0))))
    capped = capped.filter(F.col("quantity") > 0)
    sums = capped.groupBy("request_id").agg(
        F.sum(round_money(F.col("price").cast("double") * F.col("quantity"))).alias("_sum"),
        F.count(F.lit(1)).alias("line_count"))
    joined = once.select("request_id", rate.alias("_rate")).join(sums, "request_id", "left")
    sub, discount, _, tax, total = money.sale_totals(F.coalesce(F.col("_sum"), F.lit(0.0)), "_rate", config.tax_rate).values()
    return joined.select(
        "request_id", F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
        safe_amount(sub).alias("subtotal"), safe_amount(discount).alias("discount"),
        safe_amount(tax).alias("tax"), safe_amount(total).alias("total"))


def gateway_requests(headers: DataFrame) -> DataFrame:
    """Requests paid through the card and mobile-money gateway."""
    return headers.filter(F.col("payment_method").isin(*GATEWAY_METHODS))


def dedupe_payments(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Flags gateway references already recorded in payments or used by an earlier request.

    Only requests whose method is card or mobile money and whose trimmed reference is not
    blank are listed. The earliest request per reference is found by an aggregate (hot
    references are pre-aggregated map-side), not by sorting each reference's requests.
    """
    refs = gateway_requests(headers).filter(F.col("payment_reference") != "").select(
        "request_id", "seq", F.col("payment_reference").alias("reference"))
    first = refs.groupBy("reference").agg(F.min("seq").alias("_first_seq"))
    recorded = payments.filter(F.col("provider_reference").isNotNull()).select(
        F.col("provider_reference").alias("reference")).distinct().withColumn("_recorded", F.lit(True))
    out = refs.join(first, "reference", "inner").join(recorded, "reference", "left")
    duplicate = F.col("_recorded").isNotNull() | (F.col("seq") > F.col("_first_seq"))
    return out.select("request_id", "reference", duplicate.alias("duplicate"))


def latest_verifications(verifications: DataFrame) -> DataFrame:
    """The most recently received parsed verification per requested reference."""
    parsed = verifications.filter(F.col("parsed"))
    return parsed.groupBy("requested_reference").agg(
        F.max_by(F.struct("status", "reference", "amount", "currency", "channel", "paid_at", "received_at"),
                 F.struct("received_at", "status", "reference")).alias("_v")).select("requested_reference", "_v.*")


# Reasons a gateway payment fails verification, in the order they are checked.
VERIFY_REASONS = ("missing_reference", "not_successful", "reference_mismatch", "amount_mismatch",
                  "currency_mismatch")


def gateway_columns(config: StoreConfig = DEFAULT_CONFIG) -> dict[str, F.Column]:
    """Verification rule as columns over a frame with the request's payment_method,
    payment_reference and total_amount and the verification's status, reference, amount,
    currency and channel (null when there is none).

    reason: the first failed check (null when verified); amount_unit: which unit of the
    total the amount matched; provider_channel: the channel, else the payment method.
    """
    total = F.col("total_amount").cast("double")
    minor = F.col("amount") == to_minor_units(total).cast("double")
    major = F.col("amount") == total
    reason = (F.when(F.col("payment_reference") == "", "missing_reference")
              .when(F.coalesce(F.col("status"), F.lit("")) != "success", "not_successful")
              .when(F.coalesce(F.col("reference"), F.lit("")) != F.col("payment_reference"), "reference_mismatch")
              .when(~F.coalesce(minor | major, F.lit(False)), "amount_mismatch")
              .when(F.coalesce(F.col("currency"), F.lit("")) != config.currency, "currency_mismatch"))
    unit = F.when(F.coalesce(minor, F.lit(False)), "minor").when(F.coalesce(major, F.lit(False)), "major")
    channel = F.coalesce(F.when(clean_text("channel") != "", clean_text("channel")), F.col("payment_method"))
    return {"reason": reason, "amount_unit": unit, "provider_channel": channel}


def verify_payments(totals: DataFrame, headers: DataFrame, verifications: DataFrame,
                    config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Checks each card or mobile-money basket against the provider's verification.

    Per request: reference present, a verification with status 'success', the verified
    reference equal to the requested one, the amount equal to the total in minor or major
    units, and the currency equal to the store's. `reason` is the first failed check
    (null when verified); `amount_unit` says which unit matched. The channel defaults
    to the payment method.
    """
    heads = gateway_requests(headers).select("request_id", "payment_method", "payment_reference")
    rows = heads.join(totals.select("request_id", "total_amount"), "request_id", "inner")
    latest = latest_verifications(verifications).withColumnRenamed("requested_reference", "payment_reference")
    rows = rows.join(latest, "payment_reference", "left")
    cols = gateway_columns(config)
    return rows.select(
        "request_id", "payment_method", F.col("payment_reference").alias("reference"), "total_amount",
        cols["reason"].isNull().alias("verified"), cols["reason"].alias("reason"),
        cols["amount_unit"].alias("amount_unit"), F.col("status").alias("provider_status"),
        cols["provider_channel"].alias("provider_channel"), F.col("paid_at").alias("provider_paid_at"))


def payment_requests(totals: DataFrame, headers: DataFrame, customers_of_requests: DataFrame,
                     customers: DataFrame, config: StoreConfig = DEFAULT_CONFIG,
                     callback_url: str | None = None) -> DataFrame:
    """Gateway payloads for card and mobile-money baskets; nothing is sent.

    amount: the total in minor units (must be > 0); currency: the store's; reference:
    the trimmed requested one, or one derived from the request when blank; email: the
    customer's, else an address made from the slugged reference, marked 'generated'.
    A `callback_url` is included when given; a payload is valid only if the URL parses
    with http or https.
    """
    heads = gateway_requests(headers).select("request_id", "ts", "payment_method", "payment_reference")
    rows = (heads.join(totals.select("request_id", "total_amount"), "request_id", "inner")
            .join(customers_of_requests.select("request_id", "customer_id"), "request_id", "left")
            .join(customers.select(F.col("id").alias("customer_id"), F.col("email").alias("_email")),
                  "customer_id", "left"))
    derived = payment_reference("ts", "request_id")
    reference = F.when(F.col("payment_reference") != "", F.col("payment_reference")).otherwise(derived)
    email = clean_text("_email")
    generated = F.concat(F.lit("checkout+"), F.coalesce(F.nullif(slug(reference), F.lit("")), F.lit("walk-in")),
                         F.lit("@" + config.fallback_email_domain))
    amount = to_minor_units("total_amount")
    callback = http_url(F.lit(callback_url)) if callback_url else F.lit(None).cast("string")
    url_ok = F.lit(True) if not callback_url else callback.isNotNull()
    out = rows.select(
        "request_id", reference.alias("reference"), amount.alias("amount"), F.lit(config.currency).alias("currency"),
        F.when(email != "", email).otherwise(generated).alias("email"),
        F.when(email != "", "customer").otherwise("generated").alias("email_source"),
        "payment_method", callback.alias("callback_url"), ((amount > 0) & url_ok).alias("valid"))
    payload = F.to_json(F.struct(
        "email", "amount", "currency", "reference", "callback_url",
        F.struct(F.col("payment_method"), F.col("email_source").alias("checkout_email_source")).alias("metadata")))
    return out.withColumn("payload", payload)


def post_sale_stock(stock_levels: DataFrame, sold_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subtracts sold units from stock and writes one 'sale' ledger movement per line.

    `sold_lines` has (line id, product_id, quantity, sale_code, cashier_id, created_at).
    Returns (stock, ledger): stock has previous, sold, next (may go negative) and
    ledger_rows per product in either input; ledger rows note 'Sold in <code>'.
    """
    lines = sold_lines.filter(F.col("product_id").isNotNull())
    sold = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("sold"),
                                           F.count(F.lit(1)).cast("long").alias("ledger_rows"))
    stock = stock_levels.select("product_id", F.col("quantity").alias("previous")).join(sold, "product_id", "full")
    stock = stock.select(
        "product_id", F.coalesce("previous", F.lit(0)).cast("int").alias("previous"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    stock = stock.withColumn("next", F.col("previous").cast("long") - F.col("sold"))
    stock = stock.join(sold.select("product_id", "ledger_rows"), "product_id", "left").withColumn(
        "ledger_rows", F.coalesce("ledger_rows", F.lit(0)).cast("long"))
    ledger = lines.select(
        F.md5(F.concat(F.lit("ledger:"), F.col("id"))).alias("id"), "product_id",
        F.col("cashier_id").alias("user_id"), F.lit("sale").alias("action_type"),
        (-F.col("quantity")).cast("int").alias("quantity_change"),
        F.concat(F.lit("Sold in "), F.col("sale_code")).alias("note"), "created_at")
    return stock, ledger


def first_failure(*checks: tuple[F.Column, str]) -> F.Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr
