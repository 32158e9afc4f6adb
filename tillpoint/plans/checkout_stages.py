"""Jobs for the individual checkout stages over the raw checkout requests, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.times import utc_timestamp
from tillpoint.operators import checkout as co
from tillpoint.operators.admission import admit_in_order
from tillpoint.session import new_output
from tillpoint.sources.requests import ingest_gateway_feed
from tillpoint.sources.sinks import write_tables
from tillpoint.sources.tables import once_per_key, read_table

# Start of the trading day whose sales `post_sale_stock` applies by default.
DEFAULT_SALES_SINCE = "2026-03-31T00:00:00+00:00"


def _requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "checkout_requests")


def normalize_checkout_lines(spark: SparkSession, location: str) -> DataFrame:
    """Clean basket lines with clamped discount and known payment method."""
    return co.normalize_checkout_lines(_requests(spark, location))


def price_lines(spark: SparkSession, location: str) -> DataFrame:
    """Catalog-priced basket lines; baskets naming an unknown product are left out."""
    priced, _ = co.price_lines(co.basket_lines(_requests(spark, location)), read_table(spark, location, "products"))
    return priced.select("request_id", "position", "product_id", "product_name", "barcode", "unit_price",
                         "line_total")


def stock_check(spark: SparkSession, location: str) -> DataFrame:
    """Baskets that ask for more of a product than the stock snapshot holds."""
    return co.stock_check(co.basket_lines(_requests(spark, location)), read_table(spark, location, "stock_levels"))


def resolve_customer(spark: SparkSession, location: str) -> DataFrame:
    """The customer each checkout request is charged to."""
    return co.resolve_customer(_requests(spark, location), read_table(spark, location, "customers"))


def _totals(spark: SparkSession, location: str):
    reqs = _requests(spark, location)
    heads = co.checkout_headers(reqs)
    priced, _ = co.price_lines(co.basket_lines(reqs), read_table(spark, location, "products"))
    return heads, co.sale_totals(priced, heads)


def settle_tender(spark: SparkSession, location: str) -> DataFrame:
    """Tender and change for each priced checkout."""
    heads, totals = _totals(spark, location)
    return co.settle_tender(totals, heads)


def cart_quote(spark: SparkSession, location: str) -> DataFrame:
    """Lenient price preview of each checkout request."""
    return co.cart_quote(_requests(spark, location), read_table(spark, location, "products"),
                         read_table(spark, location, "stock_levels"))


def verify_payments(spark: SparkSession, location: str) -> DataFrame:
    """Gateway checkouts checked against the provider's verification feed."""
    heads, totals = _totals(spark, location)
    feed = ingest_gateway_feed(read_table(spark, location, "gateway_feed"))
    return co.verify_payments(totals, heads, feed)


def dedupe_payments(spark: SparkSession, location: str) -> DataFrame:
    """Gateway references already recorded or used by an earlier request."""
    return co.dedupe_payments(co.checkout_headers(_requests(spark, location)), read_table(spark, location, "payments"))


def payment_requests(spark: SparkSession, location: str) -> DataFrame:
    """Gateway payloads for card and mobile-money checkouts (nothing is sent)."""
    reqs = _requests(spark, location)
    heads, totals = _totals(spark, location)
    customers = read_table(spark, location, "customers")
    return co.payment_requests(totals, heads, co.resolve_customer(reqs, customers), customers)


def sold_lines_since(sales: DataFrame, items: DataFrame, since) -> DataFrame:
    """Sale lines (ids once) of sales created at or after `since`, with the sale's code, seller and time."""
    new_sales = once_per_key(sales.select("id", "sale_code", "cashier_id", "created_at")
                             .filter(F.col("created_at") >= utc_timestamp(since)))
    lines = once_per_key(items.select("id", "sale_id", "product_id", "quantity"))
    return lines.join(new_sales.withColumnRenamed("id", "sale_id"), "sale_id", "inner")


def post_sale_stock(spark: SparkSession, location: str, since=DEFAULT_SALES_SINCE,
                    output: str | None = None) -> DataFrame:
    """Stock after the sales made since `since`; writes next stock and ledger rows.

    A sold product's stock is dated by its last sale; the others keep their date.
    """
    stock_levels = read_table(spark, location, "stock_levels")
    lines = sold_lines_since(read_table(spark, location, "pos_sales"), read_table(spark, location, "sale_items"), since)
    stock, ledger = co.post_sale_stock(stock_levels, lines)
    output = output or new_output(spark, "post_sale_stock")
    kept = stock_levels.select("product_id", "low_stock_threshold", "updated_at")
    last_sale = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max("created_at").alias("_sold_at"))
    next_levels = stock.join(kept, "product_id", "left").join(last_sale, "product_id", "left").select(
        "product_id", F.col("next").cast("int").alias("quantity"),
        F.coalesce("low_stock_threshold", F.lit(6)).alias("low_stock_threshold"),
        F.greatest("_sold_at", "updated_at").alias("updated_at"))
    write_tables({"stock_levels": next_levels, "stock_ledger_appended": ledger}, output)
    return stock


def stock_admission(spark: SparkSession, location: str) -> DataFrame:
    """Which baskets are admitted when earlier admitted baskets use up stock, in seq order.

    Baskets without a line or naming an unknown product are never admitted.
    """
    reqs = _requests(spark, location)
    requests_once = once_per_key(reqs.select("request_id", "seq"), "request_id")
    lines = co.basket_lines(reqs)
    priced, _ = co.price_lines(lines, read_table(spark, location, "products"))
    demands = priced.join(requests_once, "request_id", "inner").select(
        "request_id", "seq", F.col("product_id").alias("resource"), F.col("quantity").alias("units"))
    capacity = read_table(spark, location, "stock_levels").select(
        F.col("product_id").alias("resource"), F.col("quantity").alias("capacity"))
    decided = admit_in_order(spark, demands, capacity)
    return requests_once.join(decided.select("request_id", "admitted"), "request_id", "left").select(
        "request_id", "seq", F.coalesce("admitted", F.lit(False)).alias("admitted"))


# SQL pieces reproducing the store's lenient number rules in DuckDB.
def _trim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^\\s+|\\s+$', '', 'g')"


def _num(x: str, fallback: str = "0.0") -> str:
    t = _trim(x)
    lit = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    return (f"(CASE WHEN {t} = '' THEN 0.0 WHEN regexp_matches({t}, {lit}) "
            f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) ELSE {fallback} END)")


def _r(x: str) -> str:
    return f"(floor((CAST({x} AS DOUBLE) + 2.220446049250313e-16) * 100 + 0.5) / 100)"


_REQS = "(SELECT DISTINCT ON (request_id) * FROM checkout_requests)"
_LINES_CTE = f"""
raw_lines AS (
  SELECT request_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
  FROM {_REQS} r),
lines AS (
  SELECT request_id, position, {_trim('item.product_id')} AS product_id,
         CAST(greatest(floor({_num('item.quantity')} + 0.5), 0) AS INTEGER) AS quantity
  FROM raw_lines
  WHERE {_trim('item.product_id')} <> '' AND greatest(floor({_num('item.quantity')} + 0.5), 0) > 0)
"""
_HEADS_CTE = f"""
heads AS (
  SELECT request_id, seq,
         CAST(least(greatest({_r(_num('discount_rate'))}, 0), 50) AS DECIMAL(5,2)) AS discount_rate,
         CASE WHEN payment_method IN ('cash', 'mobile_money', 'card') THEN payment_method ELSE 'cash' END
           AS payment_method,
         {_r(_num('amount_tendered'))} AS tendered_raw,
         {_trim('payment_reference')} AS payment_reference
  FROM {_REQS} r)
"""
_PRICED_CTE = f"""
bad AS (SELECT DISTINCT request_id FROM lines WHERE product_id NOT IN (SELECT id FROM products)),
priced AS (
  SELECT l.request_id, l.position, l.product_id, p.name AS product_name, p.barcode, p.price AS unit_price,
         CAST({_r('p.price * l.quantity')} AS DECIMAL(12,2)) AS line_total
  FROM lines l JOIN products p ON p.id = l.product_id
  WHERE l.request_id NOT IN (SELECT request_id FROM bad))
"""
_TOTALS_CTE = f"""
sums AS (SELECT request_id, sum(line_total) AS s FROM priced GROUP BY 1),
t1 AS (SELECT h.*, {_r('sums.s')} AS sub FROM sums JOIN heads h USING (request_id)),
t2 AS (SELECT *, {_r('sub * (CAST(discount_rate AS DOUBLE) / 100)')} AS disc FROM t1),
t3 AS (SELECT *, {_r('sub - disc')} AS taxable FROM t2),
t4 AS (SELECT *, {_r('taxable * 0.125')} AS tax FROM t3),
totals AS (SELECT *, {_r('taxable + tax')} AS total FROM t4)
"""

NORMALIZE_CHECKOUT_LINES_SQL = f"""
WITH {_LINES_CTE}, {_HEADS_CTE}
SELECT l.request_id, l.position, l.product_id, l.quantity, h.discount_rate, h.payment_method
FROM lines l JOIN heads h USING (request_id)
"""

PRICE_LINES_SQL = f"""
WITH {_LINES_CTE}, {_PRICED_CTE}
SELECT * FROM priced
"""

STOCK_CHECK_SQL = f"""
WITH {_LINES_CTE},
d AS (SELECT request_id, product_id, sum(quantity) AS units FROM lines GROUP BY 1, 2)
SELECT d.request_id, bool_or(d.units > coalesce(s.quantity, 0)) AS short
FROM d LEFT JOIN stock_levels s ON s.product_id = d.product_id GROUP BY 1
"""

RESOLVE_CUSTOMER_SQL = f"""
WITH t AS (SELECT request_id, {_trim('customer_id')} AS target FROM {_REQS} r),
w AS (SELECT id FROM customers WHERE is_default ORDER BY created_at, id LIMIT 1)
SELECT t.request_id, CASE WHEN c.id IS NOT NULL THEN c.id ELSE (SELECT id FROM w) END AS customer_id,
       CASE WHEN c.id IS NOT NULL THEN c.is_default ELSE true END AS is_walk_in
FROM t LEFT JOIN customers c ON c.id = t.target
"""

SETTLE_TENDER_SQL = f"""
WITH {_LINES_CTE}, {_HEADS_CTE}, {_PRICED_CTE}, {_TOTALS_CTE},
x AS (SELECT request_id, total, CASE WHEN payment_method = 'cash' THEN tendered_raw ELSE total END AS tendered
      FROM totals)
SELECT request_id, CAST(total AS DECIMAL(12,2)) AS total, CAST(tendered AS DECIMAL(12,2)) AS tendered,
       CAST({_r('greatest(tendered - total, 0)')} AS DECIMAL(12,2)) AS change_due, tendered >= total AS covered
FROM x
"""

CART_QUOTE_SQL = f"""
WITH {_LINES_CTE},
c AS (SELECT l.request_id, least(l.quantity, coalesce(s.quantity, 0)) AS q, p.price
      FROM lines l JOIN products p ON p.id = l.product_id LEFT JOIN stock_levels s ON s.product_id = l.product_id),
k AS (SELECT request_id, count(*) AS n, sum({_r('price * q')}) AS s FROM c WHERE q > 0 GROUP BY 1),
r AS (SELECT request_id, least(greatest({_num('discount_rate')}, 0), 50) AS rate FROM {_REQS} x),
q1 AS (SELECT r.request_id, coalesce(k.n, 0) AS n, {_r('coalesce(k.s, 0)')} AS sub, r.rate
       FROM r LEFT JOIN k USING (request_id)),
q2 AS (SELECT *, {_r('sub * (rate / 100)')} AS disc FROM q1),
q3 AS (SELECT *, {_r(_r('sub - disc') + ' * 0.125')} AS tax FROM q2)
SELECT request_id, CAST(n AS INTEGER) AS line_count, CAST(sub AS DECIMAL(12,2)) AS subtotal,
       CAST(disc AS DECIMAL(12,2)) AS discount, CAST(tax AS DECIMAL(12,2)) AS tax,
       CAST({_r(_r('sub - disc') + ' + tax')} AS DECIMAL(12,2)) AS total
FROM q3
"""

DEDUPE_PAYMENTS_SQL = f"""
WITH {_HEADS_CTE},
g AS (SELECT request_id, seq, payment_reference AS ref FROM heads
      WHERE payment_method IN ('card', 'mobile_money') AND payment_reference <> '')
SELECT request_id, ref AS reference,
       (ref IN (SELECT provider_reference FROM payments WHERE provider_reference IS NOT NULL)
        OR seq > min(seq) OVER (PARTITION BY ref)) AS duplicate
FROM g
"""

POST_SALE_STOCK_SQL = """
WITH s AS (SELECT DISTINCT id FROM pos_sales WHERE created_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
l AS (SELECT DISTINCT i.id, i.product_id, i.quantity FROM sale_items i JOIN s ON s.id = i.sale_id
      WHERE i.product_id IS NOT NULL),
sold AS (SELECT product_id, sum(quantity) AS sold, count(*) AS n FROM l GROUP BY 1)
SELECT coalesce(st.product_id, sold.product_id) AS product_id, CAST(coalesce(st.quantity, 0) AS INTEGER) AS previous,
       coalesce(sold.sold, 0)::BIGINT AS sold, (coalesce(st.quantity, 0) - coalesce(sold.sold, 0))::BIGINT AS next,
       coalesce(sold.n, 0)::BIGINT AS ledger_rows
FROM stock_levels st FULL OUTER JOIN sold ON sold.product_id = st.product_id
"""

_PAYLOAD = "json_extract_string(payload, '$.{k}')"

INGEST_GATEWAY_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT requested_reference, payload, received_at FROM gateway_feed),
g AS (SELECT *, coalesce(json_valid(payload) AND starts_with(ltrim(payload), '{{'), false) AS ok FROM f)
SELECT requested_reference, ok AS parsed,
       CASE WHEN ok THEN trim({_PAYLOAD.format(k='status')}) END AS status,
       CASE WHEN ok THEN trim(CASE WHEN {_PAYLOAD.format(k='reference')} IS NULL
                                     OR {_PAYLOAD.format(k='reference')} = ''
                                   THEN coalesce({_PAYLOAD.format(k='transaction_reference')},
                                                 {_PAYLOAD.format(k='reference')})
                                   ELSE {_PAYLOAD.format(k='reference')} END) END AS reference,
       CASE WHEN ok THEN TRY_CAST({_PAYLOAD.format(k='amount')} AS DOUBLE) END AS amount,
       CASE WHEN ok THEN upper(trim({_PAYLOAD.format(k='currency')})) END AS currency,
       CASE WHEN ok THEN {_PAYLOAD.format(k='channel')} END AS channel,
       CASE WHEN ok THEN coalesce({_PAYLOAD.format(k='paid_at')}, {_PAYLOAD.format(k='paidAt')}) END AS paid_at,
       received_at
FROM g
"""

_BODY = "json_extract_string(body, '$.{k}')"

COERCE_ADMIN_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM admin_requests),
g AS (SELECT *, coalesce(json_valid(body) AND starts_with(ltrim(body), '{{'), false) AS ok FROM r)
SELECT request_id, route,
       CASE WHEN ok THEN trim({_BODY.format(k='id')}) END AS id,
       CASE WHEN ok THEN {_trim(_BODY.format(k='name'))} END AS name,
       CASE WHEN ok THEN {_num(_BODY.format(k='price'), 'NULL')} END AS price,
       CASE WHEN ok THEN CAST(floor({_num(_BODY.format(k='stock'), 'NULL')} + 0.5) AS BIGINT) END AS stock,
       CASE WHEN ok THEN CAST(floor({_num(_BODY.format(k='quantity'), 'NULL')} + 0.5) AS BIGINT) END AS quantity,
       CASE WHEN ok AND route = 'stock_adjust'
            THEN CASE WHEN {_BODY.format(k='mode')} = 'set' THEN 'set' ELSE 'restock' END END AS mode,
       CASE WHEN ok THEN trim({_BODY.format(k='role')}) END AS role
FROM g
"""
