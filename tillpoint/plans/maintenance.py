"""Back-office batch jobs over the admin request log, with SQL statements.

Each job applies one route's requests to the starting snapshot under `location` and
returns the per-request outcomes. Given an `output` folder, it also writes the next
snapshot of the tables it changes (and the rejects) there, leaving the inputs untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import maintenance as m
from tillpoint.session import new_output
from tillpoint.sources.requests import admin_requests_for
from tillpoint.sources.sinks import write_tables
from tillpoint.sources.tables import read_table


def _route(spark: SparkSession, location: str, route: str) -> DataFrame:
    return admin_requests_for(read_table(spark, location, "admin_requests"), route)


def _rejects(outcomes: DataFrame, ok: str) -> DataFrame:
    return outcomes.filter(F.col("status") != ok).select("request_id", "seq", F.col("status").alias("reason"))


def adjust_inventory_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stock adjustments applied in seq order, one ledger movement per accepted request."""
    outcomes, levels, ledger = m.adjust_inventory(_route(spark, location, "stock_adjust"),
                                                  read_table(spark, location, "products"),
                                                  read_table(spark, location, "stock_levels"))
    output = output or new_output(spark, "adjust_inventory_batch")
    write_tables({"stock_levels": levels, "stock_ledger_appended": ledger,
                  "rejects": _rejects(outcomes, "accepted")}, output)
    return outcomes


def upsert_products_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Product creations and updates with unique barcodes and stock movements."""
    outcomes, products, levels, ledger = m.upsert_products(
        _route(spark, location, "product_upsert"), read_table(spark, location, "products"),
        read_table(spark, location, "stock_levels"))
    output = output or new_output(spark, "upsert_products_batch")
    write_tables({"products": products, "stock_levels": levels, "stock_ledger_appended": ledger,
                  "rejects": _rejects(outcomes, "accepted")}, output)
    return outcomes


def upsert_customers_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Customer creations and updates with validated fields."""
    outcomes, customers = m.upsert_customers(_route(spark, location, "customer_upsert"),
                                             read_table(spark, location, "customers"))
    output = output or new_output(spark, "upsert_customers_batch")
    write_tables({"customers": customers, "rejects": _rejects(outcomes, "accepted")}, output)
    return outcomes


def upsert_users_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Staff account creations and updates, keeping usernames unique and an admin in place."""
    outcomes, users = m.upsert_users(_route(spark, location, "user_upsert"), read_table(spark, location, "users"))
    output = output or new_output(spark, "upsert_users_batch")
    write_tables({"users": users, "rejects": _rejects(outcomes, "accepted")}, output)
    return outcomes


def delete_products_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Product deletions, refused for products with sale lines, cascading to stock and ledger."""
    outcomes, products, levels, ledger = m.delete_products(
        _route(spark, location, "product_delete"), read_table(spark, location, "products"),
        read_table(spark, location, "sale_items"), read_table(spark, location, "stock_levels"),
        read_table(spark, location, "stock_ledger"))
    output = output or new_output(spark, "delete_products_batch")
    write_tables({"products": products, "stock_levels": levels, "stock_ledger": ledger}, output)
    return outcomes


def delete_customers_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Customer deletions, refused for the walk-in and for customers with sales."""
    outcomes, customers = m.delete_customers(_route(spark, location, "customer_delete"),
                                             read_table(spark, location, "customers"),
                                             read_table(spark, location, "pos_sales"))
    output = output or new_output(spark, "delete_customers_batch")
    write_tables({"customers": customers}, output)
    return outcomes


def delete_users_batch(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Staff deletions in seq order with the store's guards, cascading to sessions."""
    outcomes, users, sessions = m.delete_users(
        _route(spark, location, "user_delete"), read_table(spark, location, "users"),
        read_table(spark, location, "pos_sales"), read_table(spark, location, "stock_ledger"),
        read_table(spark, location, "user_sessions"))
    output = output or new_output(spark, "delete_users_batch")
    write_tables({"users": users, "user_sessions": sessions}, output)
    return outcomes


def sync_identities(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Staff accounts after syncing identity records."""
    users = m.sync_identities(_route(spark, location, "identity_sync"), read_table(spark, location, "users"))
    output = output or new_output(spark, "sync_identities")
    write_tables({"users": users}, output)
    return users.select("id", "name", "username", "role")


def _trim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^\\s+|\\s+$', '', 'g')"


def _num(x: str, fallback: str) -> str:
    t = _trim(x)
    lit = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    return (f"(CASE WHEN {t} = '' THEN 0.0 WHEN regexp_matches({t}, {lit}) "
            f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) ELSE {fallback} END)")


def _b(k: str) -> str:
    return f"json_extract_string(body, '$.{k}')"


def _route_sql(route: str) -> str:
    return f"(SELECT DISTINCT ON (request_id) * FROM admin_requests WHERE route = '{route}')"


ADJUST_INVENTORY_BATCH_SQL = f"""
WITH a AS (
  SELECT request_id, seq, {_trim(_b('productId'))} AS product_id,
         CASE WHEN {_b('mode')} = 'set' THEN 'set' ELSE 'restock' END AS mode,
         {_num(_b('quantity'), 'NULL')} AS qn, {_trim(_b('note'))} AS note
  FROM {_route_sql('stock_adjust')} r),
b AS (SELECT *, greatest(floor(qn + 0.5), 0) AS q FROM a),
c AS (SELECT b.*, CASE WHEN product_id = '' THEN 'missing_product' WHEN qn IS NULL THEN 'bad_quantity'
                       WHEN product_id NOT IN (SELECT id FROM products) THEN 'not_found'
                       WHEN mode = 'restock' AND q = 0 THEN 'zero_restock' ELSE 'accepted' END AS status FROM b),
acc AS (SELECT c.*, coalesce(s.quantity, 0) AS start,
               sum(CASE WHEN mode = 'set' THEN 1 ELSE 0 END)
                 OVER (PARTITION BY c.product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg
        FROM c LEFT JOIN stock_levels s ON s.product_id = c.product_id WHERE status = 'accepted'),
acc2 AS (SELECT *, CASE WHEN seg = 0 THEN start
                        ELSE first_value(q) OVER (PARTITION BY product_id, seg ORDER BY seq) END AS base,
                sum(CASE WHEN mode = 'restock' THEN q ELSE 0 END)
                  OVER (PARTITION BY product_id, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS rs
         FROM acc),
acc3 AS (SELECT *, base + rs AS nxt FROM acc2),
acc4 AS (SELECT request_id, nxt, coalesce(lag(nxt) OVER (PARTITION BY product_id ORDER BY seq), start) AS prev
         FROM acc3)
SELECT c.request_id, c.seq, c.product_id, c.status, CAST(acc4.prev AS INTEGER) AS previous_stock,
       CAST(acc4.nxt AS INTEGER) AS next_stock, CAST(acc4.nxt - acc4.prev AS INTEGER) AS quantity_change,
       CASE WHEN c.mode = 'set' THEN 'adjustment' ELSE 'restock' END AS action_type,
       CASE WHEN c.note = '' THEN 'Manual inventory update' ELSE c.note END AS note
FROM c LEFT JOIN acc4 ON acc4.request_id = c.request_id
"""

UPSERT_CUSTOMERS_BATCH_SQL = f"""
WITH a AS (
  SELECT request_id, seq, {_trim(_b('id'))} AS cid, {_trim(_b('name'))} AS name,
         lower({_trim(_b('email'))}) AS email,
         CAST(greatest(floor({_num(_b('loyaltyPoints'), '0.0')} + 0.5), 0) AS INTEGER) AS pts
  FROM {_route_sql('customer_upsert')} r),
b AS (SELECT a.*, CASE WHEN a.name = '' THEN 'missing_name'
                       WHEN a.cid <> '' AND c.id IS NULL THEN 'not_found'
                       WHEN coalesce(c.is_default, false) THEN 'walk_in' ELSE 'accepted' END AS status
      FROM a LEFT JOIN customers c ON c.id = a.cid)
SELECT request_id, seq, CASE WHEN cid <> '' THEN cid END AS customer_id, status, name, email,
       CASE WHEN status = 'accepted' THEN pts END AS loyalty_points
FROM b
"""

DELETE_PRODUCTS_BATCH_SQL = f"""
WITH a AS (SELECT request_id, seq, {_trim(_b('id'))} AS product_id FROM {_route_sql('product_delete')} r)
SELECT request_id, seq, product_id,
       CASE WHEN product_id IN (SELECT product_id FROM sale_items WHERE product_id IS NOT NULL) THEN 'has_sales'
            WHEN product_id NOT IN (SELECT id FROM products) THEN 'not_found' ELSE 'deleted' END AS status
FROM a
"""

DELETE_CUSTOMERS_BATCH_SQL = f"""
WITH a AS (SELECT request_id, seq, {_trim(_b('id'))} AS customer_id FROM {_route_sql('customer_delete')} r)
SELECT a.request_id, a.seq, a.customer_id,
       CASE WHEN c.id IS NULL THEN 'not_found' WHEN c.is_default THEN 'walk_in'
            WHEN a.customer_id IN (SELECT customer_id FROM pos_sales WHERE customer_id IS NOT NULL) THEN 'has_sales'
            ELSE 'deleted' END AS status
FROM a LEFT JOIN customers c ON c.id = a.customer_id
"""

DELETE_USERS_BATCH_SQL = f"""
WITH RECURSIVE r AS (
  SELECT request_id, seq, actor_id, {_trim(_b('id'))} AS user_id, row_number() OVER (ORDER BY seq) AS n
  FROM {_route_sql('user_delete')} x),
q AS (SELECT r.*, u.role, u.id IS NOT NULL AS known,
             r.user_id IN (SELECT cashier_id FROM pos_sales) OR r.user_id IN (SELECT user_id FROM stock_ledger) AS active
      FROM r LEFT JOIN users u ON u.id = r.user_id),
w AS (
  SELECT 0::BIGINT AS n, ''::VARCHAR AS status, []::VARCHAR[] AS gone,
         (SELECT count(*) FROM users WHERE role = 'admin') AS admins
  UNION ALL
  SELECT n, status, CASE WHEN status = 'deleted' THEN list_append(gone, user_id) ELSE gone END,
         admins - CASE WHEN status = 'deleted' AND role = 'admin' THEN 1 ELSE 0 END
  FROM (SELECT q.n, q.user_id, q.role, w.gone, w.admins,
               CASE WHEN NOT q.known OR list_contains(w.gone, q.user_id) THEN 'not_found'
                    WHEN q.user_id = q.actor_id THEN 'self' WHEN q.role = 'admin' AND w.admins <= 1 THEN 'last_admin'
                    WHEN q.active THEN 'has_activity' ELSE 'deleted' END AS status
        FROM w JOIN q ON q.n = w.n + 1) t)
SELECT q.request_id, q.seq, q.user_id, w.status FROM q JOIN w ON w.n = q.n
"""

SYNC_IDENTITIES_SQL = f"""
WITH i AS (
  SELECT seq, {_b('id')} AS id, {_b('email')} AS email,
         json_extract_string({_b('raw_user_meta_data')}, '$.full_name') AS full_name
  FROM {_route_sql('identity_sync')} r),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                     FROM i WHERE id IS NOT NULL) x WHERE rn = 1)
SELECT coalesce(u.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN coalesce(CASE WHEN trim(l.full_name) <> '' THEN l.full_name END, l.email)
            ELSE u.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN l.email ELSE u.username END AS username,
       coalesce(u.role, 'cashier') AS role
FROM users u FULL OUTER JOIN l ON l.id = u.id
"""
