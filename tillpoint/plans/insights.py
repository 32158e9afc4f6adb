"""Jobs over the whole history: forecasts, duplicate accounts, baskets, stock history and reviews, with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import insights
from tillpoint.operators import maintenance as m
from tillpoint.plans.reporting import DEFAULT_REPORT_TIME
from tillpoint.sources.requests import admin_requests_for, body_field
from tillpoint.sources.tables import read_table

DEFAULT_FORECAST_TIME = "2026-03-04T00:00:00Z"


def demand_forecast(spark: SparkSession, location: str, as_of=DEFAULT_FORECAST_TIME) -> DataFrame:
    """Units each product will sell in each of the four weeks after `as_of`, for ordering stock in time."""
    return insights.demand_forecast(*[read_table(spark, location, t) for t in ("pos_sales", "sale_items", "products")], as_of)


def duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that seem to belong to one person, among customers and the accounts requested since."""
    customers = read_table(spark, location, "customers")
    requests = admin_requests_for(read_table(spark, location, "admin_requests"), "customer_upsert")
    created = m.upsert_customers(requests, customers)[0].filter("status = 'accepted' AND customer_id IS NULL").select("request_id")
    new = requests.join(created, "request_id").select(
        F.col("request_id").alias("account_id"), body_field("email").alias("email"), body_field("phone").alias("phone"))
    old = customers.filter(~F.coalesce("is_default", F.lit(False))).select(F.col("id").alias("account_id"), "email", "phone")
    return insights.duplicate_customers(old.unionByName(new))


def bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Products bought in the same sale, with their lift over chance."""
    return insights.bought_together(read_table(spark, location, "sale_items"))


def month_end_stock(spark: SparkSession, location: str) -> DataFrame:
    """Every product's stock and its value at the end of each month."""
    return insights.month_end_stock(*[read_table(spark, location, t) for t in ("products", "stock_levels", "stock_ledger")])


def customer_segments(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Recency, frequency and monetary scores of the customers, for loyalty offers."""
    return insights.customer_segments(read_table(spark, location, "customers"), read_table(spark, location, "pos_sales"), as_of)


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many bought again in each month since."""
    return insights.customer_retention(read_table(spark, location, "customers"), read_table(spark, location, "pos_sales"))


def stockout_losses(spark: SparkSession, location: str) -> DataFrame:
    """Hours each product was out of stock and the sales missed meanwhile, to decide where more stock pays."""
    return insights.stockout_losses(*[read_table(spark, location, t) for t in ("products", "stock_levels", "stock_ledger")])


def discount_review(spark: SparkSession, location: str) -> DataFrame:
    """Discounts of each staff member and month beside those of their colleagues."""
    return insights.discount_review(read_table(spark, location, "pos_sales"), read_table(spark, location, "users"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM sale_items WHERE product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
      FROM b x JOIN b y ON y.sale_id = x.sale_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.n AS sales_together, pa.n AS sales_a, pb.n AS sales_b,
       t.n * (SELECT count(DISTINCT sale_id) FROM b) / (pa.n::DOUBLE * pb.n) AS lift
FROM t JOIN p pa ON pa.product_id = t.a JOIN p pb ON pb.product_id = t.b
"""

MONTH_END_STOCK_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity_change AS q, created_at AS t FROM stock_ledger),
m AS (SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS month FROM l),
u AS (SELECT p.id AS product_id, m.month, p.price,
        coalesce((SELECT s.quantity - coalesce((SELECT sum(q) FROM l WHERE l.product_id = p.id AND l.t <= s.updated_at), 0)
                  FROM stock_levels s WHERE s.product_id = p.id), 0)
        + coalesce((SELECT sum(q) FROM l WHERE l.product_id = p.id AND l.t < m.month + INTERVAL 1 MONTH), 0) AS units
      FROM products p CROSS JOIN m)
SELECT product_id, CAST(month AS DATE) AS month, CAST(units AS BIGINT) AS units, CAST(units * price AS DECIMAL(22,2)) AS value,
       CASE WHEN units <= 6 THEN 'Low' ELSE 'OK' END AS stock_label
FROM u
"""

CUSTOMER_SEGMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_sales WHERE created_at <= TIMESTAMPTZ '2026-03-31 18:00:00+00'),
c AS (SELECT customer_id, max(s.created_at) AS r, count(*) AS f, sum(total_amount) AS m
      FROM s JOIN customers k ON k.id = s.customer_id AND NOT k.is_default GROUP BY 1)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM c
"""

DISCOUNT_REVIEW_SQL = """
WITH s AS (SELECT DISTINCT id, cashier_id, subtotal, discount_amount, CAST(date_trunc('month', created_at) AS DATE) AS month FROM pos_sales),
g AS (SELECT cashier_id, month, count(*) AS n, count(*) FILTER (WHERE discount_amount > 0) AS d,
             sum(discount_amount)::DOUBLE / nullif(sum(subtotal), 0)::DOUBLE AS share FROM s GROUP BY 1, 2)
SELECT g.cashier_id AS user_id, g.month, u.name,
       CASE u.role WHEN 'admin' THEN 'Admin' WHEN 'manager' THEN 'Manager' ELSE 'Cashier' END AS role_label, g.n AS sales,
       g.d AS discounted_sales, g.share AS discount_share,
       (SELECT sum(discount_amount)::DOUBLE / nullif(sum(subtotal), 0)::DOUBLE FROM s
        WHERE s.month = g.month AND s.cashier_id <> g.cashier_id) AS others_share
FROM g JOIN users u ON u.id = g.cashier_id
"""

CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT p.id, p.customer_id, p.total_amount, CAST(date_trunc('month', p.created_at) AS DATE) AS month
           FROM pos_sales p WHERE p.customer_id IN (SELECT id FROM customers WHERE NOT coalesce(is_default, false))),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM s),
c AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM f GROUP BY 1),
g AS (SELECT c.*, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_after, g.customers,
       count(DISTINCT f.customer_id) AS returned, CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM g LEFT JOIN f ON f.cohort = g.cohort AND f.month = g.month GROUP BY ALL
"""

STOCKOUT_LOSSES_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, action_type, quantity_change AS q, created_at AS t FROM stock_ledger),
p AS (SELECT * FROM (SELECT id AS product_id, price, greatest(created_at, (SELECT min(t) FROM l)) AS a, (SELECT max(t) FROM l) AS z
                     FROM products) WHERE a < z),
b AS (SELECT s.product_id, s.quantity - coalesce((SELECT sum(q) FROM l WHERE l.product_id = s.product_id AND l.t <= s.updated_at), 0) AS n
      FROM stock_levels s),
m AS (SELECT product_id, t, sum(q) AS q, sum(sold) AS sold
      FROM (SELECT product_id, t, q, CASE WHEN action_type = 'sale' THEN -q ELSE 0 END AS sold FROM l
            UNION ALL SELECT product_id, a, 0, 0 FROM p UNION ALL SELECT product_id, z, 0, 0 FROM p) GROUP BY 1, 2),
r AS (SELECT m.*, p.a, p.price, coalesce(b.n, 0) + sum(m.q) OVER w AS after, epoch_us(lead(m.t) OVER w) - epoch_us(m.t) AS us
      FROM m JOIN p USING (product_id) LEFT JOIN b USING (product_id) WINDOW w AS (PARTITION BY m.product_id ORDER BY m.t)),
o AS (SELECT *, coalesce(after <= 0 AND us > 0, false) AS empty FROM r WHERE t >= a),
e AS (SELECT *, lag(empty, 1, false) OVER (PARTITION BY product_id ORDER BY t) AS was FROM o),
h AS (SELECT product_id, price, count(*) FILTER (WHERE empty AND NOT was) AS outages,
             coalesce(sum(us) FILTER (WHERE after <= 0), 0) / 3.6e9 AS hours_out,
             coalesce(sum(us) FILTER (WHERE after > 0), 0) / 3.6e9 AS hours_in,
             CAST(coalesce(sum(sold) FILTER (WHERE after - q > 0), 0) AS BIGINT) AS units_sold FROM e GROUP BY 1, 2)
SELECT product_id, outages, hours_out, units_sold, hours_out * units_sold / nullif(hours_in, 0) AS missed_units,
       hours_out * units_sold / nullif(hours_in, 0) * price::DOUBLE AS missed_value
FROM h
"""
