"""Report jobs: read the store tables under a location and run one report each.

Each job takes (spark, location) plus optional parameters and returns a lazy DataFrame.
The `*_SQL` constants state the same result in DuckDB SQL over views named after the
tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import reports
from tillpoint.sources.tables import read_table

# Default report time: evening of the last full trading day in the snapshot.
DEFAULT_REPORT_TIME = "2026-03-31T18:00:00+00:00"


def _t(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(spark, location, name)


def daily_revenue(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Revenue taken since UTC midnight of `as_of`'s day."""
    return reports.daily_revenue(_t(spark, location, "pos_sales"), as_of)


def weekly_revenue(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Revenue over the rolling seven days before `as_of`."""
    return reports.weekly_revenue(_t(spark, location, "pos_sales"), as_of)


def transactions_today(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Number of sales since UTC midnight of `as_of`'s day."""
    return reports.transactions_today(_t(spark, location, "pos_sales"), as_of)


def average_basket(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Average sale total over the rolling week before `as_of`."""
    return reports.average_basket(_t(spark, location, "pos_sales"), as_of)


def low_stock_count(spark: SparkSession, location: str) -> DataFrame:
    """Stock rows at or below their own low-stock threshold."""
    return reports.low_stock_count(_t(spark, location, "stock_levels"))


def inventory_value(spark: SparkSession, location: str) -> DataFrame:
    """Value of stock on hand at current prices."""
    return reports.inventory_value(_t(spark, location, "stock_levels"), _t(spark, location, "products"))


def product_performance(spark: SparkSession, location: str, k: int = 8) -> DataFrame:
    """Top k products by all-time line revenue, with units sold."""
    return reports.product_performance(_t(spark, location, "sale_items"), k)


def cashier_performance(spark: SparkSession, location: str) -> DataFrame:
    """All-time number of sales and total taken per seller."""
    return reports.cashier_performance(_t(spark, location, "pos_sales"), _t(spark, location, "users"))


def customer_summary(spark: SparkSession, location: str) -> DataFrame:
    """Visits, total spent and last purchase for every customer."""
    return reports.customer_summary(_t(spark, location, "customers"), _t(spark, location, "pos_sales"))


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Sales and stock movements per staff member, and whether they block deletion."""
    return reports.user_activity(_t(spark, location, "users"), _t(spark, location, "pos_sales"),
                                 _t(spark, location, "stock_ledger"))


def inventory_status(spark: SparkSession, location: str) -> DataFrame:
    """Per product stock, units sold, stock value and low-stock flag."""
    return reports.inventory_status(_t(spark, location, "products"), _t(spark, location, "stock_levels"),
                                    _t(spark, location, "sale_items"))


def stock_summary(spark: SparkSession, location: str) -> DataFrame:
    """Store-wide product count, low-stock count, units on hand and inventory value."""
    return reports.stock_summary(_t(spark, location, "products"), _t(spark, location, "stock_levels"))


def role_counts(spark: SparkSession, location: str) -> DataFrame:
    """Staff accounts in total and per role."""
    return reports.role_counts(_t(spark, location, "users"))


def daily_sales_history(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, discounts, tax and sale count per UTC day and payment method."""
    return reports.daily_sales_history(_t(spark, location, "pos_sales"))


def accrue_loyalty(spark: SparkSession, location: str) -> DataFrame:
    """Loyalty points each non-walk-in customer earned from their sales."""
    return reports.accrue_loyalty(_t(spark, location, "pos_sales"), _t(spark, location, "customers"))


_SALES_ONCE = "(SELECT DISTINCT * FROM pos_sales)"
_ITEMS_ONCE = "(SELECT DISTINCT * FROM sale_items)"
_ASOF = "TIMESTAMPTZ '2026-03-31 18:00:00+00'"
_MIDNIGHT = "TIMESTAMPTZ '2026-03-31 00:00:00+00'"
_WEEK = "TIMESTAMPTZ '2026-03-24 18:00:00+00'"

DAILY_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS daily_revenue
FROM {_SALES_ONCE} s WHERE created_at <= {_ASOF} AND created_at >= {_MIDNIGHT}
"""

WEEKLY_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS weekly_revenue
FROM {_SALES_ONCE} s WHERE created_at <= {_ASOF} AND created_at >= {_WEEK}
"""

TRANSACTIONS_TODAY_SQL = f"""
SELECT count(*)::BIGINT AS transactions_today
FROM {_SALES_ONCE} s WHERE created_at <= {_ASOF} AND created_at >= {_MIDNIGHT}
"""

AVERAGE_BASKET_SQL = f"""
SELECT CAST(CASE WHEN count(*) = 0 THEN 0
                 ELSE round(sum(total_amount) / count(*), 2) END AS DECIMAL(12,2)) AS average_basket
FROM {_SALES_ONCE} s WHERE created_at <= {_ASOF} AND created_at >= {_WEEK}
"""

LOW_STOCK_COUNT_SQL = """
SELECT count(*) FILTER (WHERE quantity <= low_stock_threshold)::BIGINT AS low_stock_count FROM stock_levels
"""

INVENTORY_VALUE_SQL = """
SELECT CAST(coalesce(sum(p.price * i.quantity), 0) AS DECIMAL(22,2)) AS inventory_value
FROM stock_levels i JOIN products p ON p.id = i.product_id
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT coalesce(product_id, md5(product_name)) AS product_key, product_name,
         sum(quantity)::BIGINT AS units, CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
  FROM {_ITEMS_ONCE} i GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key, product_name) AS INTEGER) AS rank,
       product_key, product_name, units, revenue
FROM g ORDER BY revenue DESC, product_key, product_name LIMIT 8
"""

CASHIER_PERFORMANCE_SQL = f"""
SELECT s.cashier_id, u.name, u.role, count(*)::BIGINT AS transactions,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total
FROM {_SALES_ONCE} s JOIN users u ON u.id = s.cashier_id
GROUP BY s.cashier_id, u.name, u.role
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS visits, sum(total_amount) AS spent, max(created_at) AS last_purchase
           FROM {_SALES_ONCE} s WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.id, c.name, c.is_default, coalesce(a.visits, 0)::BIGINT AS visits,
       CAST(coalesce(a.spent, 0) AS DECIMAL(22,2)) AS total_spent, a.last_purchase, c.loyalty_points
FROM customers c LEFT JOIN a ON a.customer_id = c.id
"""

USER_ACTIVITY_SQL = f"""
WITH s AS (SELECT cashier_id, count(*) AS n FROM {_SALES_ONCE} x GROUP BY 1),
     l AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM stock_ledger) x GROUP BY 1)
SELECT u.id, u.name, u.role, coalesce(s.n, 0)::BIGINT AS sales_count, coalesce(l.n, 0)::BIGINT AS ledger_count,
       coalesce(s.n, 0) > 0 OR coalesce(l.n, 0) > 0 AS has_activity,
       CAST(CASE u.role WHEN 'admin' THEN 0 WHEN 'manager' THEN 1 ELSE 2 END AS INTEGER) AS sort_group
FROM users u LEFT JOIN s ON s.cashier_id = u.id LEFT JOIN l ON l.user_id = u.id
"""

INVENTORY_STATUS_SQL = f"""
WITH sold AS (SELECT product_id, sum(quantity) AS units FROM {_ITEMS_ONCE} i
              WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.name, CAST(coalesce(i.quantity, 0) AS INTEGER) AS stock,
       CAST(coalesce(i.low_stock_threshold, 6) AS INTEGER) AS threshold,
       coalesce(sold.units, 0)::BIGINT AS units_sold,
       CAST(p.price * coalesce(i.quantity, 0) AS DECIMAL(22,2)) AS stock_value,
       coalesce(i.quantity, 0) <= coalesce(i.low_stock_threshold, 6) AS low_stock
FROM products p LEFT JOIN stock_levels i ON i.product_id = p.id LEFT JOIN sold ON sold.product_id = p.id
"""

STOCK_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS products,
       count(*) FILTER (WHERE coalesce(i.quantity, 0) <= 6)::BIGINT AS low_stock,
       coalesce(sum(coalesce(i.quantity, 0)), 0)::BIGINT AS units,
       CAST(coalesce(sum(p.price * coalesce(i.quantity, 0)), 0) AS DECIMAL(22,2)) AS value
FROM products p LEFT JOIN stock_levels i ON i.product_id = p.id
"""

ROLE_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE role = 'admin')::BIGINT AS admins,
       count(*) FILTER (WHERE role = 'manager')::BIGINT AS managers,
       count(*) FILTER (WHERE role = 'cashier')::BIGINT AS cashiers
FROM users
"""

DAILY_SALES_HISTORY_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, payment_method, count(*)::BIGINT AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS discounts,
       CAST(sum(tax_amount) AS DECIMAL(22,2)) AS tax
FROM {_SALES_ONCE} s GROUP BY 1, 2
"""

ACCRUE_LOYALTY_SQL = f"""
WITH e AS (SELECT customer_id, count(*) AS sales, sum(floor(total_amount / 10)) AS pts
           FROM {_SALES_ONCE} s WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT e.customer_id, e.sales::BIGINT AS sales, e.pts::BIGINT AS points_earned,
       (c.loyalty_points + e.pts)::BIGINT AS new_balance
FROM e JOIN customers c ON c.id = e.customer_id WHERE NOT c.is_default
"""


def hourly_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Sales and revenue per UTC weekday and hour."""
    return reports.hourly_sales_profile(_t(spark, location, "pos_sales"))


def category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Units and revenue per product category."""
    return reports.category_sales(_t(spark, location, "sale_items"), _t(spark, location, "products"))


def stock_cover(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Days of stock left at the last four weeks' selling rate, with a reorder flag."""
    return reports.stock_cover(_t(spark, location, "products"), _t(spark, location, "stock_levels"),
                               _t(spark, location, "pos_sales"), _t(spark, location, "sale_items"), as_of)


HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(dayofweek(timezone('UTC', created_at)) + 1 AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour,
       count(*)::BIGINT AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM {_SALES_ONCE} s GROUP BY 1, 2
"""

CATEGORY_SALES_SQL = f"""
WITH p AS (SELECT product_id, sum(quantity) AS u, sum(line_total) AS r FROM {_ITEMS_ONCE} i GROUP BY 1)
SELECT coalesce(lower(trim(regexp_replace(c.category, '\\s+', ' ', 'g'))), 'unknown') AS category,
       count(p.product_id)::BIGINT AS products, sum(p.u)::BIGINT AS units,
       CAST(sum(p.r) AS DECIMAL(22,2)) AS revenue
FROM p LEFT JOIN products c ON c.id = p.product_id GROUP BY 1
"""

STOCK_COVER_SQL = f"""
WITH r AS (SELECT DISTINCT id FROM pos_sales
           WHERE created_at <= {_ASOF} AND created_at > TIMESTAMPTZ '2026-03-03 18:00:00+00'),
sold AS (SELECT i.product_id, sum(i.quantity) AS u FROM {_ITEMS_ONCE} i JOIN r ON r.id = i.sale_id
         WHERE i.product_id IS NOT NULL GROUP BY 1),
b AS (SELECT p.id, p.name, CAST(coalesce(s.quantity, 0) AS INTEGER) AS stock,
             CAST(coalesce(s.low_stock_threshold, 6) AS INTEGER) AS threshold, coalesce(sold.u, 0)::BIGINT AS units_sold
      FROM products p LEFT JOIN stock_levels s ON s.product_id = p.id LEFT JOIN sold ON sold.product_id = p.id)
SELECT id, name, stock, threshold, units_sold,
       CASE WHEN units_sold > 0 THEN round(stock / (units_sold / 28.0), 1) END AS days_of_cover,
       stock <= threshold OR coalesce(CASE WHEN units_sold > 0 THEN round(stock / (units_sold / 28.0), 1) END < 7, false)
         AS reorder
FROM b
"""
