"""Sales-view jobs: recent lists, receipts, histories and receipt exports, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import sales_views
from tillpoint.session import new_output
from tillpoint.sources.sinks import write_receipts_json
from tillpoint.sources.tables import read_table


def _receipts(spark: SparkSession, location: str) -> DataFrame:
    tables = [read_table(spark, location, n) for n in ("pos_sales", "sale_items", "customers", "users", "payments")]
    return sales_views.receipts(*tables)


def recent_sales(spark: SparkSession, location: str, k: int = 12) -> DataFrame:
    """The k newest sales each staff member may see."""
    return sales_views.recent_sales(read_table(spark, location, "pos_sales"), read_table(spark, location, "users"),
                                    read_table(spark, location, "customers"), k)


def latest_receipt(spark: SparkSession, location: str) -> DataFrame:
    """Per staff member, the newest sale whose receipt they may open."""
    return sales_views.latest_receipt(read_table(spark, location, "pos_sales"), read_table(spark, location, "users"))


def receipts(spark: SparkSession, location: str) -> DataFrame:
    """One receipt document per sale."""
    return _receipts(spark, location)


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Each known customer's purchases, newest first."""
    return sales_views.customer_history(read_table(spark, location, "pos_sales"),
                                        read_table(spark, location, "sale_items"), read_table(spark, location, "users"))


def render_receipts(spark: SparkSession, location: str) -> DataFrame:
    """One printable receipt text per sale."""
    return sales_views.render_receipts(_receipts(spark, location))


def export_receipts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Receipt documents as JSON text, one per sale, read from the JSON lines written to `output`."""
    output = output or new_output(spark, "export_receipts")
    write_receipts_json(_receipts(spark, location), output)
    written = spark.read.text(output)  # as the joins behind the documents are too large to run twice
    return written.select(F.get_json_object("value", "$.sale_id").alias("sale_id"), F.col("value").alias("document"))


_SALES = "(SELECT DISTINCT * FROM pos_sales)"
_LABEL = ("CASE {c} WHEN 'cash' THEN 'Cash' WHEN 'mobile_money' THEN 'Mobile Money' "
          "WHEN 'card' THEN 'Card' ELSE {c} END")

RECENT_SALES_SQL = f"""
WITH v AS (
  SELECT u.id AS viewer_id, s.*,
         row_number() OVER (PARTITION BY u.id ORDER BY s.created_at DESC, s.id DESC) AS rank
  FROM users u JOIN {_SALES} s ON (coalesce(u.role, '') <> 'cashier' OR s.cashier_id = u.id))
SELECT v.viewer_id, CAST(v.rank AS INTEGER) AS rank, v.id AS sale_id, v.sale_code, cu.name AS cashier_name,
       CASE WHEN c.id IS NULL OR trim(c.name) = '' THEN 'Walk-in Customer' ELSE c.name END AS customer_name,
       {_LABEL.format(c="v.payment_method")} AS method_label, v.total_amount
FROM v LEFT JOIN users cu ON cu.id = v.cashier_id LEFT JOIN customers c ON c.id = v.customer_id
WHERE v.rank <= 12
"""

LATEST_RECEIPT_SQL = f"""
SELECT viewer_id, sale_id FROM (
  SELECT u.id AS viewer_id, s.id AS sale_id,
         row_number() OVER (PARTITION BY u.id ORDER BY s.created_at DESC, s.id DESC) AS rn
  FROM users u JOIN {_SALES} s ON (coalesce(u.role, '') <> 'cashier' OR s.cashier_id = u.id)) x
WHERE rn = 1
"""

RECEIPTS_SQL = f"""
WITH li AS (
  SELECT sale_id, list(struct_pack(product_name := product_name, quantity := quantity,
                                   unit_price := unit_price, line_total := line_total)
                       ORDER BY product_name, id) AS items
  FROM (SELECT DISTINCT * FROM sale_items) i GROUP BY sale_id),
p AS (
  SELECT sale_id, provider_reference FROM (
    SELECT sale_id, provider_reference,
           row_number() OVER (PARTITION BY sale_id ORDER BY created_at DESC, id DESC) AS rn
    FROM (SELECT DISTINCT * FROM payments) x) y WHERE rn = 1)
SELECT s.id AS sale_id, s.sale_code, s.created_at, u.name AS cashier_name, c.name AS customer_name,
       {_LABEL.format(c="s.payment_method")} AS method_label,
       s.subtotal, s.discount_amount, s.tax_amount, s.total_amount, p.provider_reference,
       coalesce(li.items, []) AS items
FROM {_SALES} s
LEFT JOIN li ON li.sale_id = s.id LEFT JOIN p ON p.sale_id = s.id
LEFT JOIN users u ON u.id = s.cashier_id LEFT JOIN customers c ON c.id = s.customer_id
"""

CUSTOMER_HISTORY_SQL = f"""
WITH li AS (SELECT sale_id, count(*) AS n, sum(quantity) AS units
            FROM (SELECT DISTINCT * FROM sale_items) i GROUP BY sale_id)
SELECT s.customer_id, s.id AS sale_id, s.sale_code, s.created_at, u.name AS cashier_name,
       s.subtotal, s.discount_amount, s.tax_amount, s.total_amount,
       coalesce(li.n, 0)::BIGINT AS item_count, coalesce(li.units, 0)::BIGINT AS units,
       CAST(row_number() OVER (PARTITION BY s.customer_id ORDER BY s.created_at DESC, s.id DESC) AS INTEGER) AS recency
FROM {_SALES} s LEFT JOIN li ON li.sale_id = s.id LEFT JOIN users u ON u.id = s.cashier_id
WHERE s.customer_id IS NOT NULL
"""
