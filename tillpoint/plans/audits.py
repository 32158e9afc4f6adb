"""Audit jobs: integrity rules and reconciliations over a folder of store tables, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import quality
from tillpoint.sources.tables import load_tables, read_table


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every row that breaks a rule the store database would enforce."""
    return quality.constraint_audit(load_tables(spark, location))


def duplicate_sale_codes(spark: SparkSession, location: str) -> DataFrame:
    """Sale codes carried by more than one distinct sale."""
    return quality.duplicate_sale_codes(read_table(spark, location, "pos_sales"))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Sales with missing, repeated or disagreeing payments, and orphan payments."""
    return quality.payment_reconciliation(read_table(spark, location, "pos_sales"),
                                          read_table(spark, location, "payments"))


def ledger_sales_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Sale codes whose line units and ledger sale movements disagree."""
    return quality.ledger_sales_reconciliation(read_table(spark, location, "pos_sales"),
                                               read_table(spark, location, "sale_items"),
                                               read_table(spark, location, "stock_ledger"))


def sale_totals_audit(spark: SparkSession, location: str) -> DataFrame:
    """Sales whose stored totals differ from a recomputation from their lines."""
    return quality.sale_totals_audit(read_table(spark, location, "pos_sales"), read_table(spark, location, "sale_items"))


def _r(x: str) -> str:
    return f"(floor((CAST({x} AS DOUBLE) + 2.220446049250313e-16) * 100 + 0.5) / 100)"


DUPLICATE_SALE_CODES_SQL = """
SELECT sale_code, count(DISTINCT id)::BIGINT AS sales FROM pos_sales GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

PAYMENT_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT id, payment_method, total_amount, amount_tendered, change_due FROM pos_sales),
p AS (SELECT DISTINCT id, sale_id, method, amount, amount_tendered, change_due FROM payments),
n AS (SELECT sale_id, count(*) AS n FROM p GROUP BY 1)
SELECT s.id AS sale_id, 'no_payment' AS issue FROM s WHERE s.id NOT IN (SELECT sale_id FROM p)
UNION ALL SELECT sale_id, 'several_payments' FROM n WHERE n > 1 AND sale_id IN (SELECT id FROM s)
UNION ALL SELECT DISTINCT s.id, 'method' FROM s JOIN p ON p.sale_id = s.id WHERE p.method IS DISTINCT FROM s.payment_method
UNION ALL SELECT DISTINCT s.id, 'amount' FROM s JOIN p ON p.sale_id = s.id WHERE p.amount IS DISTINCT FROM s.total_amount
UNION ALL SELECT DISTINCT s.id, 'tender' FROM s JOIN p ON p.sale_id = s.id
  WHERE p.amount_tendered IS DISTINCT FROM s.amount_tendered OR p.change_due IS DISTINCT FROM s.change_due
UNION ALL SELECT DISTINCT sale_id, 'orphan' FROM p WHERE sale_id NOT IN (SELECT id FROM s)
"""

LEDGER_SALES_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT id, sale_code FROM pos_sales),
i AS (SELECT DISTINCT * FROM sale_items),
lu AS (SELECT s.sale_code, sum(i.quantity) AS u FROM i JOIN s ON s.id = i.sale_id
       WHERE i.product_id IS NOT NULL GROUP BY 1),
lg AS (SELECT substr(note, 9) AS sale_code, -sum(quantity_change) AS u FROM (SELECT DISTINCT * FROM stock_ledger) l
       WHERE action_type = 'sale' AND starts_with(note, 'Sold in ') GROUP BY 1)
SELECT coalesce(lu.sale_code, lg.sale_code) AS sale_code, coalesce(lu.u, 0)::BIGINT AS line_units,
       coalesce(lg.u, 0)::BIGINT AS ledger_units
FROM lu FULL OUTER JOIN lg ON lg.sale_code = lu.sale_code
WHERE coalesce(lu.u, 0) <> coalesce(lg.u, 0)
"""

SALE_TOTALS_AUDIT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM pos_sales),
l AS (SELECT sale_id, sum(line_total) AS t FROM (SELECT DISTINCT * FROM sale_items) i GROUP BY 1),
a AS (SELECT s.*, {_r('l.t')} AS c_sub FROM s JOIN l ON l.sale_id = s.id),
b AS (SELECT *, {_r('c_sub * (CAST(discount_rate AS DOUBLE) / 100)')} AS c_disc FROM a),
c AS (SELECT *, {_r('c_sub - c_disc')} AS c_taxable FROM b),
d AS (SELECT *, {_r('c_taxable * 0.125')} AS c_tax FROM c),
e AS (SELECT *, {_r('c_taxable + c_tax')} AS c_total FROM d)
SELECT id AS sale_id, total_amount AS stored_total, CAST(c_total AS DECIMAL(12,2)) AS computed_total,
       CAST(c_sub AS DECIMAL(12,2)) AS subtotal, CAST(c_disc AS DECIMAL(12,2)) AS discount_amount,
       CAST(c_tax AS DECIMAL(12,2)) AS tax_amount
FROM e
WHERE CAST(c_sub AS DECIMAL(12,2)) <> subtotal OR CAST(c_disc AS DECIMAL(12,2)) <> discount_amount
   OR CAST(c_tax AS DECIMAL(12,2)) <> tax_amount OR CAST(c_total AS DECIMAL(12,2)) <> total_amount
"""

_FK = (
    ("pos_sales", "cashier_id", "users", "id", False),
    ("pos_sales", "customer_id", "customers", "id", True),
    ("sale_items", "sale_id", "pos_sales", "id", False),
    ("sale_items", "product_id", "products", "id", True),
    ("payments", "sale_id", "pos_sales", "id", False),
    ("stock_levels", "product_id", "products", "id", False),
    ("stock_ledger", "product_id", "products", "id", False),
    ("stock_ledger", "user_id", "users", "id", False),
    ("user_sessions", "user_id", "users", "id", False),
)
_FIRST = {"stock_levels": "product_id"}
_UNIQUE = (("users", "username", False), ("products", "barcode", False), ("pos_sales", "sale_code", False),
           ("payments", "sale_id", False), ("payments", "provider_reference", True))
_CHECKS = (
    ("users", "role", "role NOT IN ('admin', 'manager', 'cashier')"),
    ("pos_sales", "payment_method", "payment_method NOT IN ('cash', 'mobile_money', 'card', 'split')"),
    ("payments", "method", "method NOT IN ('cash', 'mobile_money', 'card', 'split')"),
    ("stock_ledger", "action_type", "action_type NOT IN ('sale', 'restock', 'adjustment', 'create')"),
    ("products", "price", "price <= 0"),
    ("stock_levels", "quantity", "quantity < 0"),
    ("stock_levels", "low_stock_threshold", "low_stock_threshold < 0"),
    ("sale_items", "quantity", "quantity <= 0"),
)
_TABLES = ("users", "customers", "products", "stock_levels", "pos_sales", "sale_items", "payments",
           "stock_ledger", "user_sessions")


def _audit_sql() -> str:
    parts = []
    for t in _TABLES:
        k = _FIRST.get(t, "id")
        parts.append(f"SELECT '{t}', 'primary_key:{t}.{k}', {k} FROM (SELECT DISTINCT * FROM {t}) x "
                     f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1")
    for t, c, cond in _CHECKS:
        k = _FIRST.get(t, "id")
        parts.append(f"SELECT '{t}', 'check:{t}.{c}', {k} FROM {t} WHERE {cond}")
    for t, c, skip in _UNIQUE:
        where = f"WHERE {c} IS NOT NULL" if skip else ""
        parts.append(f"SELECT '{t}', 'unique:{t}.{c}', id FROM (SELECT DISTINCT * FROM {t}) x "
                     f"WHERE {c} IN (SELECT {c} FROM (SELECT DISTINCT * FROM {t}) y {where} "
                     f"GROUP BY {c} HAVING count(*) > 1)")
    parts.append("SELECT 'customers', 'unique:customers.is_default', id FROM customers WHERE is_default "
                 "AND (SELECT count(*) FROM customers WHERE is_default) > 1")
    for child, col, parent, pk, nulls in _FK:
        k = _FIRST.get(child, "id")
        cond = f"{col} IS NOT NULL AND " if nulls else ""
        parts.append(f"SELECT '{child}', 'foreign_key:{child}.{col}', {k} FROM {child} "
                     f"WHERE {cond}({col} IS NULL OR {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT col0 AS table_name, col1 AS rule, CAST(col2 AS VARCHAR) AS row_key FROM (\n{body}\n) v(col0, col1, col2)"


CONSTRAINT_AUDIT_SQL = _audit_sql()
