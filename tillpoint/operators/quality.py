"""Data-quality audits: rules the store database would enforce, and cross-table reconciliations.

Parquet enforces no key, check or reference rule, so these jobs report every row that
breaks one. Each rule is its own small plan (a filter, an aggregate over the key, or an
anti join against the parent keys); the results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, LEDGER_ACTIONS, ROLE_LABELS, STORED_PAYMENT_METHODS, StoreConfig
from tillpoint.functions import money
from tillpoint.schemas import AMOUNT, TABLE_KEYS
from tillpoint.sources.tables import Tables, once_per_key

# Columns the store schema declares nullable; every other column is required.
NULLABLE = {
    "pos_sales": {"customer_id"},
    "sale_items": {"product_id"},
    "payments": {"provider", "provider_reference", "provider_status", "provider_channel", "provider_paid_at",
                 "provider_payload"},
}

# (child table, column, parent table, parent key, nulls allowed)
REFERENCES = (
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

# (table, column, skip nulls): values that must be unique.
UNIQUE_COLUMNS = (
    ("users", "username", False),
    ("products", "barcode", False),
    ("pos_sales", "sale_code", False),
    ("payments", "sale_id", False),
    ("payments", "provider_reference", True),
)


def _violations(rows: DataFrame, table: str, rule: str) -> DataFrame:
    key = TABLE_KEYS[table]
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                       F.col(key).cast("string").alias("row_key"))


def _check_rules(table: str) -> list[tuple[str, F.Column]]:
    """(column, failing condition) pairs of the table's check rules."""
    methods = list(STORED_PAYMENT_METHODS)
    return {
        "users": [("role", ~F.col("role").isin(*ROLE_LABELS))],
        "pos_sales": [("payment_method", ~F.col("payment_method").isin(*methods))],
        "payments": [("method", ~F.col("method").isin(*methods))],
        "stock_ledger": [("action_type", ~F.col("action_type").isin(*LEDGER_ACTIONS))],
        "products": [("price", F.col("price") <= 0)],
        "stock_levels": [("quantity", F.col("quantity") < 0), ("low_stock_threshold", F.col("low_stock_threshold") < 0)],
        "sale_items": [("quantity", F.col("quantity") <= 0)],
    }.get(table, [])


def constraint_audit(tables: Tables) -> DataFrame:
    """(table_name, rule, row_key) for every row breaking a not-null, check, key or reference rule.

    Exact repeated rows count once. row_key is the row's first column; rule names carry
    the column, as in 'foreign_key:sale_items.product_id'.
    """
    raw = tables.as_dict()
    # Key rules need exact copies removed first; row rules and references do not, because
    # the final distinct folds the reports of copies into one.
    frames = {n: df.dropDuplicates() for n, df in raw.items()}
    parts: list[DataFrame] = []
    for name, df in raw.items():
        key = TABLE_KEYS[name]
        # Row-level rules (not-null and checks) of one table in a single pass.
        row_rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{name}.{c}"))
                     for c in df.columns if c not in NULLABLE.get(name, set())]
        row_rules += [F.when(F.coalesce(failed, F.lit(False)), F.lit(f"check:{name}.{c}")) for c, failed in _check_rules(name)]
        broken = df.select(F.col(key).cast("string").alias("row_key"),
                           F.explode(F.array_compact(F.array(*row_rules))).alias("rule"))
        parts.append(broken.select(F.lit(name).alias("table_name"), "rule", "row_key"))
        shared = frames[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(
            (F.col("_n") > 1) & F.col(key).isNotNull())
        parts.append(_violations(shared, name, f"primary_key:{name}.{key}"))
    for name, col, skip_nulls in UNIQUE_COLUMNS:
        df = frames[name]
        values = df.filter(F.col(col).isNotNull()) if skip_nulls else df
        dup = values.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(col)
        parts.append(_violations(values.join(dup, col, "left_semi"), name, f"unique:{name}.{col}"))
    defaults = frames["customers"].filter(F.coalesce(F.col("is_default"), F.lit(False)))
    several = defaults.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    parts.append(_violations(defaults.join(F.broadcast(several), how="left_semi"), "customers",
                             "unique:customers.is_default"))
    for child, col, parent, parent_key, nulls_ok in REFERENCES:
        rows = raw[child].filter(F.col(col).isNotNull()) if nulls_ok else raw[child]
        # Distinct child keys meet the parent keys (hot keys collapse map-side); only the
        # missing keys go back to the child rows.
        keys = raw[parent].select(F.col(parent_key).alias(col)).distinct()
        missing = rows.select(col).distinct().join(keys, col, "left_anti")
        orphans = rows.join(missing, rows[col].eqNullSafe(missing[col]), "left_semi")
        parts.append(_violations(orphans, child, f"foreign_key:{child}.{col}"))
    return reduce(DataFrame.unionByName, parts).distinct()


def duplicate_sale_codes(sales: DataFrame) -> DataFrame:
    """Sale codes carried by two or more distinct sales (case matters)."""
    once = once_per_key(sales.select("id", "sale_code"))
    return (once.groupBy("sale_code").agg(F.count(F.lit(1)).cast("long").alias("sales"))
            .filter(F.col("sales") >= 2))


def payment_reconciliation(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """(sale_id, issue) for sales whose payment is missing, repeated or disagrees, and orphan payments.

    Issues: no_payment, several_payments, method, amount, tender (tendered or change),
    and orphan for payments naming no sale.
    """
    s = once_per_key(sales.select("id", "payment_method", "total_amount", "amount_tendered", "change_due")).select(
        F.col("id").alias("sale_id"), "payment_method", "total_amount",
        F.col("amount_tendered").alias("s_tendered"), F.col("change_due").alias("s_change"))
    p = once_per_key(payments.select("id", "sale_id", "method", "amount", "amount_tendered", "change_due"))
    per_sale = p.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set("method").alias("_methods"),
        F.collect_set("amount").alias("_amounts"),
        F.collect_set(F.struct("amount_tendered", "change_due")).alias("_tenders"))
    joined = s.join(per_sale, "sale_id", "full")
    known = F.col("payment_method").isNotNull()
    has = F.col("_n").isNotNull()
    issues = F.array_compact(F.array(
        F.when(known & ~has, F.lit("no_payment")),
        F.when(known & has & (F.col("_n") > 1), F.lit("several_payments")),
        F.when(known & has & F.exists("_methods", lambda m: ~m.eqNullSafe(F.col("payment_method"))), F.lit("method")),
        F.when(known & has & F.exists("_amounts", lambda a: ~a.eqNullSafe(F.col("total_amount"))), F.lit("amount")),
        F.when(known & has & F.exists("_tenders", lambda t: ~(t["amount_tendered"].eqNullSafe(F.col("s_tendered"))
                                                            & t["change_due"].eqNullSafe(F.col("s_change")))),
               F.lit("tender")),
        F.when(~known & has, F.lit("orphan")),
    ))
    return joined.select("sale_id", F.explode(issues).alias("issue"))


def ledger_sales_reconciliation(sales: DataFrame, items: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sale codes whose units in the sale lines differ from the units their 'sale' ledger rows removed."""
    codes = once_per_key(sales.select("id", "sale_code")).select(F.col("id").alias("sale_id"), "sale_code")
    lines = once_per_key(items.select("id", "sale_id", "product_id", "quantity").filter(F.col("product_id").isNotNull()))
    line_units = lines.join(codes, "sale_id", "inner").groupBy("sale_code").agg(
        F.sum("quantity").cast("long").alias("line_units"))
    prefix = "Sold in "
    moves = once_per_key(ledger.select("id", "action_type", "note", "quantity_change").filter(
        (F.col("action_type") == "sale") & F.col("note").startswith(prefix)))
    ledger_units = moves.groupBy(F.expr(f"substring(note, {len(prefix) + 1})").alias("sale_code")).agg(
        (-F.sum("quantity_change")).cast("long").alias("ledger_units"))
    both = line_units.join(ledger_units, "sale_code", "full").select(
        "sale_code", F.coalesce("line_units", F.lit(0)).cast("long").alias("line_units"),
        F.coalesce("ledger_units", F.lit(0)).cast("long").alias("ledger_units"))
    return both.filter(F.col("line_units") != F.col("ledger_units"))


def sale_totals_audit(sales: DataFrame, items: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales whose stored subtotal, discount, tax or total differ from a recomputation from their lines.

    The recomputation follows the store's rule, each step rounded to cents on doubles.
    Sales without lines are not reported.
    """
    lines = once_per_key(items.select("id", "sale_id", "line_total")).groupBy("sale_id").agg(
        F.sum("line_total").alias("_sum"))
    once = once_per_key(sales.select("id", "subtotal", "discount_rate", "discount_amount", "tax_amount",
                                     "total_amount")).withColumnRenamed("id", "sale_id")
    joined = once.join(lines, "sale_id", "inner")
    sub, discount, _, tax, total = money.sale_totals("_sum", "discount_rate", config.tax_rate).values()
    computed = joined.select("sale_id", F.col("total_amount").alias("stored_total"),
                             "subtotal", "discount_amount", "tax_amount", "total_amount",
                             sub.cast(AMOUNT).alias("c_sub"), discount.cast(AMOUNT).alias("c_disc"),
                             tax.cast(AMOUNT).alias("c_tax"), total.cast(AMOUNT).alias("c_total"))
    differs = ((F.col("subtotal") != F.col("c_sub")) | (F.col("discount_amount") != F.col("c_disc"))
               | (F.col("tax_amount") != F.col("c_tax")) | (F.col("total_amount") != F.col("c_total")))
    return computed.filter(differs).select(
        "sale_id", "stored_total", F.col("c_total").alias("computed_total"), F.col("c_sub").alias("subtotal"),
        F.col("c_disc").alias("discount_amount"), F.col("c_tax").alias("tax_amount"))
