"""The store report as one row, and the role-dependent dashboard bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.times import utc_timestamp
from tillpoint.operators import catalog, reports, sales_views
from tillpoint.operators.access import is_cashier
from tillpoint.plans.combine import combine_single_rows
from tillpoint.plans.reporting import DEFAULT_REPORT_TIME
from tillpoint.sources.tables import Tables, load_tables


def sales_report(tables: Tables, as_of, k: int = 8) -> DataFrame:
    """The store's report at `as_of` as one row.

    Period figures come from one conditional aggregate over the sales since the earlier of
    midnight and a week back; stock figures from the stock rows; `top_products` is a top-k
    (no global sort) and `cashiers` lists every seller with sales, largest total first.
    The cashier list holds one entry per staff member who sold, so its size is bounded by
    the staff table.
    """
    period = reports.period_figures(tables.pos_sales, as_of).drop("weekly_count")
    low = reports.low_stock_count(tables.stock_levels)
    value = reports.inventory_value(tables.stock_levels, tables.products)
    later = tables.pos_sales.filter(F.col("created_at") > utc_timestamp(as_of)).select(F.col("id").alias("sale_id"))
    top = reports.product_performance(tables.sale_items.join(later, "sale_id", "left_anti"), k).agg(F.array_sort(
        F.collect_list(F.struct("rank", "product_key", "product_name", "units", "revenue"))).alias("_top"))
    top = top.select(F.transform("_top", lambda x: F.struct(
        x["product_key"].alias("product_key"), x["product_name"].alias("product_name"),
        x["units"].alias("units"), x["revenue"].alias("revenue"))).alias("top_products"))
    sellers = reports.cashier_performance(
        tables.pos_sales.filter(F.col("created_at") <= utc_timestamp(as_of)), tables.users).select(
        (-F.col("total")).alias("_neg_total"), "cashier_id", "name", "transactions", "total")
    cashiers = sellers.agg(F.array_sort(F.collect_list(F.struct("_neg_total", "cashier_id", "name", "transactions",
                                                                  "total"))).alias("_c"))
    cashiers = cashiers.select(F.transform("_c", lambda x: F.struct(
        x["cashier_id"].alias("cashier_id"), x["name"].alias("name"), x["transactions"].alias("transactions"),
        x["total"].alias("total"))).alias("cashiers"))
    row = combine_single_rows([period, low, value, top, cashiers])
    return row.select("daily_revenue", "weekly_revenue", "transactions_today", "average_basket", "low_stock_count",
                      "inventory_value", "top_products", "cashiers")


def dashboard_snapshot(tables: Tables, viewer_id: str, role: str, as_of) -> dict[str, DataFrame]:
    """The dashboard bundle for one staff member, as lazy frames; only the sections used are computed.

    Everyone: catalog, customers, recent sales, latest receipt. Not cashiers: inventory
    and report. Admins: staff list with activity.
    """
    viewer = tables.users.filter(F.col("id") == viewer_id)
    bundle = {
        "catalog": catalog.product_catalog(tables.products, tables.stock_levels),
        "customers": reports.customer_summary(tables.customers, tables.pos_sales),
        "recent_sales": sales_views.recent_sales(tables.pos_sales, tables.users, tables.customers,
                                                 viewers=viewer).drop("viewer_id"),
    }
    newest = sales_views.latest_receipt(tables.pos_sales, viewer).select("sale_id")
    docs = sales_views.receipts(tables.pos_sales, tables.sale_items, tables.customers, tables.users, tables.payments)
    bundle["latest_receipt"] = docs.join(newest, "sale_id", "left_semi")
    if role != "cashier":
        bundle["inventory"] = reports.inventory_status(tables.products, tables.stock_levels, tables.sale_items)
        bundle["report"] = sales_report(tables, as_of)
    if role == "admin":
        bundle["users"] = reports.user_activity(tables.users, tables.pos_sales, tables.stock_ledger)
    return bundle


def dashboard_sections(tables: Tables, as_of, k: int = 12) -> DataFrame:
    """Per staff member: which dashboard sections they get and how many rows each holds.

    The store-wide sections are counted once; the per-viewer ones (recent sales and the
    latest receipt) come from the per-viewer operators, so no bundle is built per user.
    """
    counts = combine_single_rows([
        catalog.product_catalog(tables.products, tables.stock_levels).agg(F.count(F.lit(1)).alias("catalog")),
        tables.customers.agg(F.count(F.lit(1)).alias("customers")),
        tables.products.agg(F.count(F.lit(1)).alias("inventory")),
        tables.users.agg(F.count(F.lit(1)).alias("users")),
    ])
    recent = sales_views.recent_sales(tables.pos_sales, tables.users, tables.customers, k).groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("recent_sales"))
    latest = sales_views.latest_receipt(tables.pos_sales, tables.users).groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("latest_receipt"))
    viewers = tables.users.select(F.col("id").alias("viewer_id"), "role")
    out = viewers.join(recent, "viewer_id", "left").join(latest, "viewer_id", "left").join(
        F.broadcast(counts), how="inner")
    staff = ~is_cashier()
    return out.select(
        "viewer_id", "role", F.col("catalog").cast("long").alias("catalog"),
        F.col("customers").cast("long").alias("customers"),
        F.coalesce("recent_sales", F.lit(0)).cast("long").alias("recent_sales"),
        F.coalesce("latest_receipt", F.lit(0)).cast("long").alias("latest_receipt"),
        F.when(staff, F.col("inventory")).cast("long").alias("inventory"),
        F.when(staff, F.lit(1)).cast("long").alias("report"),
        F.when(F.col("role") == "admin", F.col("users")).cast("long").alias("users"))


def sales_report_job(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """The store's report at `as_of` over the tables under `location`."""
    return sales_report(load_tables(spark, location), as_of)


def dashboard_snapshot_job(spark: SparkSession, location: str, as_of=DEFAULT_REPORT_TIME) -> DataFrame:
    """Dashboard sections and their row counts for every staff member."""
    return dashboard_sections(load_tables(spark, location), as_of)


SALES_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_sales WHERE created_at <= TIMESTAMPTZ '2026-03-31 18:00:00+00'),
p AS (SELECT
  CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'), 0)
       AS DECIMAL(22,2)) AS daily_revenue,
  CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-24 18:00:00+00'), 0)
       AS DECIMAL(22,2)) AS weekly_revenue,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00')::BIGINT AS transactions_today,
  CAST(coalesce(round(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-24 18:00:00+00')
       / nullif(count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-03-24 18:00:00+00'), 0), 2), 0)
       AS DECIMAL(12,2)) AS average_basket
  FROM s),
g AS (SELECT coalesce(product_id, md5(product_name)) AS product_key, product_name, sum(quantity)::BIGINT AS units,
             CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
      FROM (SELECT DISTINCT * FROM sale_items) i
      WHERE sale_id NOT IN (SELECT id FROM pos_sales WHERE created_at > TIMESTAMPTZ '2026-03-31 18:00:00+00')
      GROUP BY 1, 2),
t AS (SELECT * FROM g ORDER BY revenue DESC, product_key, product_name LIMIT 8),
c AS (SELECT x.cashier_id, u.name, count(*)::BIGINT AS transactions, CAST(sum(x.total_amount) AS DECIMAL(22,2)) AS total
      FROM s x JOIN users u ON u.id = x.cashier_id GROUP BY 1, 2)
SELECT p.daily_revenue, p.weekly_revenue, p.transactions_today, p.average_basket,
  (SELECT count(*) FILTER (WHERE quantity <= low_stock_threshold)::BIGINT FROM stock_levels) AS low_stock_count,
  (SELECT CAST(coalesce(sum(pr.price * i.quantity), 0) AS DECIMAL(22,2))
     FROM stock_levels i JOIN products pr ON pr.id = i.product_id) AS inventory_value,
  (SELECT list(struct_pack(product_key := product_key, product_name := product_name, units := units,
                           revenue := revenue) ORDER BY revenue DESC, product_key, product_name) FROM t) AS top_products,
  (SELECT list(struct_pack(cashier_id := cashier_id, name := name, transactions := transactions, total := total)
               ORDER BY total DESC, cashier_id) FROM c) AS cashiers
FROM p
"""
