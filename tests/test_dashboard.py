"""The one-row report against SQL, and the dashboard bundle's role rules."""

from pyspark.sql import functions as F

from tillpoint.plans import dashboard as D
from tillpoint.sources.tables import load_tables
from tests.helpers import assert_same_rows


def test_sales_report_matches_sql(spark, sf001, con001):
    assert_same_rows(D.sales_report_job(spark, sf001), con001, D.SALES_REPORT_SQL)


def test_dashboard_sections_follow_roles(spark, sf001):
    rows = {r.viewer_id: r for r in D.dashboard_snapshot_job(spark, sf001).collect()}
    users = {r.id: r.role for r in load_tables(spark, sf001).users.collect()}
    assert set(rows) == set(users)
    for uid, role in users.items():
        r = rows[uid]
        assert (r.inventory is None) == (role == "cashier")
        assert (r.report is None) == (role == "cashier")
        assert (r.users is None) == (role != "admin")
        assert 0 <= r.recent_sales <= 12


def test_dashboard_bundle_for_one_viewer(spark, sf001):
    tables = load_tables(spark, sf001)
    cashier = tables.users.filter(F.col("role") == "cashier").orderBy("id").first()
    bundle = D.dashboard_snapshot(tables, cashier.id, cashier.role, "2026-03-31T18:00:00Z")
    assert set(bundle) == {"catalog", "customers", "recent_sales", "latest_receipt"}
    own = tables.pos_sales.filter(F.col("cashier_id") == cashier.id).select("id").distinct().count()
    assert bundle["recent_sales"].count() == min(12, own)
    assert bundle["latest_receipt"].count() == (1 if own else 0)
