"""Report jobs against their SQL statement over the sf0.01 tables."""

import pytest

from tillpoint.plans import reporting as R
from tests.helpers import assert_same_rows

CASES = [
    (R.daily_revenue, R.DAILY_REVENUE_SQL),
    (R.weekly_revenue, R.WEEKLY_REVENUE_SQL),
    (R.transactions_today, R.TRANSACTIONS_TODAY_SQL),
    (R.average_basket, R.AVERAGE_BASKET_SQL),
    (R.low_stock_count, R.LOW_STOCK_COUNT_SQL),
    (R.inventory_value, R.INVENTORY_VALUE_SQL),
    (R.product_performance, R.PRODUCT_PERFORMANCE_SQL),
    (R.cashier_performance, R.CASHIER_PERFORMANCE_SQL),
    (R.customer_summary, R.CUSTOMER_SUMMARY_SQL),
    (R.user_activity, R.USER_ACTIVITY_SQL),
    (R.inventory_status, R.INVENTORY_STATUS_SQL),
    (R.stock_summary, R.STOCK_SUMMARY_SQL),
    (R.role_counts, R.ROLE_COUNTS_SQL),
    (R.daily_sales_history, R.DAILY_SALES_HISTORY_SQL),
    (R.accrue_loyalty, R.ACCRUE_LOYALTY_SQL),
    (R.hourly_sales_profile, R.HOURLY_SALES_PROFILE_SQL),
    (R.category_sales, R.CATEGORY_SALES_SQL),
    (R.stock_cover, R.STOCK_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, con001, job, sql):
    assert_same_rows(job(spark, sf001), con001, sql)
