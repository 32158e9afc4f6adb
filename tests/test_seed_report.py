"""The report over a small seed store whose figures are worked out by hand."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tillpoint import schemas as S
from tillpoint.operators import quality, reports
from tillpoint.plans.dashboard import sales_report
from tillpoint.sources.tables import Tables

AS_OF = "2026-04-01T18:00:00Z"


def _t(*args):
    return datetime(*args, tzinfo=timezone.utc)


def _d(x):
    return Decimal(x)


@pytest.fixture(scope="module")
def seed(spark):
    # Made-up seed store for the test: three staff, four customers, ten products, three sales.
    t0 = _t(2026, 1, 1)
    users = [("u1", "Admin One", "admin1", "admin", t0), ("u2", "Manager Two", "manager2", "manager", t0),
             ("u3", "Cashier Three", "cashier3", "cashier", t0)]
    customers = [("c1", "Walk-in Customer", "", "", "", 0, True, t0), ("c2", "Customer Two", "", "", "", 8, False, t0),
                 ("c3", "Customer Three", "", "", "", 14, False, t0), ("c4", "Customer Four", "", "", "", 4, False, t0)]
    catalog = [("p1", "Coke 500ml", "Beverages", "7.50", 22), ("p2", "Bottled Water", "Beverages", "4.00", 38),
               ("p3", "Biscuit Pack", "Snacks", "12.00", 16), ("p4", "Rice 5kg", "Groceries", "72.50", 9),
               ("p5", "Exercise Book", "Stationery", "6.50", 44), ("p6", "Ball Pen", "Stationery", "3.25", 63),
               ("p7", "USB Flash Drive 16GB", "Electronics", "45.00", 11), ("p8", "Phone Charger", "Electronics",
                                                                            "65.00", 5),
               ("p9", "Bread Loaf", "Bakery", "18.00", 8), ("p10", "Eggs Tray", "Groceries", "22.00", 4)]
    products = [(i, n, c, "Supplier", _d(p), f"1001001001{k + 1:02d}", "", t0)
                for k, (i, n, c, p, _) in enumerate(catalog)]
    stock = [(i, q, 6, t0) for i, _, _, _, q in catalog]
    price = {i: _d(p) for i, _, _, p, _ in catalog}
    names = {i: n for i, n, _, _, _ in catalog}
    sales = [
        ("s1", "SALE-1", "u3", "c2", "20.00", "0", "0.00", "2.50", "22.50", "mobile_money", "22.50", "0.00",
         _t(2026, 3, 30, 10, 30), [("p2", 2), ("p3", 1)]),
        ("s2", "SALE-2", "u2", "c3", "54.75", "5", "2.74", "6.50", "58.51", "card", "58.51", "0.00",
         _t(2026, 4, 1, 9, 10), [("p7", 1), ("p6", 3)]),
        ("s3", "SALE-3", "u3", "c4", "105.00", "10", "10.50", "11.81", "106.31", "cash", "120.00", "13.69",
         _t(2026, 4, 1, 13, 45), [("p9", 2), ("p2", 1), ("p8", 1)]),
    ]
    sale_rows = [(i, code, who, cust, _d(sub), _d(rate), _d(disc), _d("0.125"), _d(tax), _d(total), method,
                  _d(tend), _d(change), ts) for i, code, who, cust, sub, rate, disc, tax, total, method, tend, change,
                 ts, _ in sales]
    item_rows, ledger_rows, pay_rows = [], [], []
    for i, code, who, _, _, _, _, _, total, method, tend, change, ts, lines in sales:
        for n, (pid, q) in enumerate(lines):
            item_rows.append((f"{i}-{n}", i, pid, names[pid], "b", q, price[pid], price[pid] * q))
            ledger_rows.append((f"l-{i}-{n}", pid, who, "sale", -q, f"Sold in {code}", ts))
        pay_rows.append((f"pay-{i}", i, method, _d(total), _d(tend), _d(change), None, None, None, None, None,
                         None, ts))
    ledger_rows.append(("l-restock", "p10", "u2", "restock", 6, "", _t(2026, 3, 31, 11, 20)))
    frames = {
        "users": (users, S.USERS), "customers": (customers, S.CUSTOMERS), "products": (products, S.PRODUCTS),
        "stock_levels": (stock, S.STOCK_LEVELS), "pos_sales": (sale_rows, S.POS_SALES),
        "sale_items": (item_rows, S.SALE_ITEMS), "payments": (pay_rows, S.PAYMENTS),
        "stock_ledger": (ledger_rows, S.STOCK_LEDGER), "user_sessions": ([], S.USER_SESSIONS),
    }
    return Tables(**{n: spark.createDataFrame(rows, schema) for n, (rows, schema) in frames.items()})


def test_seed_report_figures(seed):
    r = sales_report(seed, AS_OF).first()
    assert (r.daily_revenue, r.transactions_today) == (_d("164.82"), 2)
    assert (r.weekly_revenue, r.average_basket) == (_d("187.32"), _d("62.44"))
    assert (r.low_stock_count, r.inventory_value) == (2, _d("2704.25"))
    top = [(p.product_key, p.units, p.revenue) for p in r.top_products]
    assert top == [("p8", 1, _d("65.00")), ("p7", 1, _d("45.00")), ("p9", 2, _d("36.00")), ("p2", 3, _d("12.00")),
                   ("p3", 1, _d("12.00")), ("p6", 3, _d("9.75"))]
    assert [(c.cashier_id, c.transactions, c.total) for c in r.cashiers] == \
        [("u3", 2, _d("128.81")), ("u2", 1, _d("58.51"))]


def test_seed_stock_activity_points_and_totals(seed):
    s = reports.stock_summary(seed.products, seed.stock_levels).first()
    assert (s.products, s.units, s.value) == (10, 220, _d("2704.25"))
    activity = {r.id: (r.sales_count, r.ledger_count) for r in
                reports.user_activity(seed.users, seed.pos_sales, seed.stock_ledger).collect()}
    assert activity == {"u1": (0, 0), "u2": (1, 3), "u3": (2, 5)}
    points = {r.customer_id: r.points_earned for r in reports.accrue_loyalty(seed.pos_sales, seed.customers).collect()}
    assert points == {"c2": 2, "c3": 5, "c4": 10}
    assert quality.sale_totals_audit(seed.pos_sales, seed.sale_items).count() == 0
    assert quality.payment_reconciliation(seed.pos_sales, seed.payments).count() == 0
    assert quality.ledger_sales_reconciliation(seed.pos_sales, seed.sale_items, seed.stock_ledger).count() == 0
