"""History jobs against SQL, plain Python and their laws."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck
from tillpoint.operators import insights
from tillpoint.plans import insights as I
from tillpoint.sources.tables import read_table

CASES = [(I.bought_together, I.BOUGHT_TOGETHER_SQL), (I.month_end_stock, I.MONTH_END_STOCK_SQL),
         (I.customer_segments, I.CUSTOMER_SEGMENTS_SQL), (I.discount_review, I.DISCOUNT_REVIEW_SQL),
         (I.customer_retention, I.CUSTOMER_RETENTION_SQL), (I.stockout_losses, I.STOCKOUT_LOSSES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    loc = data_dir(scale)
    assert_same_rows(job(spark, loc), duck(loc), sql)


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(insights, "_BASKET_PART", 4)
    rows = [(f"{s}{p}", s, f"p{p:02}") for s, n in (("a", 15), ("b", 3), ("c", 1)) for p in range(n)]
    found = insights.bought_together(spark.createDataFrame(rows + rows[:2] + [("x", "d", None)], "id string, sale_id string, product_id string"))
    pairs = {(r.product_a, r.product_b): (r.sales_together, r.sales_a, r.sales_b, r.lift) for r in found.collect()}
    assert len(pairs) == 15 * 14 // 2
    assert pairs["p00", "p01"] == (2, 3, 2, 1.0) and pairs["p13", "p14"] == (1, 1, 1, 3.0)


def test_duplicate_accounts_form_groups_through_chains_and_shared_keys(spark):
    # Made-up accounts: a chain of 60 linked alternately by e-mail and phone, and 200 that share a number.
    chain = [(f"c{i * 7 % 60:02}", f" Mail{i // 2}@x ", f"+233 (0) 20-{(i + 1) // 2:08}") for i in range(60)]
    shared = [(f"s{i:03}", "", "030 000 00 00") for i in range(200)]
    alone = [("z1", "", "12345678"), ("z2", None, "12345678"), ("z3", "own@x", None), ("z4", " ", "")]
    rows = chain + shared + alone
    found = insights.duplicate_customers(spark.createDataFrame(rows, "account_id string, email string, phone string"))
    want = {a: ("c00", 60) for a, *_ in chain} | {a: ("s000", 200) for a, *_ in shared}
    assert {r.account_id: (r.group_id, r.accounts) for r in found.collect()} == want


def test_duplicate_customers_include_requested_accounts(spark, sf001):
    rows = I.duplicate_customers(spark, sf001).collect()
    assert len({r.account_id for r in rows}) == len(rows) > 0
    sizes = {}
    for r in rows:
        sizes.setdefault(r.group_id, []).append(r.account_id)
    assert all(min(ids) == g and len(ids) > 1 for g, ids in sizes.items())
    assert all(r.accounts == len(sizes[r.group_id]) for r in rows)


def test_forecast_beats_a_quarter_of_the_last_28_days(spark, sf001):
    sales, items, products = (read_table(spark, sf001, t).cache() for t in ("pos_sales", "sale_items", "products"))
    lines = items.select("id", "sale_id", "product_id", "quantity").distinct().join(
        sales.select(F.col("id").alias("sale_id"), "created_at").distinct(), "sale_id").toPandas()
    for day in (datetime(2025, 10, 14), datetime(2026, 3, 4)):
        rows = insights.demand_forecast(sales, items, products, day).toPandas()
        assert len(rows) == 4 * products.count() and (rows.units >= 0).all()
        week = (lines.created_at - day).dt.days // 7 + 1
        sold = lines.assign(week=week).groupby(["product_id", "week"]).quantity.sum()
        real = sold.reindex(list(zip(rows.product_id, rows.week)), fill_value=0).to_numpy()
        before = lines[(week > -4) & (week < 1)].groupby("product_id").quantity.sum()
        plain = before.reindex(rows.product_id, fill_value=0).to_numpy() / 4
        assert ((rows.units - real) ** 2).mean() <= ((plain - real) ** 2).mean()
        earlier = insights.demand_forecast(sales.filter(F.col("created_at") < F.lit(day)), items, products, day).toPandas()
        assert abs(earlier.sort_values(["product_id", "week"]).units.to_numpy() - rows.sort_values(["product_id", "week"]).units.to_numpy()).max() < 1e-9


def test_month_ends_follow_the_movements(spark):
    t = datetime(2026, 1, 31, 23, tzinfo=timezone.utc)
    # Made-up movements around a month's end; the stock is known from the middle of them.
    moves = [("m1", "p", -2, t), ("m1", "p", -2, t), ("m2", "p", 5, t + timedelta(hours=1)), ("m3", "p", -1, t + timedelta(days=40)), ("m4", "q", 9, t)]
    ledger = spark.createDataFrame(moves, "id string, product_id string, quantity_change int, created_at timestamp")
    products = spark.createDataFrame([(p, Decimal("2.00")) for p in "pqr"], "id string, price decimal(10,2)")
    levels = spark.createDataFrame([("p", 10, t + timedelta(hours=1))], "product_id string, quantity int, updated_at timestamp")
    rows = insights.month_end_stock(products, levels, ledger).orderBy("product_id", "month").collect()
    assert [(r.product_id, r.month.month, r.units) for r in rows] == [
        ("p", 1, 5), ("p", 2, 10), ("p", 3, 9), ("q", 1, 9), ("q", 2, 9), ("q", 3, 9), ("r", 1, 0), ("r", 2, 0), ("r", 3, 0)]
    assert insights.month_end_stock(products, levels, ledger.limit(0)).collect() == []


def test_outages_are_measured_between_movements(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    hour = lambda n: t + timedelta(hours=n)
    # Made-up movements: p starts with 4, is empty from hour 2 to 5 (a failed correction at 3) and from 8 on.
    moves = [("a", "q", "restock", 1, hour(0)), ("b", "p", "sale", -4, hour(2)), ("b", "p", "sale", -4, hour(2)),
             ("c", "p", "adjust", -1, hour(3)), ("d", "p", "restock", 3, hour(5)), ("e", "p", "sale", -2, hour(8)),
             ("f", "q", "sale", -1, hour(10)), ("g", "q", "restock", 1, hour(10))]
    ledger = spark.createDataFrame(moves, "id string, product_id string, action_type string, quantity_change int, created_at timestamp")
    products = spark.createDataFrame([(p, Decimal("2.00"), c) for p, c in (("p", hour(-9)), ("q", hour(4)), ("r", None), ("late", hour(10)))],
                                     "id string, price decimal(10,2), created_at timestamp")
    levels = spark.createDataFrame([("p", 0, hour(9))], "product_id string, quantity int, updated_at timestamp")
    got = {r.product_id: tuple(r)[1:] for r in insights.stockout_losses(products, levels, ledger).collect()}
    assert got == {"p": (2, 5.0, 6, 6.0, 12.0), "q": (0, 0.0, 1, 0.0, 0.0), "r": (1, 10.0, 0, None, None)}
    assert insights.stockout_losses(products, levels, ledger.limit(0)).collect() == []
