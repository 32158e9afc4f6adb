"""Checkout stage jobs against their SQL statements, and admission against a sequential walk."""

import pytest

from tillpoint.plans import checkout_stages as C
from tillpoint.plans import intake as I
from tests.helpers import assert_same_rows

CASES = [
    (C.normalize_checkout_lines, C.NORMALIZE_CHECKOUT_LINES_SQL),
    (C.price_lines, C.PRICE_LINES_SQL),
    (C.stock_check, C.STOCK_CHECK_SQL),
    (C.resolve_customer, C.RESOLVE_CUSTOMER_SQL),
    (C.settle_tender, C.SETTLE_TENDER_SQL),
    (C.cart_quote, C.CART_QUOTE_SQL),
    (C.dedupe_payments, C.DEDUPE_PAYMENTS_SQL),
    (C.post_sale_stock, C.POST_SALE_STOCK_SQL),
    (I.ingest_gateway_feed, C.INGEST_GATEWAY_FEED_SQL),
    (I.coerce_admin_requests, C.COERCE_ADMIN_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_sql(spark, sf001, con001, job, sql):
    assert_same_rows(job(spark, sf001), con001, sql)
