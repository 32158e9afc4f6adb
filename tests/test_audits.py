"""Audit jobs against their SQL statements on the regular and the odd tables."""

import pytest

from tillpoint.plans import audits as A
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (A.constraint_audit, A.CONSTRAINT_AUDIT_SQL),
    (A.duplicate_sale_codes, A.DUPLICATE_SALE_CODES_SQL),
    (A.payment_reconciliation, A.PAYMENT_RECONCILIATION_SQL),
    (A.ledger_sales_reconciliation, A.LEDGER_SALES_RECONCILIATION_SQL),
    (A.sale_totals_audit, A.SALE_TOTALS_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, job, sql, scale):
    loc = data_dir(scale)
    assert_same_rows(job(spark, loc), duck(loc), sql)
