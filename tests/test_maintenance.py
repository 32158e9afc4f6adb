"""Back-office batch jobs against their SQL statements on the regular and the odd tables."""

import pytest

from tillpoint.plans import maintenance as M
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (M.adjust_inventory_batch, M.ADJUST_INVENTORY_BATCH_SQL),
    (M.upsert_customers_batch, M.UPSERT_CUSTOMERS_BATCH_SQL),
    (M.delete_products_batch, M.DELETE_PRODUCTS_BATCH_SQL),
    (M.delete_customers_batch, M.DELETE_CUSTOMERS_BATCH_SQL),
    (M.delete_users_batch, M.DELETE_USERS_BATCH_SQL),
    (M.sync_identities, M.SYNC_IDENTITIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_batch_matches_sql(spark, job, sql, scale):
    loc = data_dir(scale)
    assert_same_rows(job(spark, loc), duck(loc), sql)
