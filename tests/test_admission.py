"""Ordered admission against a plain sequential walk over the same baskets."""

import random
from collections import Counter, defaultdict

from tillpoint.operators.admission import admit_in_order
from tillpoint.plans import checkout_stages as C
from tillpoint.sources.sinks import stored
from tests.helpers import duck_rows


def sequential(demands, capacity):
    """Walks requests by seq, admitting a basket when all its products fit the remaining stock."""
    baskets = defaultdict(lambda: defaultdict(int))
    seqs = {}
    for rid, seq, res, units in demands:
        baskets[rid][res] += units
        seqs[rid] = seq
    left = dict(capacity)
    out = {}
    for rid in sorted(baskets, key=lambda r: seqs[r]):
        need = baskets[rid]
        if all(u <= left.get(res, 0) for res, u in need.items()):
            for res, u in need.items():
                left[res] = left.get(res, 0) - u
            out[rid] = True
        else:
            out[rid] = False
    return out


def test_small_baskets_with_odd_rows(spark):
    # Made-up baskets: a product on two lines, a product with no capacity row, a basket
    # that fails and must not consume, and a long chain on one product.
    demands = [
        ("r1", 1, "p1", 2), ("r1", 1, "p1", 2), ("r2", 2, "p1", 1),
        ("r3", 3, "p2", 1), ("r4", 4, "px", 1), ("r5", 5, "p1", 5),
        ("r6", 6, "p1", 1), ("r7", 7, "p2", 1), ("r7", 7, "p1", 1),
    ] + [(f"c{i}", 10 + i, "p3", 1 + i % 3) for i in range(40)]
    capacity = [("p1", 6), ("p2", 1), ("p3", 30)]
    d = spark.createDataFrame(demands, "request_id string, seq long, resource string, units long")
    c = spark.createDataFrame(capacity, "resource string, capacity long")
    got = {r.request_id: r.admitted for r in admit_in_order(spark, d, c, bucket_width=4).collect()}
    assert got == sequential(demands, dict(capacity))


def test_decisions_of_many_rounds_come_back_once(spark):
    draw = random.Random(5)
    demands = [(f"r{i}", i, f"p{p}", draw.randint(1, 4)) for i in range(300) for p in draw.sample(range(6), 2)]
    capacity = [(f"p{p}", 90 + 20 * p) for p in range(6)]
    d = spark.createDataFrame(demands, "request_id string, seq long, resource string, units long")
    rows = admit_in_order(spark, d, spark.createDataFrame(capacity, "resource string, capacity long")).collect()
    assert set(Counter(r.request_id for r in rows).values()) == {1}
    assert {r.request_id: r.admitted for r in rows} == sequential(demands, dict(capacity))


def test_stored_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = stored(spark.range(100).mapInArrow(count, "id long"), "numbers")
    assert sorted(r.id for r in rows.collect()) == list(range(100)) and computed.value == 100


def test_stock_admission_matches_sequential_walk(spark, sf001, con001):
    got = {r.request_id: r.admitted for r in C.stock_admission(spark, sf001).collect()}
    lines_sql = (f"WITH {C._LINES_CTE}, {C._PRICED_CTE} SELECT l.request_id, r.seq, l.product_id, l.quantity "
                 f"FROM lines l JOIN {C._REQS} r USING (request_id) "
                 f"WHERE l.request_id NOT IN (SELECT request_id FROM bad)")
    demands = duck_rows(con001, lines_sql)
    capacity = dict(duck_rows(con001, "SELECT product_id, quantity FROM stock_levels"))
    want = sequential(demands, capacity)
    all_ids = {r[0] for r in duck_rows(con001, "SELECT DISTINCT request_id FROM checkout_requests")}
    assert set(got) == all_ids
    for rid in all_ids:
        assert got[rid] == want.get(rid, False), rid
    # Law: admitted demand never exceeds stock.
    used = defaultdict(int)
    for rid, _, res, units in demands:
        if got[rid]:
            used[res] += units
    assert all(used[res] <= capacity.get(res, 0) for res in used)
