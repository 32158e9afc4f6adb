"""Bucketed running sums, maxima and ranks against plain Python over made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tillpoint.operators.scans import rank_within_groups, running_values


def test_running_values_match_python(spark):
    rng = random.Random(7)
    # Made-up rows: a hot group holding most rows, small groups, nulls in the max input.
    rows = []
    for seq in range(1, 400):
        g = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        rows.append((g, seq, rng.randint(-3, 9), rng.choice([None, seq])))
    df = spark.createDataFrame(rows, "g string, seq long, v long, m long")
    spec = {"s": (F.col("v"), "sum"), "x": (F.col("m"), "max")}
    for inclusive in (False, True):
        got = {(r.g, r.seq): (r.s, r.x) for r in
               running_values(df, ["g"], "seq", spec, inclusive=inclusive, bucket_width=16).collect()}
        acc = defaultdict(lambda: [0, None])
        want = {}
        for g, seq, v, m in sorted(rows, key=lambda r: r[1]):
            before = tuple(acc[g])
            acc[g][0] += v
            if m is not None:
                acc[g][1] = m if acc[g][1] is None else max(acc[g][1], m)
            want[(g, seq)] = tuple(acc[g]) if inclusive else before
        assert got == want


def test_rank_within_groups_matches_sorting(spark):
    rng = random.Random(11)
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    # Made-up purchases: one customer with most rows, ties on time broken by id.
    rows = [(("walk" if rng.random() < 0.7 else rng.choice(["x", "y"])), f"s{i:04d}",
             base + timedelta(minutes=rng.randint(0, 600))) for i in range(300)]
    df = spark.createDataFrame(rows, "c string, id string, ts timestamp")
    got = {r.id: r.rank for r in rank_within_groups(df, ["c"], "ts", "id", bucket_seconds=1800).collect()}
    want = {}
    by = defaultdict(list)
    for c, i, ts in rows:
        by[c].append((ts, i))
    for c, items in by.items():
        for n, (_, i) in enumerate(sorted(items, reverse=True), start=1):
            want[i] = n
    assert got == want
