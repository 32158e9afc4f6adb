"""Streaming jobs equal their batch statements, across several files, late rows and restarts."""

import os

from pyspark.sql import functions as F

from tillpoint.sources.tables import read_table
from tillpoint.streaming import sales as S
from tests.helpers import assert_same_rows


def _write_parts(spark, sf001, name, folder, parts):
    df = read_table(spark, sf001, name)
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part-{i}")
        df.filter((F.abs(F.hash(F.col("id"))) % parts) == i).coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.link(os.path.join(out, src), target)
        paths.append(target)
    return paths


def test_daily_revenue_stream_equals_batch_and_survives_restart(spark, sf001, con001, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    os.makedirs(source)
    parts = _write_parts(spark, sf001, "pos_sales", os.path.join(scratch_dir, "stage"), 4)
    work = os.path.join(scratch_dir, "work")
    os.link(parts[0], os.path.join(source, os.path.basename(parts[0])))
    os.link(parts[1], os.path.join(source, os.path.basename(parts[1])))
    S.run_daily_revenue(spark, source, work, max_files_per_trigger=1)
    for p in parts[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    # The first part delivered a second time, after the others: every row arrives twice.
    os.link(parts[0], os.path.join(source, "pos_sales-again-000.parquet"))
    result = S.run_daily_revenue(spark, source, work, max_files_per_trigger=1)
    assert_same_rows(result, con001, S.STREAM_DAILY_REVENUE_SQL)
    again = S.run_daily_revenue(spark, source, work)
    assert_same_rows(again, con001, S.STREAM_DAILY_REVENUE_SQL)


def test_stock_levels_stream_equals_batch(spark, sf001, con001, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    os.makedirs(source)
    for p in _write_parts(spark, sf001, "stock_ledger", os.path.join(scratch_dir, "stage"), 3):
        os.link(p, os.path.join(source, os.path.basename(p)))
    result = S.run_stock_levels(spark, source, read_table(spark, sf001, "stock_levels"),
                                os.path.join(scratch_dir, "work"), max_files_per_trigger=1)
    assert_same_rows(result, con001, S.STREAM_STOCK_LEVELS_SQL)


def test_registered_stream_jobs_read_whole_tables(spark, sf001, con001):
    assert_same_rows(S.stream_daily_revenue(spark, sf001), con001, S.STREAM_DAILY_REVENUE_SQL)
    assert_same_rows(S.stream_stock_levels(spark, sf001), con001, S.STREAM_STOCK_LEVELS_SQL)


def test_checkout_stream_equals_batch_and_skips_repeats(spark, sf001, scratch_dir):
    from tillpoint.plans.checkout_batch import checkout_batch
    from tillpoint.streaming.checkout import run_checkout_stream

    reqs = read_table(spark, sf001, "checkout_requests")
    stage = os.path.join(scratch_dir, "stage")
    source = os.path.join(scratch_dir, "src")
    os.makedirs(source)
    cut = 450
    paths = []
    for i, cond in enumerate([F.col("seq") <= cut, F.col("seq") > cut]):
        out = os.path.join(stage, f"p{i}")
        reqs.filter(cond).coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append(os.path.join(out, src))
    work = os.path.join(scratch_dir, "work")
    os.link(paths[0], os.path.join(source, "checkout_requests-000.parquet"))
    first = run_checkout_stream(spark, source, sf001, work, snapshot_every=2)
    assert first.count() == reqs.filter(F.col("seq") <= cut).select("request_id").distinct().count()
    os.link(paths[1], os.path.join(source, "checkout_requests-001.parquet"))
    # The first file delivered again: its requests must not be processed twice.
    os.link(paths[0], os.path.join(source, "checkout_requests-002.parquet"))
    streamed = {r.request_id: (r.status, r.reason)
                for r in run_checkout_stream(spark, source, sf001, work, max_files_per_trigger=1,
                                             snapshot_every=2).collect()}
    batch = {r.request_id: (r.status, r.reason) for r in checkout_batch(spark, sf001, output=os.path.join(
        scratch_dir, "batch-out")).collect()}
    assert streamed == batch
    # Points carried by the stream equal the batch run's.
    from tillpoint.streaming.checkout import current_customers
    carried = {r.id: r.loyalty_points for r in current_customers(spark, sf001, work).collect()}
    written = {r.id: r.loyalty_points for r in spark.read.parquet(
        os.path.join(scratch_dir, "batch-out", "customers.parquet")).collect()}
    assert carried == written
