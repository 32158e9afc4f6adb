"""Days of requests run one after the other, with a stop in the middle of a commit."""

from datetime import date

import pytest

from tests.helpers import data_dir
from tillpoint.functions.times import utc_day
from tillpoint.plans import store_days
from tillpoint.schemas import ALL_TABLES
from tillpoint.sources.tables import read_table, table_path
from tillpoint.sources.versions import VersionedStore

FIRST, SECOND = date(2026, 4, 4), date(2026, 4, 5)


@pytest.fixture()
def two_days(spark, scratch_dir):
    """The smallest tables, with the back-office requests of two days and the checkouts of the second."""
    location = f"{scratch_dir}/store"
    for name in ALL_TABLES:
        df = read_table(spark, data_dir("sf0.001"), name)
        if name == "admin_requests":
            df = df.filter(utc_day("ts").isin(FIRST, SECOND))
        if name == "checkout_requests":
            df = df.filter(utc_day("ts") == SECOND)
        df.coalesce(1).write.parquet(table_path(location, name))
    return location


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_stopped_run_goes_on_where_it_was_committed(spark, two_days, scratch_dir, monkeypatch):
    whole = rows(store_days.run_store_days(spark, two_days))
    assert {r[0] for r in whole} == {FIRST, SECOND} and all(0 <= r[3] <= r[2] for r in whole)
    orders = [*store_days.BACK_OFFICE, "checkout_batch"]
    units = None
    for r in sorted(whole, key=lambda r: (r[0], orders.index(r[1]))):
        if r[1] not in ("adjust_inventory_batch", "upsert_products_batch", "delete_products_batch", "checkout_batch"):
            assert units in (None, r[4])
        units = r[4]

    store, commit = f"{scratch_dir}/versions", VersionedStore.commit
    first = rows(store_days.run_store_days(spark, two_days, store, last_day=FIRST))
    assert first == [r for r in whole if r[0] == FIRST]

    def interrupted(self, version):
        raise RuntimeError("stopped before the version was complete")

    monkeypatch.setattr(VersionedStore, "commit", interrupted)
    with pytest.raises(RuntimeError):
        store_days.run_store_days(spark, two_days, store)
    assert VersionedStore(spark, store, store_days.REPORT).newest().number == 1
    monkeypatch.setattr(VersionedStore, "commit", commit)
    assert rows(store_days.run_store_days(spark, two_days, store)) == whole
    assert rows(store_days.run_store_days(spark, two_days, store)) == whole


def test_versions_keep_tables_together(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir)
    assert store.newest() is None and store.commits().count() == 0


def test_only_small_tables_are_broadcast_while_days_run(spark, tmp_path, monkeypatch, capsys):
    def joins_by_broadcast() -> bool:
        spark.range(1_000_000).join(spark.range(200_000), "id").explain()  # the smaller side has 1.6 MB
        return "BroadcastHashJoin" in capsys.readouterr().out

    meanwhile = []
    monkeypatch.setattr(store_days, "_run_days", lambda *_: meanwhile.append(joins_by_broadcast()))
    before = joins_by_broadcast()
    store_days.run_store_days(spark, str(tmp_path), str(tmp_path / "store"))
    assert (before, meanwhile, joins_by_broadcast()) == (True, [False], True)
