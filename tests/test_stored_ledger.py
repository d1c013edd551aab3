"""The stored ledger after daily loads, repeated and interrupted ones included."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from builders import ledger
from conftest import rows_of
from ledgerwatch import stored_ledger as store
from ledgerwatch.operators.ledger import current_state
from ledgerwatch.plans import jobs


def deliveries(spark):
    """Made-up deliveries of five days: corrections that change a time, a status or nothing, and repeats."""
    pick = random.Random(2)
    rows = []
    for day in range(5):
        for _ in range(40):
            arrived = datetime(2026, 9, 1 + day, pick.randrange(24), pick.randrange(60))
            when = datetime(2026, 9, 1 + pick.randint(0, day), 12)
            rows.append({"id": pick.randint(1, 90), "ts": when, "status": pick.choice((1, 1, 2, None)), "ingested_at": arrived})
    # Deliveries equal in id and arrival are copies.
    once = list({(r["id"], r["ingested_at"]): r for r in rows}.values())
    return ledger(spark, once + once[:20])


def loaded(spark, root, rows, days):
    """The store and its log after loads that end with each of ``days``."""
    for day in days:
        store.load_deliveries(spark, root, rows.where(F.to_date("ingested_at") <= F.lit(day)))
    return rows_of(store.stored_ledger(spark, root).collect()), rows_of(store.load_log(spark, root).collect())


def test_daily_loads_equal_one_load_of_everything(spark, tmp_path):
    rows = deliveries(spark)
    days = [date(2026, 9, d) for d in range(1, 6)]
    at_once = loaded(spark, str(tmp_path / "once"), rows, days[-1:])
    assert at_once[0] == rows_of(current_state(rows).collect())
    assert len(at_once[1]) == 5
    # The third day is loaded twice.
    assert loaded(spark, str(tmp_path / "daily"), rows, days[:3] + days[2:]) == at_once


def test_interrupted_load_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    rows, root = deliveries(spark), str(tmp_path / "store")
    before = loaded(spark, root, rows, [date(2026, 9, 3)])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "_put_in_force", stop)
        store.load_deliveries(spark, root, rows)
    assert loaded(spark, root, rows, []) == before
    assert loaded(spark, root, rows, [date(2026, 9, 5)])[0] == rows_of(current_state(rows).collect())


def test_report_reads_only_its_window(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    jobs.ledger_daily_load(spark, sf0001, root, days=1)
    as_of = datetime(2026, 10, 20)
    first = as_of.date() - timedelta(days=89)
    window = store.stored_ledger(spark, root, first)
    assert window.agg(F.min("ts")).first()[0].date() >= first
    assert store.stored_ledger(spark, root).count() > window.count() > 0
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "ts_date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    report = jobs.stored_anomaly_report(spark, sf0001, root, as_of)
    assert rows_of(report.collect()) == rows_of(jobs.anomaly_report(spark, sf0001, as_of).collect())


def test_unused_parts_are_listed(spark, tmp_path):
    rows, root = deliveries(spark), str(tmp_path / "store")
    loaded(spark, root, rows, [date(2026, 9, 5)])
    assert store.unused_parts(spark, root).count() == 0
    more = ledger(spark, [{"id": 1000, "ts": "2026-09-02 12:00:00", "ingested_at": datetime(2026, 9, 7)}])
    store.load_deliveries(spark, root, more)
    assert [r["ts_date"] for r in store.unused_parts(spark, root).collect()] == [date(2026, 9, 2)]


def test_nothing_delivered(spark, tmp_path):
    root = str(tmp_path / "store")
    assert store.load_deliveries(spark, root, ledger(spark, [{"ts": "2026-09-02 12:00:00"}]).limit(0)).count() == 0
    assert store.stored_ledger(spark, root).count() == 0
