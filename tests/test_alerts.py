"""Cases, cold starts, backtests and linked accounts on small made-up ledgers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from builders import ids, ledger
from ledgerwatch.config import FLAG_COLUMNS, Config
from ledgerwatch.operators import alerts, events, hourly, links
from ledgerwatch.operators.ledger import as_known_at, current_state, standing_at, with_replacements
from ledgerwatch.plans import jobs
from ledgerwatch.plans.pipeline import Pipeline

HOURS = "member_id long, local_date date, local_hour_ts timestamp_ntz, location_id int, earn_points long, redeem_points long"


def test_cases_equal_a_plain_loop(spark):
    """Member 0 is flagged at nearly every hour, like a shared card; the others now and then, also across midnight."""
    pick = random.Random(4)
    start, flagged, want = datetime(2026, 9, 1), [], {}
    for member in range(12):
        run = None
        for hour in range(24 * 14):
            if pick.random() < (0.97 if member == 0 else 0.04):
                at = start + timedelta(hours=hour)
                flagged.append((member, at))
                if run is None or at - run[-1] > timedelta(hours=5):
                    run = want.setdefault((member, at), [])
                run.append(at)
    hourly = spark.createDataFrame([(m, at.date(), at, place, 10, None) for m, at in flagged for place in (1, at.hour, None)], HOURS)
    hours = spark.createDataFrame([(m, at.date(), at) for m, at in flagged], "member_id long, local_date date, local_hour_ts timestamp_ntz")
    hours = hours.select("*", *(F.lit(int(f == "earn_points_flag")).alias(f) for f in FLAG_COLUMNS))
    cases = {(r["member_id"], r["first_hour"]): r for r in alerts.alert_cases(hours, hourly, gap_hours=5).collect()}
    assert cases.keys() == want.keys()
    for key, run in want.items():
        row = cases[key]
        assert (row["last_hour"], row["flagged_hours"], row["signals"]) == (run[-1], len(run), 1)
        assert (row["locations"], row["earn_points"], row["redeem_points"]) == (len({1} | {at.hour for at in run}), 30 * len(run), None)


def test_limits_equal_those_of_sorted_values(spark):
    pick = random.Random(6)
    values = {
        "a": [pick.choice((-3000, 0, 5, 5, 5, 1024, 1023, pick.randint(0, 10**6))) for _ in range(700)],
        "b": [7] * 50,
        "c": list(range(100)),
    }
    rows = spark.createDataFrame([(s, v) for s, vs in values.items() for v in (*vs, None)], "signal string, value long")
    for percent in (1, 50, 99, 100):
        found = dict(alerts.upper_limits(rows, percent).collect())
        assert found == {s: sorted(vs)[-(-len(vs) * percent // 100) - 1] for s, vs in values.items()}


def test_later_deliveries_change_only_what_became_of_alerts(spark):
    as_of = datetime(2026, 9, 1)
    rows = [{"id": i, "ts": datetime(2026, 8, 1 + i, 10), "points": 10 + i % 2} for i in range(20)]
    rows.append({"id": 99, "ts": datetime(2026, 8, 28, 10), "points": 5000})
    later = [dict(r, status=2, ingested_at=datetime(2026, 9, 10)) for r in rows if r["id"] in (3, 99)]
    later.append({"id": 200, "ts": datetime(2026, 8, 29, 10), "ingested_at": datetime(2026, 9, 10)})

    def backtest(deliveries):
        raw, cfg = ledger(spark, deliveries), Config.corrected(as_of=as_of)
        known = Pipeline(as_known_at(raw, as_of), ids(spark, []), cfg, checkpoint=False)
        hours = alerts.hours_with_activity(known.activity, current_state(raw))
        return {r["signal"]: tuple(r)[1:] for r in alerts.alert_backtest(known.report, hours).collect()}

    before, after = backtest(rows), backtest(rows + later)
    assert len(before) == len(after) == 13
    assert before["earn_points"] == (21, 0, 1, 0, 0.0, None)
    assert after["earn_points"] == (21, 2, 1, 1, 1.0, 0.5)
    assert all((after[s][0], after[s][2]) == (before[s][0], before[s][2]) for s in before)
    assert backtest(rows[:0])["any"] == (0, 0, 0, 0, None, None)


def test_groups_equal_a_union_find(spark):
    pick = random.Random(8)
    booked = {i: pick.randint(1, 150) for i in range(200)}
    named = [(i, pick.choice((m, m, pick.randint(1, 150)))) for i, m in booked.items()] + [(10_000, 1)]
    root = {m: m for m in range(1, 151)}
    direct = {m: set() for m in root}

    def top(m):
        while root[m] != m:
            m = root[m]
        return m

    for i, m in named:
        if i in booked and m != booked[i]:
            direct[m].add(booked[i])
            direct[booked[i]].add(m)
            low, high = sorted((top(m), top(booked[i])))
            root[high] = low
    linked = [m for m in root if direct[m]]
    sizes = [top(m) for m in linked]
    want = {(m, top(m), sizes.count(top(m)), len(direct[m])) for m in linked}
    current = ledger(spark, [{"id": i, "member_id": m, "ts": "2026-09-01 10:00:00"} for i, m in booked.items()])
    rows = ids(spark, [(i, m, 1) for i, m in named + named[:50]])
    assert {tuple(r) for r in links.linked_member_groups(current, rows).collect()} == want
    assert links.linked_member_groups(current, rows.limit(0)).count() == 0


def test_one_pass_over_deliveries_serves_every_past_date(spark):
    """Made-up deliveries: copies, a correction of status and member, and one that comes late."""
    first, second, late = (datetime(2026, 9, d, 8) for d in (1, 3, 5))
    rows = [{"id": 1, "ts": first}, {"id": 1, "ts": first}, {"id": 2, "ts": first, "status": None}]
    rows += [{"id": 1, "ts": first, "member_id": 2, "status": 2, "ingested_at": second}] * 2
    rows += [{"id": 3, "ts": first, "ingested_at": late}, {"id": 2, "ts": first, "ingested_at": late}]
    raw = ledger(spark, rows)
    deliveries = with_replacements(raw)
    for as_of, known in (("2026-09-01", 0), ("2026-09-02", 2), (second, 2), ("2026-09-04", 2), ("2026-09-06", 3)):
        standing = sorted(map(str, standing_at(deliveries, as_of).select(*raw.columns).collect()))
        assert standing == sorted(map(str, as_known_at(raw, as_of).select(*raw.columns).collect()))
        assert len(standing) == known


@pytest.mark.parametrize("busy", [[], [1]])
def test_nights_sum_their_transactions_once(spark, monkeypatch, busy):
    """Made-up deliveries: copies, corrections, late ones, missing values, and some that leave the lookback."""
    pick, rows = random.Random(9), []
    for i in range(400):
        at = datetime(2026, 8, 28) + timedelta(minutes=30 * pick.randint(0, 300))
        row = {"id": i, "ts": at, "member_id": pick.choice((1, 1, 2, None)), "type": pick.choice((24, 26, 28)), "points": pick.choice((None, 5, 70))}
        row |= {"location_id": pick.choice((None, 1, 2)), "ingested_at": at + timedelta(hours=pick.choice((0, 0, 30)))}
        rows += [row] * pick.choice((1, 1, 2))
        if i % 5 == 0:
            rows.append(row | {"status": pick.choice((None, 1, 2)), "points": 9, "ingested_at": at + timedelta(hours=pick.choice((0, 20, 60)))})
    raw = ledger(spark, rows).drop("reference_no")
    named = ids(spark, [(i, pick.choice((1, 2)), pick.choice((1, 4))) for i in range(300)])
    cfgs = [Config.corrected(as_of=datetime(2026, 9, d), lookback_days=3) for d in (1, 2, 3, 4)]
    want = [Pipeline(as_known_at(raw, c.as_of_ts), named, c, checkpoint=False, busy=busy).hourly.collect() for c in cfgs]
    passes, all_events = [], events.all_events
    monkeypatch.setattr(events, "all_events", lambda *a: passes.append(1) or all_events(*a))
    monkeypatch.setattr(hourly, "busy_members", lambda *a: busy)
    export = SimpleNamespace(ledger=lambda: raw, identifications=lambda: named)
    found = [run.hourly.collect() for run in jobs._past_runs(export, cfgs)]
    assert [sorted(map(str, rows)) for rows in found] == [sorted(map(str, rows)) for rows in want]
    assert all(want) and len(passes) == 1
