"""Sums over the report against its rows, and the order of sorted views."""

from __future__ import annotations

from collections import Counter

import pytest

from builders import REDEEM, pipeline
from ledgerwatch.config import FLAG_COLUMNS
from ledgerwatch.operators import attach, review
from ledgerwatch.tables import saved


@pytest.fixture(scope="module")
def crossed(spark):
    """A made-up card used at three places on one till number, once without a
    place, once without a till; a burst in its last hour sets flags at one place."""
    rows = []
    for hour in range(6, 20):
        for place in (1, 2, 3, None):
            points = 10 + hour % 3 if (hour, place) != (19, 2) else 5000
            rows.append({"ts": f"2024-01-05 {hour:02d}:0{place or 0}:00", "location_id": place, "points": points})
        rows.append({"ts": f"2024-01-05 {hour:02d}:30:00", "terminal_id": None, "points": 7})
        rows.append({"ts": f"2024-01-05 {hour:02d}:40:00", "member_id": 2, "type": REDEEM, "points": -hour})
    p = pipeline(spark, rows)
    return p, p.report.collect()


def test_member_sums_equal_those_over_report_rows(crossed):
    p, report = crossed
    assert len(report) > p.scored.count()
    got = {r.member_id: r for r in review.member_summary(p.counted).collect()}
    assert set(got) == {1, 2}
    for member, row in got.items():
        mine = [r for r in report if r.member_id == member]
        for m in review.TOTALLED:
            known = [r[m] for r in mine if r[m] is not None]
            assert row[f"total_{m}"] == (sum(known) if known else None), m
        for f in FLAG_COLUMNS:
            assert row[f"count_{f}"] == sum(r[f] == 1 for r in mine), f
    assert got[1].count_earn_points_flag > 1


def test_other_counts_equal_those_over_report_rows(crossed):
    p, report = crossed
    flagged = Counter(r.location_id for r in report if any(r[f] == 1 for f in FLAG_COLUMNS))
    rows = Counter(r.location_id for r in report)
    got = {r.location_id: (r.report_rows, r.flagged_rows) for r in review.location_flag_rates(p.counted).collect()}
    assert got == {place: (n, flagged[place]) for place, n in rows.items()}

    for r in review.signal_fire_rates(p.counted).collect():
        assert r.rows_scored == sum(x[r.signal] is not None for x in report)
        assert r.rows_flagged == sum(x[r.signal] == 1 for x in report)

    days = {r.local_date: r.report_rows for r in review.daily_flag_counts(p.counted).collect()}
    assert days == Counter(r.local_date for r in report)

    chosen = {r.member_id for r in report if r.earn_points_flag == 1}
    assert {r.member_id for r in review.flagged_members(p.counted, ["earn_points"]).collect()} == chosen == {1}
    assert [r.member_id for r in review.flagged_member_summary(p.counted, ["earn_points"]).collect()] == [1]


def test_sums_build_no_pairs(crossed):
    p, _ = crossed
    # From stored rows, as the pairing of expiries before them gathers some as well.
    counted = attach.with_copies(saved(p.scored))
    plan = review.member_summary(counted)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "collect_list" not in plan


def _first_nulls(*values):
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def test_views_return_rows_in_order(crossed):
    p, _ = crossed
    members = [r.member_id for r in review.member_summary(p.counted).collect()]
    assert members == [1, 2]

    events = review.event_timeline(p.activity_events).collect()
    keys = [(r.member_id, r.ts, _first_nulls(r.location_id, r.initiated_by, r.terminal_id)) for r in events]
    assert keys == sorted(keys) and len(keys) > 50
    newest = [r.ts for r in review.event_timeline(p.activity_events, newest_first=True).collect()]
    assert newest == sorted(newest, reverse=True)

    report = saved(p.report)
    for tasks in (None, 1, 3):
        hours = review.hourly_timeline(report, tasks=tasks).collect()
        keys = [(r.local_hour_ts, r.member_id, _first_nulls(r.location_id, r.initiated_by, r.terminal_id)) for r in hours]
        assert keys == sorted(keys) and len(keys) == report.count()
        newest = [r.local_hour_ts for r in review.hourly_timeline(report, newest_first=True, tasks=tasks).collect()]
        assert newest == sorted(newest, reverse=True) and newest[0] != newest[-1]
