"""Reused receipts, visits to two cities and threshold sweeps, by hand and by brute force."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from builders import EARN, REDEEM, ledger, ts
from ledgerwatch.config import SIGNALS
from ledgerwatch.operators import misuse
from ledgerwatch.plans import jobs


def test_receipts_match_whatever_their_case_and_spacing(spark):
    # Made-up receipt numbers.
    day = "2024-01-02 10:00:00"
    rows = [
        {"ts": day, "reference_no": "ab1| AB1 |x", "points": 5},
        {"ts": "2024-01-03 10:00:00", "reference_no": "\u3000Ab1\t||", "member_id": 2, "location_id": None, "points": None},
        {"ts": day, "reference_no": "x", "type": REDEEM},
        {"ts": day, "reference_no": " | ", "type": EARN},
        {"ts": day, "reference_no": " | ", "type": EARN},
        {"ts": day, "reference_no": None},
    ]
    got = [tuple(r) for r in misuse.reused_receipts(ledger(spark, rows)).collect()]
    assert got == [("AB1", 2, 2, 1, ts(day), ts("2024-01-03 10:00:00"), 5)]


def latest_elsewhere(visits, minutes):
    """Every visit against every other one of its member."""
    found = set()
    for m, t, place, city in visits:
        others = [v for v in visits if v[0] == m and v[1] <= t and v[3].strip().upper() != city.strip().upper()]
        if others:
            _, when, where, name = min(others, key=lambda v: (t - v[1], v[2]))
            if t - when <= timedelta(minutes=minutes):
                found.add((m, t, place, city, when, where, name))
    return found


def test_travel_equals_comparing_all_visits(spark):
    cities = ["Oslo", " oslo", "Bergen", "Bergen ", "Moss"]
    start = ts("2024-01-02 22:00:00")
    visits = set()
    for i in range(400):
        place = i * i % 7 % 5 if i % 3 else 0
        visits.add((i % 3, start + timedelta(minutes=i * 37 % 300), place, cities[place]))
    schema = "member_id long, ts timestamp_ntz, location_id int, city string"
    df = spark.createDataFrame(sorted(visits), schema)
    for minutes in (0, 5, 60, 2000):
        got = [tuple(r) for r in misuse.impossible_travel(df, minutes).collect()]
        assert len(got) == len(set(got)) > 0
        assert set(got) == latest_elsewhere(visits, minutes)


def test_visits_are_in_person(spark, sf0001):
    visits = jobs.impossible_travel(spark, sf0001, max_minutes=600)
    assert visits.count() == visits.select("member_id", "ts", "location_id").distinct().count()


def test_sweep_agrees_with_the_flags_at_each_signals_own_threshold(spark, sf0001):
    sweep = {(r.signal, r.k): r for r in jobs.threshold_sweep(spark, sf0001).collect()}
    assert len(sweep) == 48
    flags = jobs.flags(spark, sf0001)
    names = [s.flag_col for s in SIGNALS]
    rows = flags.agg(*(F.sum(n).alias(n) for n in names)).first()
    members = flags.agg(*(F.count_distinct(F.when(F.col(n) == 1, F.col("member_id"))).alias(n) for n in names)).first()
    for s in SIGNALS:
        own = sweep[s.flag_col.removesuffix("_flag"), s.k]
        assert (own.flagged_rows, own.flagged_members) == (rows[s.flag_col], members[s.flag_col])
        counts = [sweep[own.signal, k].flagged_rows for k in (1.5, 1.75, 2.0, 3.0)]
        assert counts == sorted(counts, reverse=True)
