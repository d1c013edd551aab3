"""Where points went, the nightly feed and the risk of a reversal, on small made-up ledgers."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import functions as F

from builders import EARN, EXPIRE, REDEEM, ledger
from ledgerwatch.alert_feed import alert_feed, last_night, publish_night
from ledgerwatch.config import FLAG_COLUMNS, Config
from ledgerwatch.functions import hour_floor
from ledgerwatch.operators import risk, tracing
from ledgerwatch.operators.hourly import HOURLY_KEY
from ledgerwatch.session import checkpoint_root


def test_every_point_goes_where_a_plain_queue_sends_it(spark, monkeypatch):
    """Also with blocks far smaller than most transactions, debits before credits and shared instants."""
    pick = random.Random(3)
    rows = [
        {
            "id": i,
            "member_id": pick.choice((1, 1, 1, 2, 3)),
            "ts": datetime(2026, 9, 1) + timedelta(minutes=pick.randrange(0, 3000, 7)),
            "type": pick.choice((EARN, EARN, 34, REDEEM, EXPIRE)),
            "terminal_id": pick.choice((1, None)),
            "status": pick.choice((1, 1, 1, 2, None)),
        }
        for i in range(300)
    ]
    for r in rows:
        r["points"] = pick.choice((None, 0, 1, 7, 40, 900)) if r["type"] in (EARN, 34) else -pick.choice((1, 3, 60, 500))
    rows.append({"id": 999, "member_id": 4, "ts": "2026-09-01 10:00:00", "points": 5})

    want = set()
    for member in (1, 2, 3, 4):
        mine = sorted((r for r in rows if r["member_id"] == member and r.get("status", 1) == 1 and r["points"]), key=lambda r: (str(r["ts"]), r["id"]))
        taken = [r["id"] for r in mine if r["points"] < 0 for _ in range(-r["points"])]
        given = [r["id"] for r in mine if r["points"] > 0 for _ in range(r["points"])]
        taken += [None] * max(0, len(given) - len(taken))
        pairs = list(zip(given, taken))
        earns = {r["id"] for r in mine if r.get("type", EARN) == EARN}
        want |= {(member, e, d, pairs.count((e, d))) for e, d in set(pairs) if e in earns}

    current = ledger(spark, rows)
    hours = current.select(hour_floor("ts").alias("hour_ts"), *HOURLY_KEY[1:]).distinct()
    for size in (tracing._POINTS_PER_BLOCK, 50):
        monkeypatch.setattr(tracing, "_POINTS_PER_BLOCK", size)
        found = tracing.trace_points(tracing.points_in_order(current), hours)
        assert sorted(map(str, found.select("member_id", "earn_id", "debit_id", "points").collect())) == sorted(
            f"Row(member_id={m}, earn_id={e}, debit_id={d}, points={n})" for m, e, d, n in want
        )
    assert tracing.trace_points(tracing.points_in_order(current), hours.limit(0)).count() == 0


def test_a_night_publishes_only_changes_and_only_once(spark):
    root = f"{checkpoint_root(spark)}/feed-{uuid4().hex}"
    old, new = datetime(2026, 7, 4, 10), datetime(2026, 9, 20, 10)

    def night(day, flagged):
        """A report whose rows are (hour, location), all with one flag."""
        rows = spark.createDataFrame([(h, 1, place, None, 1) for h, place in flagged], "hour_ts timestamp_ntz, member_id long, location_id int, initiated_by int, terminal_id int")
        report = rows.select("*", *(F.lit(int(f == "redeem_points_flag")).alias(f) for f in FLAG_COLUMNS))
        publish_night(spark, root, report, Config.corrected(as_of=date(2026, 10, day)))
        rows = alert_feed(spark, root).where(F.dayofmonth("run_date") == day)
        return sorted((r["change"], r["hour_ts"], r["location_id"] or 0) for r in rows.collect())

    assert last_night(spark, root) is None and alert_feed(spark, root).count() == 0
    first = [("raised", old, 0), ("raised", new, 0), ("raised", new, 5)]
    assert night(1, [(old, None), (new, None), (new, 5)]) == first
    assert night(1, [(new, 7)]) == first
    # The old hour leaves the 90 days without a row.
    assert night(2, [(new, 5)]) == [("withdrawn", new, 0)]
    assert night(3, [(new, 5)]) == []
    assert last_night(spark, root) == date(2026, 10, 3)
    assert night(4, [(new, None), (new, 5)]) == [("raised", new, 0)]
    assert night(5, []) == [("withdrawn", new, 0), ("withdrawn", new, 5)]


def test_risk_follows_what_was_reversed(spark):
    """Made-up hours of which a third are reversed while fresh, and none later."""
    as_of, pick = datetime(2026, 9, 1), random.Random(5)
    rows = [{"id": i, "member_id": i % 50, "ts": as_of - timedelta(hours=1 + i), "points": pick.randint(1, 90)} for i in range(1200)]
    known = ledger(spark, rows)
    cases = risk.cases(known, known, as_of).cache()
    assert cases.count() == len(rows)
    fresh = {r["ts"]: (as_of - r["ts"]).days < 9 for r in rows}
    hit = spark.createDataFrame([(t, int(f and pick.random() < 1 / 3)) for t, f in fresh.items()], "hour_ts timestamp_ntz, reversed int")
    past = cases.join(hit, "hour_ts").cache()
    scored = risk.reversal_risk(past, cases).collect()
    risks = [r["risk"] for r in scored]
    assert all(0 < x < 1 for x in risks)
    assert all(r["risk_rank"] == 1 + sum(x > r["risk"] for x in risks) for r in scored)
    by_age = {f: [r["risk"] for r in scored if fresh[r["hour_ts"]] == f] for f in (True, False)}
    assert math.isclose(sum(by_age[True]) / len(by_age[True]), 1 / 3, abs_tol=0.08)
    assert sum(by_age[False]) / len(by_age[False]) < 0.02

    # Nothing to tell cases apart by: one risk and one rank for all.
    for few in (past.where("reversed = 0"), past.limit(0)):
        same = risk.reversal_risk(few, cases).select("risk", "risk_rank").distinct().collect()
        assert len(same) == 1 and 0 < same[0]["risk"] < 1 and same[0]["risk_rank"] == 1
    assert risk.reversal_risk(past, cases.limit(0)).count() == 0
