"""Monitoring jobs without a SQL statement, against brute-force versions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from builders import ids, ledger
from conftest import rows_of
from ledgerwatch.config import DIMS, signal_for
from ledgerwatch.functions import local_date, shift_hours
from ledgerwatch.operators import filters, monitoring
from ledgerwatch.config import Config
from ledgerwatch.plans import jobs
from ledgerwatch.plans.pipeline import Pipeline

KEY = ["local_hour_ts", "member_id", *DIMS]


def test_backfill_equals_a_report_run_at_each_cutoff(spark, sf0001):
    cutoffs = [date(2026, 8, 20), date(2026, 9, 25)]
    backfill = jobs.flag_stability_backfill(spark, sf0001, first=cutoffs[0], last=cutoffs[1])
    flagged = 0
    for day in cutoffs:
        run = jobs.pipeline(spark, sf0001, day, signals=(signal_for("earn_points"),))
        # The run at a cutoff sees every delivery, later ones included; flags
        # look only backwards, so its rows before the cutoff carry the flags
        # the cutoff saw.
        want = run.scored.where(F.col("hour_ts") < F.lit(datetime(day.year, day.month, day.day)))
        want = want.select(*KEY, "earn_points_flag")
        got = backfill.where(F.col("as_of_date") == F.lit(day)).select(*KEY, "earn_points_flag")
        g, w = rows_of(got.collect()), rows_of(want.collect())
        assert len(g) == len(w) > 0
        assert g == w
        flagged += sum(r[-1] for r in w)
    assert flagged > 0


def test_backfill_scores_each_different_history_once(spark):
    # One member, active on two days; 30 cutoffs see both, 2 only the second.
    rows = [{"ts": datetime(2024, 1, day, 8 + h), "points": 10 + h * h} for day in (1, 3) for h in range(8)]
    first, last = date(2024, 3, 1), date(2024, 4, 1)
    for busy in (1000, 1):
        p = Pipeline(ledger(spark, rows), ids(spark, []), Config(as_of=first), checkpoint=False, busy=busy)
        out = p.of_histories(lambda rows, **by: monitoring.flag_stability_backfill(rows, first, last, p.cfg, **by))
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("sequence(") < plan.index("Window")  # repeated after scoring, not before
        days = {r["as_of_date"]: r["count"] for r in out.groupBy("as_of_date").count().collect()}
        assert days == {first + timedelta(days=i): 16 if i < 30 else 8 for i in range(32)}


def test_refresh_diff_of_a_run_with_itself_is_empty(spark, sf0001):
    from ledgerwatch.operators import attach, hourly, monitoring

    report = jobs.pipeline(spark, sf0001, flag_attach="own_row").report
    key = list(hourly.HOURLY_KEY)
    compared = [c for c in attach.REPORT_COLUMNS if c not in key and c not in ("local_hour_ts", "local_date")]
    assert monitoring.report_refresh_diff(report, report, key, compared).count() == 0


def test_refresh_diff_lists_exactly_the_added_and_removed_keys(spark, sf0001):
    from ledgerwatch.operators.ledger import as_known_at
    from ledgerwatch.plans.pipeline import Pipeline
    from ledgerwatch.sources import Export

    diff = jobs.report_refresh_diff(spark, sf0001)
    export = Export(spark, sf0001)
    yesterday, today = (
        Pipeline(as_known_at(export.ledger(), day), export.identifications(), Config(as_of=day, flag_attach="own_row")).report
        for day in (datetime(2026, 9, 30), datetime(2026, 10, 1))
    )
    key = ["hour_ts", "member_id", *DIMS]
    added = today.alias("t").join(
        yesterday.alias("y"), [F.col(f"t.{c}").eqNullSafe(F.col(f"y.{c}")) for c in key], "left_anti"
    )
    removed = yesterday.alias("y").join(
        today.alias("t"), [F.col(f"t.{c}").eqNullSafe(F.col(f"y.{c}")) for c in key], "left_anti"
    )
    counts = {r["change"]: r["count"] for r in diff.groupBy("change").count().collect()}
    # Deliveries that arrived on the last day add hours and correct others.
    assert counts.get("added", 0) == added.count() > 0
    assert counts.get("changed", 0) > 0
    assert counts.get("removed", 0) == removed.count() > 0


def test_approx_active_members_close_to_exact(spark, sf0001):
    approx = jobs.approx_daily_active_members(spark, sf0001)
    cfg = jobs.pipeline(spark, sf0001).cfg
    elig = filters.eligible_transactions(jobs.current_ledger(spark, sf0001), cfg)
    day = local_date(shift_hours("ts", cfg.offset_hours)).alias("local_date")
    exact = elig.groupBy(day, "location_id").agg(
        F.count(F.lit(1)).alias("tx"), F.countDistinct("member_id").alias("members")
    )
    got = {(r["local_date"], r["location_id"]): r for r in approx.collect()}
    want = {(r["local_date"], r["location_id"]): r for r in exact.collect()}
    assert want and got.keys() == want.keys()
    for k, r in want.items():
        assert got[k]["transactions"] == r["tx"]
        assert abs(got[k]["active_members"] - r["members"]) <= 0.05 * r["members"]


def test_activity_profile_equals_nearest_rank_on_small_groups(spark, sf0001):
    # Every member has far fewer hours than the sketch's accuracy, so the
    # approximate percentiles must be the exact nearest-rank values.
    from pyspark.sql import Window

    profile = jobs.approx_member_activity_profile(spark, sf0001)
    rows = jobs.pipeline(spark, sf0001).hourly.where(F.col("earn_points").isNotNull())
    w = Window.partitionBy("member_id").orderBy("earn_points")
    ranked = rows.select(
        "member_id",
        "earn_points",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("member_id")).alias("n"),
    )
    exact = ranked.groupBy("member_id").agg(
        F.first("n").cast("long").alias("hours"),
        F.max(F.when(F.col("rn") == F.ceil(F.col("n") * 0.5), F.col("earn_points"))).alias("median_earn_points"),
        F.max(F.when(F.col("rn") == F.ceil(F.col("n") * 0.95), F.col("earn_points"))).alias("p95_earn_points"),
    )
    cols = ["member_id", "hours", "median_earn_points", "p95_earn_points"]
    g, e = rows_of(profile.select(*cols).collect()), rows_of(exact.select(*cols).collect())
    assert len(g) == len(e) > 0
    assert g == e


def test_till_drift_finds_the_till_that_takes_over(spark):
    # Two tills share location 1 about evenly until the last hour; location 2 has one till.
    rows = []
    for hour in range(40):
        when = datetime(2024, 1, 1 + hour // 24, hour % 24)
        first = 500 if hour == 39 else 10 + hour % 2
        rows += [(when, 1, 1, first), (when, 1, 2, 10), (when, 2, 1, first)]
    rows += [(datetime(2024, 1, 3), 3, 1, None), (datetime(2024, 1, 3), 4, 1, 0)]
    tills = spark.createDataFrame(rows, "local_hour_ts timestamp_ntz, location_id int, terminal_id int, earn_count long")
    found = monitoring.location_till_drift(tills, Config()).collect()
    assert len(found) == len(rows)
    assert {(r.local_hour_ts, r.location_id, r.terminal_id) for r in found if r.drift_flag} == {(rows[117][0], 1, 1), (rows[117][0], 1, 2)}
    assert [(r.location_earn_count, r.share, r.drift_flag) for r in found if r.location_id == 3] == [(None, None, 0)]
    assert [(r.location_earn_count, r.share, r.drift_flag) for r in found if r.location_id == 4] == [(0, None, 0)]
