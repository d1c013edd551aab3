"""Hand-worked cases for each rule of the report, on small made-up ledgers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from builders import EARN, EXPIRE, REDEEM, ledger, pipeline, ts
from conftest import rows_of
from ledgerwatch.config import Config, Guard, Signal
from ledgerwatch.functions import hour_floor, is_off_hours, with_local_time
from ledgerwatch.operators import attach, events, filters, hourly, velocity
from ledgerwatch.operators.hourly import merge_expiries
from ledgerwatch.operators.scoring import with_flags


def hourly_rows(p):
    return p.hourly.orderBy("local_hour_ts", "location_id").collect()


def test_eligibility_drops_unposted_and_other_types(spark):
    p = pipeline(
        spark,
        [
            {"ts": "2024-01-05 10:00:00", "status": 0},
            {"ts": "2024-01-05 10:00:00", "status": None},
            {"ts": "2024-01-05 10:00:00", "type": 30},
        ],
    )
    assert p.activity.count() == 0
    assert p.hourly.count() == 0


def test_cutoff_keeps_whole_first_day_and_future_rows(spark):
    rows = [{"ts": "2024-01-06 23:59:59"}, {"ts": "2024-01-07 00:00:00"}, {"ts": "2024-05-01 00:00:00"}]
    p = pipeline(spark, rows, as_of="2024-04-05 12:00:00")
    kept = sorted(r.ts for r in p.activity.collect())
    assert kept == [ts("2024-01-07 00:00:00"), ts("2024-05-01 00:00:00")]


def test_channels_count_ids_and_points(spark):
    at = "2024-01-05 10:00:00"
    rows = [
        {"id": 1, "ts": at, "points": 10},
        {"id": 2, "ts": at, "points": 20},
        {"id": 3, "ts": at, "points": 30},
        {"id": 4, "ts": at, "points": None},
    ]
    p = pipeline(spark, rows, [(1, 1, 4), (2, 1, 1), (4, 1, 4)])
    (h,) = hourly_rows(p)
    assert (h.earn_count, h.earn_points) == (4, 60)
    assert (h.phone_count, h.phone_points) == (1, 10)
    assert (h.barcode_count, h.barcode_points) == (1, 20)
    assert (h.redeem_count, h.redeem_points) == (0, None)


def test_duplicate_identification_counts_twice(spark):
    p = pipeline(spark, [{"id": 1, "ts": "2024-01-05 10:00:00", "points": 10}], [(1, 1, 1), (1, 1, 4)])
    (h,) = hourly_rows(p)
    assert (h.earn_count, h.earn_points, h.phone_points, h.barcode_points) == (2, 20, 10, 10)


def test_expiry_pairs_by_instant_and_moves_to_event_place(spark):
    at = "2024-01-05 10:00:00"
    rows = [
        {"ts": at, "points": 10, "location_id": 1},
        {"ts": at, "points": -5, "type": REDEEM, "location_id": 1},
        {"ts": at, "points": -7, "type": EXPIRE, "location_id": 2},
    ]
    (h,) = hourly_rows(pipeline(spark, rows))
    assert (h.location_id, h.expired_points, h.expired_count) == (1, -14, 2)
    union = hourly_rows(pipeline(spark, rows, expiry_merge="union"))
    assert len(union) == 2
    assert [(r.location_id, r.expired_points) for r in union] == [(1, None), (2, -7)]


def test_pairing_rows_match_literal_join(spark):
    at = "2024-01-05 10:00:00"
    rows = [
        {"ts": at, "points": 10, "location_id": 1},
        {"ts": at, "points": 3, "location_id": 2},
        {"ts": at, "points": -7, "type": EXPIRE, "location_id": 2},
        {"ts": at, "points": -1, "type": EXPIRE, "location_id": 3},
        {"ts": "2024-01-05 11:00:00", "points": -4, "type": EXPIRE, "location_id": 3},
    ]
    p = pipeline(spark, rows)
    pairs = merge_expiries(events.with_offhour_running(p.activity_events), p.expiry_events)
    assert pairs.count() == 2 * 2 + 1
    literal = pairs.groupBy("location_id").agg(F.sum("earn_points").alias("e"), F.sum("expired_points").alias("x"))
    got = {r.location_id: (r.earn_points, r.expired_points) for r in p.hourly.collect()}
    assert {r.location_id: (r.e, r.x) for r in literal.collect()} == got


@pytest.mark.parametrize("n_expiries", [1, 3])
def test_null_places_are_filled_from_each_expiry_of_the_instant(spark, n_expiries):
    """Each dim by itself: event (null, 1, 3) with expiry (1002, 100, null) gives (1002, 1, 3)."""
    at = "2024-01-10 10:00:00"
    rows = [
        {"ts": at, "location_id": None, "initiated_by": 1, "terminal_id": 3, "points": 10},
        {"ts": at, "location_id": 1005, "initiated_by": 1, "terminal_id": 4, "points": 100},
        {"ts": "2024-01-10 09:00:00", "location_id": None, "initiated_by": 1, "terminal_id": 3},
    ]
    for k in range(n_expiries):
        rows.append({"ts": at, "type": EXPIRE, "points": -7, "location_id": 1002 + k, "initiated_by": 100, "terminal_id": None})
    p = pipeline(spark, rows)
    pairs = merge_expiries(events.with_offhour_running(p.activity_events), p.expiry_events).where(F.col("ts") == ts(at))
    places = {(r.location_id, r.initiated_by, r.terminal_id): (r.earn_points, r.expired_points) for r in pairs.collect()}
    want = {(1002 + k, 1, 3): (10, -7) for k in range(n_expiries)}
    assert places == want | {(1005, 1, 4): (100, -7)}
    hours = {
        (r.hour_ts.hour, r.location_id, r.initiated_by, r.terminal_id): (r.earn_points, r.earn_count, r.expired_points)
        for r in p.hourly.collect()
    }
    want = {(10, 1002 + k, 1, 3): (10, 1, -7) for k in range(n_expiries)}
    want[10, 1005, 1, 4] = (100 * n_expiries, n_expiries, -7 * n_expiries)
    want[9, None, 1, 3] = (10, 1, None)
    assert hours == want


def test_expiry_only_row_has_null_measures_and_zero_flags(spark):
    p = pipeline(spark, [{"ts": "2024-01-05 10:00:00", "points": -7, "type": EXPIRE}])
    (r,) = p.report.collect()
    assert r.expired_points == -7
    assert r.earn_count is None and r.earn_points is None and r.offhour_earn_count is None
    assert all(r[f] == 0 for f in attach.FLAG_COLUMNS)


def test_offhour_earns_sum_running_totals(spark):
    rows = [
        {"ts": "2024-01-05 01:00:00"},
        {"ts": "2024-01-05 01:30:00"},
        {"ts": "2024-01-05 12:00:00", "type": REDEEM, "points": -5},
    ]
    p = pipeline(spark, rows)
    running = events.with_offhour_running(p.activity_events).orderBy("ts").collect()
    assert [r.offhour_earn_running for r in running] == [1, 2, 2]
    assert [r.offhour_earn_count for r in hourly_rows(p)] == [3, 2]
    per_hour = pipeline(spark, rows, offhour_earn="per_hour")
    assert [r.offhour_earn_count for r in hourly_rows(per_hour)] == [2, 0]


def test_offhour_running_crosses_days(spark):
    rows = [
        {"ts": "2024-01-04 23:10:00"},
        {"ts": "2024-01-05 02:00:00"},
        {"ts": "2024-01-06 09:00:00"},
    ]
    p = pipeline(spark, rows)
    running = events.with_offhour_running(p.activity_events).orderBy("ts").collect()
    assert [r.offhour_earn_running for r in running] == [1, 2, 2]
    assert [r.offhour_earn_count for r in hourly_rows(p)] == [1, 2, 2]


def test_equal_timestamps_share_running_value(spark):
    rows = [{"ts": "2024-01-05 01:00:00", "terminal_id": 1}, {"ts": "2024-01-05 01:00:00", "terminal_id": 2}]
    p = pipeline(spark, rows)
    running = events.with_offhour_running(p.activity_events).collect()
    assert [r.offhour_earn_running for r in running] == [2, 2]


def test_off_hours_edges(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-05 22:59:59"),), (ts("2024-01-05 23:00:00"),), (ts("2024-01-05 03:59:59"),), (ts("2024-01-05 04:00:00"),)],
        "ts timestamp_ntz",
    )
    assert [r.o for r in df.select(is_off_hours("ts").alias("o")).collect()] == [False, True, True, False]


def test_local_date_crosses_midnight(spark):
    df = spark.createDataFrame([(ts("2024-01-05 20:59:30"),), (ts("2024-01-05 21:00:00"),)], "ts timestamp_ntz")
    out = with_local_time(df, 3).collect()
    assert [(r.local_hour_ts, r.local_date.isoformat()) for r in out] == [
        (ts("2024-01-05 23:00:00"), "2024-01-05"),
        (ts("2024-01-06 00:00:00"), "2024-01-06"),
    ]


def test_hour_floor_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2024-03-10 02:30:00"),)], "ts timestamp_ntz")
        assert df.select(hour_floor("ts").alias("h")).first().h == ts("2024-03-10 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rapid_counts_whole_clock_hour(spark):
    rows = [
        {"ts": "2024-01-05 10:05:00"},
        {"ts": "2024-01-05 10:20:00", "type": REDEEM, "points": -5},
        {"ts": "2024-01-05 10:50:00", "initiated_by": 100},
    ]
    out = velocity.with_rapid_flag(pipeline(spark, rows).activity_events).orderBy("ts").collect()
    assert [r.rapid_flag for r in out] == [1, 0, 0]


def test_rapid_uses_clock_hours(spark):
    rows = [{"ts": "2024-01-05 10:58:00"}, {"ts": "2024-01-05 10:59:00"}, {"ts": "2024-01-05 11:00:00"}]
    out = velocity.with_rapid_flag(pipeline(spark, rows).activity_events).collect()
    assert [r.rapid_flag for r in out] == [0, 0, 0]


def test_gaps_split_hour_by_previous_hour(spark):
    rows = [{"ts": "2024-01-05 10:59:00"}, {"ts": "2024-01-05 11:01:00"}, {"ts": "2024-01-05 11:30:00"}]
    p = pipeline(spark, rows)
    ev = velocity.with_previous_hour(p.activity_events)
    gaps = velocity.activity_gaps(ev, p.expiry_events, p.cfg).collect()
    got = sorted((r.hour_ts.hour, r.hours_since_previous) for r in gaps)
    assert got == [(10, None), (11, 0), (11, 1)]


def test_previous_hour_crosses_days(spark):
    rows = [{"ts": "2024-01-04 22:10:00"}, {"ts": "2024-01-06 09:00:00"}, {"ts": "2024-01-06 09:05:00"}]
    ev = velocity.with_previous_hour(pipeline(spark, rows).activity_events).orderBy("ts").collect()
    assert [r.previous_hour_ts for r in ev] == [None, ts("2024-01-04 22:00:00"), ts("2024-01-06 09:00:00")]


def _count_series(spark, counts, **options):
    rows = []
    for h, n in enumerate(counts):
        rows += [{"ts": f"2024-01-05 {h + 5:02d}:{m:02d}:00"} for m in range(n)]
    p = pipeline(spark, rows, **options)
    return [r.earn_count_z for r in p.zscores.orderBy("local_hour_ts").collect()]


def test_integer_mean_truncates(spark):
    z = _count_series(spark, [1, 2, 4])
    assert z[0] is None
    assert z[1] == pytest.approx(1.4142, abs=1e-4) and z[2] == pytest.approx(1.3093, abs=1e-4)
    exact = _count_series(spark, [1, 2, 4], mean="exact")
    assert exact[1] == pytest.approx(0.7071, abs=1e-4) and exact[2] == pytest.approx(1.0911, abs=1e-4)


def test_ties_in_an_hour_follow_location_order(spark):
    for order in ((2, 1), (1, 2)):
        rows = [
            {"ts": "2024-01-05 10:00:00", "location_id": loc, "points": 10 if loc == 1 else 20} for loc in order
        ]
        got = {r.location_id: r.earn_points_z for r in pipeline(spark, rows).zscores.collect()}
        assert got[1] is None and got[2] == pytest.approx(0.7071, abs=1e-4)


def _points_series(spark, points, **options):
    rows = [{"ts": f"2024-01-{5 + h // 24:02d} {h % 24:02d}:10:00", "points": p} for h, p in enumerate(points)]
    return pipeline(spark, rows, **options).scored.orderBy("local_hour_ts").collect()


def test_constant_series_has_no_score_or_flag(spark):
    out = _points_series(spark, [5, 5, 5])
    assert all(r.earn_points_z is None and r.earn_points_flag == 0 for r in out)


def test_spike_flags_only_last_hour_after_warm_up(spark):
    out = _points_series(spark, [11, 10, 10, 10, 10, 10, 500])
    assert out[0].earn_points_z is None
    assert [r.earn_points_z for r in out[1:6]] == [0.0] * 5
    assert out[6].earn_points_z == pytest.approx(2.2686, abs=1e-4)
    assert [r.earn_points_flag for r in out] == [0, 0, 0, 0, 0, 0, 1]
    shorter = _points_series(spark, [11, 10, 10, 10, 10, 500])
    assert [r.earn_points_flag for r in shorter] == [0] * 6


def test_spike_across_days_uses_earlier_days(spark):
    # The same spike spread over several local days exercises the per-day merge.
    rows = [{"ts": f"2024-01-{5 + h:02d} 10:10:00", "points": p} for h, p in enumerate([11, 10, 10, 10, 10, 10, 500])]
    out = pipeline(spark, rows).scored.orderBy("local_hour_ts").collect()
    assert out[6].earn_points_z == pytest.approx(2.2686, abs=1e-4)
    assert [r.earn_points_flag for r in out] == [0, 0, 0, 0, 0, 0, 1]


def _z_frame(spark, zs):
    rows = [(1, ts(f"2024-01-{5 + i // 20:02d} {i % 20:02d}:00:00"), z) for i, z in enumerate(zs)]
    df = spark.createDataFrame(rows, "member_id bigint, local_hour_ts timestamp_ntz, s_z double")
    return df.withColumns(
        {"local_date": F.col("local_hour_ts").cast("date"), "location_id": F.lit(1), "initiated_by": F.lit(1), "terminal_id": F.lit(1)}
    )


def test_or_guard_mutes_max_of_one(spark):
    zs = [0.0] * 10 + [1.0]
    for kind, expected in (("flat_or_max", 0), ("flat_and_max", 1), ("flat", 1)):
        sig = Signal("s", 3.0, Guard(kind, 1.0) if kind != "flat" else Guard("flat"))
        out = with_flags(_z_frame(spark, zs), [sig], Config()).orderBy("local_hour_ts").collect()
        assert out[-1].s_flag == expected, kind


def test_exact_threshold_never_flags(spark):
    sig = Signal("s", 1.5, Guard("flat"))
    for tenth in range(1, 41):
        out = with_flags(_z_frame(spark, [0.0, 0.0, 0.0, tenth / 10]), [sig], Config()).collect()
        assert all(r.s_flag == 0 for r in out), tenth


def test_crossed_locations_multiply_report_rows(spark):
    rows = [{"ts": "2024-01-05 10:00:00", "location_id": 1}, {"ts": "2024-01-05 10:10:00", "location_id": 2}]
    assert pipeline(spark, rows).report.count() == 4
    assert pipeline(spark, rows, flag_attach="own_row").report.count() == 2


def test_null_location_takes_sibling_flags(spark):
    rows = [{"ts": "2024-01-05 10:00:00", "location_id": 1}, {"ts": "2024-01-05 10:10:00", "location_id": None}]
    p = pipeline(spark, rows)
    scored = {r.location_id: r.earn_points_flag for r in p.scored.collect()}
    out = p.report.collect()
    assert len(out) == 2 and all(r.earn_points_flag == scored[1] for r in out)


def test_null_terminal_gets_null_flags(spark):
    (r,) = pipeline(spark, [{"ts": "2024-01-05 10:00:00", "terminal_id": None}]).report.collect()
    assert all(r[f] is None for f in attach.FLAG_COLUMNS)


def test_current_state_keeps_latest_delivery(spark):
    rows = [
        {"id": 7, "ts": "2024-01-05 10:00:00", "status": 1, "ingested_at": ts("2024-01-05 10:01:00")},
        {"id": 7, "ts": "2024-01-05 10:00:00", "status": None, "ingested_at": ts("2024-01-06 08:00:00")},
        {"id": 7, "ts": "2024-01-05 10:00:00", "status": 2, "ingested_at": ts("2024-01-05 12:00:00")},
    ]
    from ledgerwatch.operators.ledger import as_known_at, current_state

    (r,) = current_state(ledger(spark, rows)).collect()
    assert r.status is None
    (early,) = as_known_at(ledger(spark, rows), "2024-01-05 13:00:00").collect()
    assert early.status == 2


def test_flagged_filter_needs_every_named_flag(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, None, 1)], "member_id long, earn_points_flag int, earn_count_flag int")
    kept = filters.flagged(df, ["earn_points_flag", "earn_count_flag"]).collect()
    assert [r.member_id for r in kept] == [1]


def test_min_history_matches_samuelson_bound():
    assert [Signal("x", k).min_history for k in (1.5, 1.75, 2.0, 3.0)] == [5, 5, 6, 11]
    assert math.isclose((11 - 1) / math.sqrt(11), 3.015, abs_tol=1e-3)


def test_schema_mismatch_fails(spark, tmp_path):
    from ledgerwatch.sources import SchemaMismatch, read_ledger

    path = os.path.join(str(tmp_path), "bad.parquet")
    spark.createDataFrame([(1, "x")], "id string, member_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_ledger(spark, path)


def test_risk_ranking_counts_distinct_signals_and_shares_ranks(spark):
    from datetime import date, datetime

    from ledgerwatch.operators import review
    from ledgerwatch.operators.attach import REPORT_COLUMNS

    # Made-up report rows: only the columns the ranking reads carry values.
    def row(member, day, hour, **flags):
        values = {c: None for c in REPORT_COLUMNS}
        values.update(member_id=member, local_date=date(2024, 1, day), local_hour_ts=datetime(2024, 1, day, hour))
        values.update({f"{k}_flag": v for k, v in flags.items()})
        return tuple(values[c] for c in REPORT_COLUMNS)

    schema = ", ".join(
        f"{c} {'date' if c == 'local_date' else 'timestamp_ntz' if c.endswith('hour_ts') else 'bigint'}"
        for c in REPORT_COLUMNS
    )
    rows = [
        row(1, 5, 10, earn_points=1, earn_count=1),
        row(1, 6, 11, earn_points=1),
        row(2, 6, 9, redeem_count=1, phone_count=1),
        row(3, 6, 8, earn_points=0),
        row(4, 7, 8, barcode_points=1),
        row(5, 1, 8, earn_points=1, earn_count=1, phone_points=1),
    ]
    report = spark.createDataFrame(rows, schema).selectExpr("*", "1L AS flag_copies")
    got = [tuple(r) for r in review.member_risk_ranking(report, date(2024, 1, 2), date(2024, 1, 7)).collect()]
    assert got == [
        (1, 2, 2, datetime(2024, 1, 6, 11), 1),
        (2, 2, 1, datetime(2024, 1, 6, 9), 1),
        (4, 1, 1, datetime(2024, 1, 7, 8), 3),
    ]


@pytest.mark.parametrize("options", [{}, {"expiry_merge": "union"}, {"expiry_merge": "union", "offhour_earn": "per_hour"}])
def test_events_and_expiries_of_one_pass_give_the_hours_of_separate_passes(spark, options):
    rows = [
        {"ts": "2024-01-10 23:10:00", "points": 5},
        {"ts": "2024-01-10 23:10:00", "points": 7, "location_id": None},
        {"ts": "2024-01-10 23:10:00", "points": -3, "type": EXPIRE, "location_id": 2},
        {"ts": "2024-01-10 23:10:00", "points": -4, "type": EXPIRE, "location_id": 3},
        {"ts": "2024-01-10 23:10:30", "points": -6, "type": REDEEM},
        {"ts": "2024-01-11 08:00:00", "points": -8, "type": EXPIRE},
        {"ts": "2024-01-11 09:00:00", "points": None},
        {"ts": "2024-01-11 09:30:00", "points": -1, "type": EXPIRE, "status": 2},
    ]
    p = pipeline(spark, rows, [(1, 1, 4), (1, 1, 1), (6, 1, 4)], **options)
    apart = hourly.merged_rows(p.activity_events, p.expiry_events, p.cfg)
    want, got = (
        rows_of(hourly.hours_of_minutes(hourly.minute_sums(merged, p.cfg), p.cfg).collect()) for merged in (apart, p.merged)
    )
    assert len(want) > 3 and got == want
