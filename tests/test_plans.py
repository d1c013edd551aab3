"""Physical plan checks: pushdown, no Python, no cartesian product, no
window over a whole member history."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import pipeline
from ledgerwatch.operators.velocity import with_rapid_flag
from ledgerwatch.plans import jobs
from ledgerwatch.plans.pipeline import Pipeline, static_partitioning


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_has_no_cartesian(spark, sf0001):
    plan = plan_of(jobs.anomaly_report(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_filters_reach_a_current_ledger_scan(spark, sf0001, tmp_path):
    # Eligibility and the cutoff judge each id's latest delivery, so over raw
    # deliveries they follow the merge; over a maintained current table they
    # reach the Parquet reader.
    from ledgerwatch.config import Config
    from ledgerwatch.operators import filters
    from ledgerwatch.sources import read_ledger

    path = str(tmp_path / "current.parquet")
    jobs.current_ledger(spark, sf0001).write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    activity = filters.eligible_activity(read_ledger(spark, path), Config(as_of="2026-10-01"))
    plan = activity._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ") :].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(ts" in pushed and "EqualTo(status,1)" in pushed


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.late_arrivals(spark, sf0001))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "reference_no" not in read and "points" not in read


def test_scoring_windows_never_partition_by_member_alone(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.pipeline(spark, sf0001).scored)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    row_windows = [
        m for m in re.findall(r"Window \[(.*?)\], \[([^\]]*)\]", plan) if "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW" in m[0].upper()
        or "unboundedpreceding$(), currentrow$()" in m[0]
    ]
    assert row_windows
    for _, keys in row_windows:
        assert "local_date" in keys or "hour_ts" in keys


def test_scoring_pass_reuses_the_checkpointed_partitioning(spark, sf0001):
    # The hourly rows are checkpointed hash-partitioned by member; where nobody is
    # busy, no history is split, and a scoring pass over them shuffles nothing.
    p = jobs.pipeline(spark, sf0001)
    assert re.findall(r"Exchange (\w+)\(([^)]*)\)", plan_of(p.scored)) == []


def test_scoring_pass_over_split_histories_shuffles_only_day_summaries(spark, sf0001):
    # They are partitioned by member and day, and the per-day summary table is
    # shuffled once by member for the earlier-days window, once back for the join.
    p = jobs.pipeline(spark, sf0001)
    busy = Pipeline(p.ledger, p.ids, p.cfg, busy=[42])
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan_of(busy.zscores))
    assert len(exchanges) == 2, exchanges


def test_offhour_pass_reads_the_cached_rollup_without_a_shuffle(spark, sf0001):
    from ledgerwatch.operators import hourly
    from ledgerwatch.plans.pipeline import static_partitioning

    p = jobs.pipeline(spark, sf0001)
    rollup = hourly.minute_sums(p.merged, p.cfg).repartition("member_id", "local_date")
    with static_partitioning(spark):
        kept = rollup.persist()
        try:
            lines = plan_of(hourly.hours_of_minutes(kept, p.cfg)).splitlines()
        finally:
            kept.unpersist()
    scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "_oh_within_sum" in line]
    assert scans
    assert all("Exchange" not in lines[i - 1] for i in scans)


def test_hourly_rows_merge_and_shuffle_the_ledger_once(spark, sf0001):
    # One shuffle each: deliveries by id, identifications by transaction, and
    # all events, expiries among them, by member and minute.
    with static_partitioning(spark):
        plan = plan_of(jobs.pipeline(spark, sf0001).merged)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3, plan
    assert plan.count("FileScan") == 2 and "ReusedExchange" not in plan


def test_timeline_of_flagged_members_scores_each_history_once(spark, sf0001):
    # The scores that pick the members are kept; reading them needs no running window.
    plan = plan_of(jobs.hourly_timeline(spark, sf0001)).lower()
    assert "window" in plan and "unboundedpreceding$(), currentrow$()" not in plan


def test_timeline_is_sorted_by_as_many_tasks_as_its_rows_need(spark, sf0001, monkeypatch):
    # Adaptive execution would merge rows this few into one task.
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 100)
    timeline = jobs.hourly_timeline(spark, sf0001)
    sizes = [r["count"] for r in timeline.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 5 and max(sizes) < 0.4 * sum(sizes)


def test_busy_hour_of_one_member_spreads_over_tasks(spark):
    """Most transactions are one card's in one hour; no task gets most of them."""
    start = datetime(2024, 1, 10, 12)
    rows = [{"member_id": 1, "ts": start + timedelta(seconds=1.7 * i), "location_id": i % 7} for i in range(2000)]
    rows += [{"member_id": 2 + i, "ts": start - timedelta(hours=i)} for i in range(100)]
    p = pipeline(spark, rows)
    with static_partitioning(spark):
        for frame in (p.activity_events, p.merged, with_rapid_flag(p.activity_events)):
            sizes = [r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) > 1500 and max(sizes) < 0.4 * sum(sizes)
    hours = {(r["member_id"], r["location_id"]): r["earn_count"] for r in p.hourly.where("member_id = 1").collect()}
    assert sum(hours.values()) == 2000 and len(hours) == 7
