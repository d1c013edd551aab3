"""Writers replace the whole output of their own run and nothing else."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from conftest import rows_of
from ledgerwatch.plans import jobs
from ledgerwatch.sinks import read_output, split_validated, write_daily_alerts, write_quarantine, write_report


def test_report_rerun_replaces_its_own_as_of_only(spark, sf0001, tmp_path):
    path = str(tmp_path / "report")
    first, second = datetime(2026, 9, 30), datetime(2026, 10, 1)
    earlier = jobs.anomaly_report(spark, sf0001, as_of=first)
    later = jobs.anomaly_report(spark, sf0001, as_of=second)
    write_report(earlier, path, first)
    write_report(later, path, second)
    write_report(later, path, second)
    stored = read_output(spark, path)
    counts = {r["run_date"]: r["count"] for r in stored.groupBy("run_date").count().collect()}
    assert counts == {first.date(): earlier.count(), second.date(): later.count()}
    again = stored.where(F.col("run_date") == F.lit(second.date())).drop("run_date")
    assert rows_of(again.select(*later.columns).collect()) == rows_of(later.collect())


def test_validation_split_keeps_every_delivery_once(spark, sf0001, tmp_path):
    validated = jobs.ledger_validation(spark, sf0001)
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    split_validated(validated, clean, quarantine, date(2026, 10, 1))
    split_validated(validated, clean, quarantine, date(2026, 10, 1))
    accepted = read_output(spark, clean).count()
    rejected = read_output(spark, quarantine).count()
    assert accepted + rejected == validated.count() == jobs.ledger_rows(spark, sf0001).count()
    assert rejected > 0


def test_quarantines_keep_the_last_check_of_each_day(spark, sf0001, tmp_path):
    for job in (jobs.identification_mismatches, jobs.place_validation):
        rejected, path = job(spark, sf0001), str(tmp_path / job.__name__)
        write_quarantine(rejected, path, date(2026, 9, 30))
        write_quarantine(rejected, path, date(2026, 10, 1))
        write_quarantine(rejected.limit(1), path, date(2026, 10, 1))
        counts = {r["run_date"]: r["count"] for r in read_output(spark, path).groupBy("run_date").count().collect()}
        assert counts == {date(2026, 9, 30): rejected.count(), date(2026, 10, 1): 1}


def test_rerun_without_alerts_leaves_none(spark, tmp_path):
    path, day = str(tmp_path / "alerts"), date(2026, 9, 30)
    alerts = spark.createDataFrame([(1, "a"), (2, "b")], "member_id long, flag string")
    write_daily_alerts(alerts, path, day)
    write_daily_alerts(alerts.where("member_id = 1"), path, date(2026, 9, 29))
    write_daily_alerts(alerts.limit(0), path, day)
    assert [tuple(r) for r in read_output(spark, path).collect()] == [(1, "a", date(2026, 9, 29))]
