"""Jobs against the independent DuckDB statements on the sample exports."""

from __future__ import annotations

import pytest

from ledgerwatch.plans import jobs
from ledgerwatch.plans.reference_sql import all_statements
from sqlcheck import assert_same_rows

STATEMENTS = all_statements()

# The report chain end to end, then the views that read it, on the larger
# sample; every statement on the smallest one.
CORE = [
    "ledger_current_state",
    "with_id_type",
    "activity_events",
    "merge_expiries",
    "hourly_activity",
    "zscores",
    "flags",
    "anomaly_report",
    "member_summary",
    "rapid_transactions",
]


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_match_sql_on_sf001(spark, sf001, name):
    assert assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, STATEMENTS[name]) > 0


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_every_statement_matches_on_sf0001(spark, sf0001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), sf0001, STATEMENTS[name])


# Nulls in every nullable column, exact copies and repeated keys.
ODD = CORE + ["anomaly_report_corrected", "ledger_validation", "identification_mismatches", "place_validation", "member_risk_ranking"]
ODD += ["ledger_daily_load", "linked_member_groups", "alert_cases", "cold_start_alerts", "alert_backtest", "balance_overdrafts", "tier_peer_outliers", "back_to_back_cards", "silent_locations"]
ODD += ["nightly_alert_feed", "flagged_points_trace"]


@pytest.mark.parametrize("name", ODD)
def test_jobs_match_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, STATEMENTS[name])
