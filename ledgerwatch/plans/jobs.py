"""Runnable jobs over a ledger export folder: ``job(spark, data_dir, ...)``.

Every job reads the export's tables with their declared schemas, builds the
pipeline stages it needs and returns a DataFrame with the columns its
consumers rely on.  Scoring jobs compute and checkpoint their hourly rows first.  Parameters default to the standard reporting run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DIMS, SIGNALS, Config, Guard, Signal, signal_for
from ..functions import ntz_literal
from ..operators import attach, events, filters, hourly, ledger, scoring
from ..session import tune
from ..sources import Export
from ..sources.schemas import LEDGER_COLUMNS
from .defaults import DEFAULT_SIGNALS, REPORT_AS_OF
from .pipeline import Pipeline

AsOf = datetime | date | str | None

EVENT_KEY = list(events.EVENT_KEY)
ACTIVITY_EVENT_COLUMNS = EVENT_KEY + [
    "earn_count",
    "phone_count",
    "barcode_count",
    "earn_points",
    "phone_points",
    "barcode_points",
    "redeem_count",
    "redeem_points",
    "offhour_earn_running",
    "offhour_redeem_count",
    "context_earn_count",
    "context_redeem_count",
]
SCORE_KEY = ["local_hour_ts", "local_date", "member_id", *DIMS]


def _export(spark: SparkSession, data_dir: str) -> Export:
    tune(spark)
    return Export(spark, data_dir)


def _config(as_of: AsOf, **options) -> Config:
    return Config(as_of=as_of if as_of is not None else REPORT_AS_OF, **options)


def pipeline(spark: SparkSession, data_dir: str, as_of: AsOf = None, **options) -> Pipeline:
    """The report pipeline over the current ledger of an export folder."""
    ex = _export(spark, data_dir)
    return Pipeline.from_raw(ex.ledger(), ex.identifications(), _config(as_of, **options))


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current_state(_export(spark, data_dir).ledger())


# Sources and the current ledger ------------------------------------------------


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw ledger delivery as stored, typed as declared."""
    return _export(spark, data_dir).ledger()


def identification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identification row as stored, typed as declared."""
    return _export(spark, data_dir).identifications()


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: its latest delivery."""
    return current_ledger(spark, data_dir)


def ledger_daily_load(spark: SparkSession, data_dir: str, root: str | None = None, days: int = 2) -> DataFrame:
    """Fill a stored ledger, then merge the last ``days`` loads one by one; return the log of all loads.

    With the ``root`` of an existing store, only newer deliveries are merged.
    """
    from datetime import timedelta
    from uuid import uuid4

    from ..session import checkpoint_root
    from ..stored_ledger import load_deliveries

    raw = _export(spark, data_dir).ledger()
    root = root or f"{checkpoint_root(spark)}/stored-ledger-{uuid4().hex}"
    last = raw.agg(F.max("ingested_at")).first()[0]
    for left in range(days if last else 0, 0, -1):
        end = ntz_literal((last - timedelta(days=left - 1)).date())
        load_deliveries(spark, root, raw.where(F.col("ingested_at") < end))
    return load_deliveries(spark, root, raw)


def stored_anomaly_report(spark: SparkSession, data_dir: str, root: str, as_of: AsOf = None) -> DataFrame:
    """The anomaly report from a stored ledger, of which only the lookback's dates are read."""
    from ..stored_ledger import stored_ledger

    cfg = _config(as_of)
    current = stored_ledger(spark, root, cfg.first_date)
    return Pipeline(current, _export(spark, data_dir).identifications(), cfg).report.select(*attach.REPORT_COLUMNS)


# Filters -----------------------------------------------------------------------


def eligible_transactions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Posted earns/redemptions ('activity') and expiries ('expiry') in the lookback."""
    return filters.eligible_transactions(current_ledger(spark, data_dir), _config(as_of))


def lookback_window(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current ledger rows, any status and type, inside the lookback."""
    return filters.lookback(current_ledger(spark, data_dir), _config(as_of))


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ledger rows with hour bucket, local hour and local date."""
    from ..functions import with_local_time

    return with_local_time(current_ledger(spark, data_dir), _config(None).offset_hours)


def off_hours_transactions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Eligible earns and redemptions made in the stored-clock off hours."""
    cfg = _config(as_of)
    activity = filters.eligible_activity(current_ledger(spark, data_dir), cfg)
    return filters.off_hours_only(activity, cfg).select(*LEDGER_COLUMNS)


# Events ------------------------------------------------------------------------


def with_id_type(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Eligible earns/redemptions with each matching identification type."""
    activity = filters.eligible_activity(current_ledger(spark, data_dir), _config(as_of))
    return events.with_id_type(activity, Export(spark, data_dir).identifications())


def _events_with_running(p: Pipeline) -> DataFrame:
    return events.with_offhour_running(p.activity_events)


def activity_events(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Earns and redemptions grouped per instant, member, dims and type."""
    p = pipeline(spark, data_dir, as_of)
    return _events_with_running(p).select(*ACTIVITY_EVENT_COLUMNS)


def expiry_events(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Posted expiries grouped per instant, member and dims."""
    p = pipeline(spark, data_dir, as_of)
    return p.expiry_events.select(*EVENT_KEY, "expired_points", "expired_count")


def offhour_running(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each event's running count of the member's off-hours earn events."""
    p = pipeline(spark, data_dir, as_of)
    return _events_with_running(p).select(*EVENT_KEY, "offhour_earn_running")


def merge_expiries(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Events paired with expiries of the same member and instant."""
    p = pipeline(spark, data_dir, as_of)
    return hourly.merge_expiries(_events_with_running(p), p.expiry_events).select(*hourly.MERGED_COLUMNS)


def merge_expiries_union(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Events and expiries side by side, each expiry at its own place."""
    p = pipeline(spark, data_dir, as_of)
    return hourly.merge_expiries_union(_events_with_running(p), p.expiry_events).select(*hourly.MERGED_COLUMNS)


# Hourly ------------------------------------------------------------------------


def hourly_activity(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Merged activity rolled up per stored hour, member and dims."""
    return pipeline(spark, data_dir, as_of).hourly.select(*hourly.HOURLY_COLUMNS)


def offhour_per_hour(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Off-hours earn transactions per hourly key, each counted once."""
    p = pipeline(spark, data_dir, as_of)
    return hourly.offhour_per_hour(p.activity, p.cfg).select(*hourly.HOURLY_KEY, "offhour_earn_count")


# Scoring -----------------------------------------------------------------------


def running_stats(spark: SparkSession, data_dir: str, as_of: AsOf = None, measure: str = "earn_points") -> DataFrame:
    """Running mean, sample deviation and count of one hourly measure."""
    p = pipeline(spark, data_dir, as_of)
    out = scoring.running_stats(p.hourly, [measure], p.cfg)
    return out.select(
        *hourly.HOURLY_KEY,
        F.col(f"{measure}_running_mean").alias("running_mean"),
        F.col(f"{measure}_running_stddev").alias("running_stddev"),
        F.col(f"{measure}_running_count").alias("running_count"),
    )


def zscores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Twelve z-scores per hourly row, truncated integer running means."""
    p = pipeline(spark, data_dir, as_of)
    return p.zscores.select(*SCORE_KEY, *[s.z_col for s in SIGNALS])


def zscores_exact_mean(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Twelve z-scores per hourly row, exact fractional running means."""
    p = pipeline(spark, data_dir, as_of, mean="exact")
    return p.zscores.select(*SCORE_KEY, *[s.z_col for s in SIGNALS])


def flags(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Twelve 0/1 anomaly flags per hourly row."""
    p = pipeline(spark, data_dir, as_of)
    return p.scored.select(*SCORE_KEY, *[s.flag_col for s in SIGNALS])


def signal(
    spark: SparkSession,
    data_dir: str,
    sig: Signal,
    as_of: AsOf = None,
    names: tuple[str, str] | None = None,
) -> DataFrame:
    """One signal's z-score and flag per hourly row; only that signal is scored."""
    p = pipeline(spark, data_dir, as_of, signals=(sig,))
    z_name, flag_name = names or (sig.z_col, sig.flag_col)
    return p.scored.select(*SCORE_KEY, F.col(sig.z_col).alias(z_name), F.col(sig.flag_col).alias(flag_name))


def signal_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    measure: str = "earn_points",
    absolute: bool = False,
    k: float = 2.0,
    guard: str = "flat",
) -> DataFrame:
    """Z-score and flag of any hourly measure with a caller-given k and guard."""
    sig = Signal(measure, float(k), Guard.parse(guard), absolute=absolute)
    return signal(spark, data_dir, sig, as_of, names=("z", "flag"))


def _builtin(name: str):
    sig = signal_for(name)

    def job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
        return signal(spark, data_dir, sig, as_of)

    job.__name__ = f"flag_{name}"
    job.__doc__ = f"Flag hours of unusual {name.replace('_', ' ')} (k = {sig.k:g}, guard {sig.guard.kind})."
    return job


flag_earn_points = _builtin("earn_points")
flag_redeem_points = _builtin("redeem_points")
flag_earn_count = _builtin("earn_count")
flag_redeem_count = _builtin("redeem_count")
flag_phone_count = _builtin("phone_count")
flag_barcode_count = _builtin("barcode_count")
flag_phone_points = _builtin("phone_points")
flag_barcode_points = _builtin("barcode_points")
flag_offhour_earn_count = _builtin("offhour_earn_count")
flag_offhour_redeem_count = _builtin("offhour_redeem_count")
flag_context_earn_count = _builtin("context_earn_count")
flag_context_redeem_count = _builtin("context_redeem_count")


# Report ------------------------------------------------------------------------


def anomaly_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hourly activity with the twelve flags attached by shared key."""
    return pipeline(spark, data_dir, as_of).report.select(*attach.REPORT_COLUMNS)


def attach_flags(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hourly rows paired with the flags of every located row sharing their key."""
    return anomaly_report(spark, data_dir, as_of)


def attach_flags_own_row(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hourly rows with the flags computed for that same row."""
    return pipeline(spark, data_dir, as_of, flag_attach="own_row").report.select(*attach.REPORT_COLUMNS)


def anomaly_report_corrected(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The report with exact means, per-hour off-hours earns, expiries at their
    own place and flags on their own row: one row per hourly key."""
    ex = _export(spark, data_dir)
    cfg = Config.corrected(as_of=as_of if as_of is not None else REPORT_AS_OF)
    return Pipeline.from_raw(ex.ledger(), ex.identifications(), cfg).report.select(*attach.REPORT_COLUMNS)


def anomaly_report_point_in_time(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The report as it would have been produced at as_of: only deliveries
    ingested by then are seen."""
    ex = _export(spark, data_dir)
    cfg = _config(as_of)
    return Pipeline.known_at(ex.ledger(), ex.identifications(), cfg).report.select(*attach.REPORT_COLUMNS)


# Velocity ----------------------------------------------------------------------


def _shared_events(p: Pipeline) -> DataFrame:
    """Event rows cut from their lineage: read by several branches below."""
    from .pipeline import materialize

    return materialize(p.activity_events) if p.checkpoint else p.activity_events


def previous_hour(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each event with the clock hour of the member's previous event."""
    from ..operators import velocity

    p = pipeline(spark, data_dir, as_of)
    return velocity.with_previous_hour(_shared_events(p)).select(*EVENT_KEY, "previous_hour_ts")


def rapid_transactions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Earn events in clock hours with more than two earn or redeem events."""
    from ..operators import velocity

    p = pipeline(spark, data_dir, as_of)
    return velocity.with_rapid_flag(p.activity_events).select(*EVENT_KEY, "rapid_flag")


def rapid_members(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: rapid earn events, rapid hours, first and last rapid time."""
    from ..operators import velocity

    p = pipeline(spark, data_dir, as_of)
    return velocity.rapid_members(velocity.with_rapid_flag(p.activity_events))


def _gaps(p: Pipeline) -> DataFrame:
    from ..operators import velocity

    ev = velocity.with_previous_hour(_shared_events(p))
    return velocity.activity_gaps(ev, p.expiry_events, p.cfg)


def activity_gaps(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hourly rows split by the previous event's hour, with the gap in hours."""
    return _gaps(pipeline(spark, data_dir, as_of))


def gap_anomalies(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Unusual gaps between a member's activity hours, k = 3, guard flat."""
    from ..operators import velocity
    from .pipeline import materialize

    p = pipeline(spark, data_dir, as_of)
    return velocity.gap_anomalies(materialize(_gaps(p)), p.cfg)


# Review ------------------------------------------------------------------------


def _report(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return pipeline(spark, data_dir, as_of).report


def _counted(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return pipeline(spark, data_dir, as_of).counted


def member_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: report totals, off-hours maxima and flag counts, sorted."""
    from ..operators import review

    return review.member_summary(_counted(spark, data_dir, as_of))


def member_totals(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: totals of report measures, off-hours maxima, context counts."""
    from ..operators import review

    return review.member_totals(_counted(spark, data_dir, as_of))


def member_flag_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: report rows carrying each flag."""
    from ..operators import review

    return review.member_flag_counts(_counted(spark, data_dir, as_of))


def flagged_report(spark: SparkSession, data_dir: str, as_of: AsOf = None, signals=DEFAULT_SIGNALS) -> DataFrame:
    """Report rows on which every named flag is 1."""
    return filters.flagged(_report(spark, data_dir, as_of), signals).select(*attach.REPORT_COLUMNS)


def flagged_members(spark: SparkSession, data_dir: str, as_of: AsOf = None, signals=DEFAULT_SIGNALS) -> DataFrame:
    """Distinct members with a report row flagged on every named signal."""
    from ..operators import review

    return review.flagged_members(_counted(spark, data_dir, as_of), signals)


def flagged_member_summary(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, signals=DEFAULT_SIGNALS
) -> DataFrame:
    """Member summaries of the members flagged on every named signal."""
    from ..operators import review

    return review.flagged_member_summary(_counted(spark, data_dir, as_of), signals)


def _chosen_members(p: Pipeline, members, signals) -> tuple[Pipeline, object]:
    """Narrow the pipeline's inputs to explicit members, or pick the members
    flagged on ``signals`` (computed over the full report)."""
    if members is None:
        from ..operators import review

        return p, review.flagged_members(p.counted, signals)
    ids = sorted({int(m) for m in members})
    narrow = Pipeline(filters.for_members(p.ledger, ids), filters.for_members(p.ids, ids), p.cfg, p.checkpoint)
    return narrow, ids


# Hourly rows that one task pairs with flags or sorts.  They shrink to less than a
# tenth in shuffle files, so adaptive execution, which goes by the size of those,
# would give a task more of them than its memory holds.
ROWS_PER_TASK = 100_000


def _report_of_chosen(spark: SparkSession, data_dir: str, as_of: AsOf, members, signals) -> tuple[DataFrame, int | None]:
    """The report of explicit members, or of those flagged on ``signals`` and the number of tasks for it.

    The scores that tell who is flagged are kept for the report, so that every
    history is scored once."""
    from ..operators import review
    from ..tables import saved

    p = pipeline(spark, data_dir, as_of)
    if members is not None:
        narrow, ids = _chosen_members(p, members, signals)
        return review.narrowed(narrow.report, ids), None
    scored = saved(filters.local_lookback(p.scored, p.cfg).select(*attach.REPORT_COLUMNS))
    chosen = review.flagged_members(attach.with_copies(scored), signals)
    tasks = 1 + scored.count() // ROWS_PER_TASK
    return attach.attach_flags(review.narrowed(scored, chosen).repartition(tasks, *attach.ATTACH_KEYS)), tasks


def member_investigation(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, members=None, signals=DEFAULT_SIGNALS
) -> DataFrame:
    """The report narrowed to some members, values identical to the full report.

    Explicit ids narrow the inputs (every join, grouping and history is within
    one member, so nothing changes); by default the members flagged on
    ``signals`` are investigated."""
    report, _ = _report_of_chosen(spark, data_dir, as_of, members, signals)
    return report.select(*attach.REPORT_COLUMNS)


def event_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    members=None,
    newest_first: bool = False,
    signals=DEFAULT_SIGNALS,
) -> DataFrame:
    """Chosen members' activity events in time order."""
    from ..operators import review

    p, chosen = _chosen_members(pipeline(spark, data_dir, as_of), members, signals)
    return review.event_timeline(review.narrowed(p.activity_events, chosen), newest_first)


def hourly_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    members=None,
    newest_first: bool = False,
    signals=DEFAULT_SIGNALS,
) -> DataFrame:
    """Chosen members' report rows in local-time order."""
    from ..operators import review

    report, tasks = _report_of_chosen(spark, data_dir, as_of, members, signals)
    return review.hourly_timeline(report, newest_first, tasks)


def daily_alerts(spark: SparkSession, data_dir: str, as_of: AsOf = None, day: date | None = None) -> DataFrame:
    """Flagged report rows of one local day (default: the last full local day)."""
    from datetime import timedelta

    from ..operators import review

    p = pipeline(spark, data_dir, as_of)
    if day is None:
        day = (p.cfg.as_of_ts + timedelta(hours=p.cfg.offset_hours)).date() - timedelta(days=1)
    return review.daily_alerts(p.report, day)


def member_risk_ranking(spark: SparkSession, data_dir: str, as_of: AsOf = None, days: int = 7) -> DataFrame:
    """Members flagged in the last ``days`` full local days, ranked by how many
    distinct signals fired for them, for daily triage."""
    from datetime import timedelta

    from ..operators import review

    p = pipeline(spark, data_dir, as_of)
    last_day = (p.cfg.as_of_ts + timedelta(hours=p.cfg.offset_hours)).date() - timedelta(days=1)
    return review.member_risk_ranking(p.counted, last_day - timedelta(days=days - 1), last_day)


def daily_flag_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per local date: report rows and rows carrying each flag."""
    from ..operators import review

    return review.daily_flag_counts(_counted(spark, data_dir, as_of))


def location_flag_rates(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per location: rows, members, flagged rows and their share."""
    from ..operators import review

    return review.location_flag_rates(_counted(spark, data_dir, as_of))


def signal_fire_rates(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """How often each of the twelve flags fires over the report."""
    from ..operators import review

    return review.signal_fire_rates(_counted(spark, data_dir, as_of))


def score_diagnostics(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Earned points: |z| beside |running mean of z| and 1.5 x its deviation."""
    from ..operators import review
    from .pipeline import materialize

    p = pipeline(spark, data_dir, as_of, signals=(signal_for("earn_points"),))
    return review.score_diagnostics(materialize(p.zscores))


def signal_warmup_status(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: z-scores each signal has and how many signals can fire."""
    from ..operators import review

    return review.signal_warmup_status(pipeline(spark, data_dir, as_of).zscores)


def member_activity_baseline(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: current baseline of hourly earned points and earn counts."""
    from ..operators import review

    return review.member_activity_baseline(pipeline(spark, data_dir, as_of).hourly)


def expiry_overlap_instants(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Member-instants with both events and expiries, and the pairs they make."""
    from ..operators import review

    p = pipeline(spark, data_dir, as_of)
    out = review.expiry_overlap_instants(p.activity_events, p.expiry_events)
    return out.select("member_id", "ts", "activity_rows", "expiry_rows", "merged_rows")


def crossed_location_keys(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Flag-join keys shared by several located hourly rows."""
    from ..operators import review

    out = review.crossed_location_keys(pipeline(spark, data_dir, as_of).hourly)
    return out.select("local_hour_ts", "member_id", "initiated_by", "terminal_id", "hourly_rows", "located_rows", "report_rows")


def unflagged_report_rows(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Report rows with null flags, counted by reason."""
    from ..operators import review

    return review.unflagged_report_rows(_counted(spark, data_dir, as_of))


def multi_identified_transactions(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Transactions counted more than once through several identification rows."""
    from ..operators import review

    p = pipeline(spark, data_dir, as_of)
    return review.multi_identified_transactions(events.with_id_type(p.activity, p.ids))


def unidentified_activity(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: eligible earns and redemptions without identification."""
    from ..operators import review

    p = pipeline(spark, data_dir, as_of)
    return review.unidentified_activity(events.with_id_type(p.activity, p.ids, mark_matches=True))


# Validation --------------------------------------------------------------------


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw delivery with the first reason the report cannot use it."""
    from ..operators import validation

    ex = _export(spark, data_dir)
    return validation.ledger_validation(ex.ledger(), ex.transaction_types())


def identification_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identification rows naming no current transaction or another member."""
    from ..operators import validation

    ex = _export(spark, data_dir)
    return validation.identification_mismatches(ex.identifications(), ledger.current_state(ex.ledger()))


def place_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions at unknown or closed places or tills."""
    from ..operators import validation

    ex = _export(spark, data_dir)
    return validation.place_validation(ledger.current_state(ex.ledger()), ex.locations(), ex.terminals())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date and type: deliveries, late deliveries and largest delay."""
    from ..operators import validation

    return validation.late_arrivals(_export(spark, data_dir).ledger())


# Monitoring --------------------------------------------------------------------


def location_activity_daily(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily earned, redeemed and expired totals per location."""
    from ..operators import monitoring

    cfg = _config(as_of)
    elig = filters.eligible_transactions(current_ledger(spark, data_dir), cfg)
    return monitoring.location_activity_daily(elig, cfg.offset_hours)


def location_anomaly_scores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each location's hourly earned points scored against its own history."""
    from ..operators import monitoring

    p = pipeline(spark, data_dir, as_of)
    return monitoring.location_anomaly_scores(p.hourly, p.cfg)


def terminal_anomaly_scores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each till's hourly earn count scored against its own history."""
    from ..operators import monitoring

    p = pipeline(spark, data_dir, as_of)
    return monitoring.terminal_anomaly_scores(p.hourly, p.cfg)


def location_till_drift(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Tills whose share of their location's hourly earn count drifts far from their own history."""
    from ..operators import monitoring

    return monitoring.location_till_drift(terminal_anomaly_scores(spark, data_dir, as_of), _config(as_of))


def approx_daily_active_members(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Approximate distinct active members per local date and location."""
    from ..operators import monitoring

    cfg = _config(as_of)
    elig = filters.eligible_transactions(current_ledger(spark, data_dir), cfg)
    return monitoring.approx_daily_active_members(elig, cfg.offset_hours)


def approx_member_activity_profile(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per member: approximate median and 95th percentile of hourly earned points."""
    from ..operators import monitoring

    return monitoring.approx_member_activity_profile(pipeline(spark, data_dir, as_of).hourly)


def flag_stability_backfill(
    spark: SparkSession, data_dir: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """The earned-points flag of every past hour under each daily cutoff."""
    from ..operators import monitoring

    first = first or date(2026, 7, 5)
    last = last or REPORT_AS_OF.date()
    ex = _export(spark, data_dir)
    cfg = _config(first, signals=(signal_for("earn_points"),))
    # Cutoffs that see different histories each score one, so a task can take fewer transactions.
    p = Pipeline.from_raw(ex.ledger(), ex.identifications(), cfg, busy=100_000)
    return p.of_histories(lambda rows, **by: monitoring.flag_stability_backfill(rows, first, last, p.cfg, **by))


def report_refresh_diff(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hourly rows added, removed or changed between yesterday's and today's run.

    Each run sees the deliveries that had arrived by its own date, so late
    arrivals and corrections of the last day show up.
    Both runs attach each row's own flags, so every hourly key is one row."""
    from datetime import timedelta

    from ..operators import monitoring

    today = _config(as_of).as_of_ts
    yesterday = today - timedelta(days=1)
    ex = _export(spark, data_dir)
    runs = [p.report for p in _past_runs(ex, [_config(d, flag_attach="own_row") for d in (yesterday, today)])]
    key = list(hourly.HOURLY_KEY)
    compared = [c for c in attach.REPORT_COLUMNS if c not in key and c not in ("local_hour_ts", "local_date")]
    return monitoring.report_refresh_diff(runs[0], runs[1], key, compared)


def _past_runs(ex: Export, cfgs: Sequence[Config]) -> Iterator[Pipeline]:
    """One pipeline per configuration, earliest first, each seeing the deliveries that had arrived by its ``as_of``.

    Deliveries are ordered and matched to their identifications once for all runs.
    Where hourly rows are plain sums, they are summed once as well, apart by the
    runs that see them, and each run adds up those that it sees.
    """
    from ..tables import saved
    from .pipeline import materialize

    raw = ledger.scorable(ex.ledger())
    busy = hourly.busy_members(raw)
    posted = filters.lookback(filters.posted(ledger.with_replacements(raw)), cfgs[0])
    deliveries = saved(events.with_id_counts(posted, ex.identifications()))
    summed = None
    if len(cfgs) > 1 and all(hourly.additive(cfg) for cfg in cfgs):
        by_run = ledger.by_run(deliveries, [cfg.as_of_ts for cfg in cfgs])
        summed = Pipeline(by_run, ex.identifications(), cfgs[0], busy=busy, apart=("ingested_at", "replaced_at")).history
    for cfg in cfgs:
        run = Pipeline(ledger.standing_at(deliveries, cfg.as_of_ts), ex.identifications(), cfg, busy=busy)
        if summed is not None:
            run.history = materialize(hourly.hours_standing_at(summed, cfg))
        yield run


# Alerts ------------------------------------------------------------------------


def alert_cases(spark: SparkSession, data_dir: str, as_of: AsOf = None, gap_hours: int = 24) -> DataFrame:
    """Each member's flagged hours joined into cases, for investigators to work through."""
    from ..operators import alerts
    from ..tables import saved

    p = pipeline(spark, data_dir, as_of)
    return alerts.alert_cases(saved(alerts.flagged_hours(p.counted)), p.hourly, gap_hours)


def cold_start_alerts(spark: SparkSession, data_dir: str, as_of: AsOf = None, percent: int = 99) -> DataFrame:
    """Extreme hours of members whose own history is too short for the points signals, judged against all members."""
    from ..operators import alerts
    from ..tables import saved

    p = pipeline(spark, data_dir, as_of, signals=(signal_for("earn_points"), signal_for("redeem_points")))
    return alerts.cold_start_alerts(saved(alerts.signal_values(p.zscores, p.cfg.signals)), percent)


def alert_backtest(spark: SparkSession, data_dir: str, as_of: AsOf = datetime(2026, 9, 1)) -> DataFrame:
    """Per signal: how often hours flagged at a past date held transactions that were reversed afterwards."""
    from ..operators import alerts

    ex = _export(spark, data_dir)
    raw, cfg = ledger.scorable(ex.ledger()), Config.corrected(as_of=as_of)
    known = Pipeline.known_at(raw, ex.identifications(), cfg)
    outcome = ledger.current_state(raw.select("id", "ingested_at", "status"))
    return alerts.alert_backtest(known.report, alerts.hours_with_activity(known.activity, outcome))


def nightly_alert_feed(
    spark: SparkSession, data_dir: str, last_run: date | None = None, nights: int = 7, root: str | None = None
) -> DataFrame:
    """Alerts raised and withdrawn by each night's run, on what was known then; returns the last ``nights``.

    With the ``root`` of an existing feed, only nights after its last one are run.
    """
    from datetime import timedelta
    from uuid import uuid4

    from ..alert_feed import alert_feed, last_night, publish_night
    from ..session import checkpoint_root

    ex = _export(spark, data_dir)
    last_run = last_run or REPORT_AS_OF.date()
    first = last_run - timedelta(days=nights - 1)
    root = root or f"{checkpoint_root(spark)}/alert-feed-{uuid4().hex}"
    published = last_night(spark, root)
    night = published + timedelta(days=1) if published else first
    cfgs = [Config.corrected(as_of=night + timedelta(days=i)) for i in range((last_run - night).days + 1)]
    for known in _past_runs(ex, cfgs) if cfgs else ():
        publish_night(spark, root, known.report, known.cfg)
    return alert_feed(spark, root).where(F.col("run_date").between(F.lit(first), F.lit(last_run)))


def flagged_points_trace(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Which transactions spent the points earned in flagged hours, and what can still be blocked."""
    from ..operators import tracing
    from ..tables import saved

    ex = _export(spark, data_dir)
    cfg = Config.corrected(as_of=as_of if as_of is not None else REPORT_AS_OF, signals=(signal_for("earn_points"),))
    current = saved(ledger.current_state(ledger.scorable(ex.ledger())))
    scored = filters.local_lookback(Pipeline(current, ex.identifications(), cfg).scored, cfg)
    flagged = scored.where("earn_points_flag = 1").select(*hourly.HOURLY_KEY)
    return tracing.trace_points(saved(tracing.points_in_order(current)), flagged)


def reversal_risk(spark: SparkSession, data_dir: str, as_of: AsOf = datetime(2026, 9, 1), days_before: int = 30) -> DataFrame:
    """How likely each hour of activity is to be reversed, learned from what became of those known ``days_before`` earlier."""
    from datetime import timedelta

    from ..operators import alerts, risk
    from ..tables import saved

    raw = ledger.scorable(_export(spark, data_dir).ledger())
    now = _config(as_of)
    past = _config(now.as_of_ts - timedelta(days=days_before))
    known_now, known_then = (saved(ledger.as_known_at(raw, cfg.as_of_ts)) for cfg in (now, past))
    activity_then = filters.eligible_activity(known_then, past)
    outcome = alerts.hours_with_activity(activity_then, known_now).alias("o")
    then = risk.cases(activity_then, known_then, past.as_of_ts).alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}")) for c in hourly.HOURLY_KEY]
    learned = saved(then.join(outcome, same).select("t.*", "reversed"))
    return risk.reversal_risk(learned, saved(risk.cases(filters.eligible_activity(known_now, now), known_now, now.as_of_ts)))


def tier_peer_outliers(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Members whose usual activity lies far above that of their tier, which their own baseline can't show."""
    from ..operators import peers

    ex = _export(spark, data_dir)
    cfg = Config.corrected(as_of=as_of if as_of is not None else REPORT_AS_OF)
    return peers.tier_peer_outliers(Pipeline.from_raw(ex.ledger(), ex.identifications(), cfg).hourly, ex.members(), cfg)


# Misuse and tuning -------------------------------------------------------------


def back_to_back_cards(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, max_minutes: int = 5, min_days: int = 2
) -> DataFrame:
    """Pairs of accounts served one right after the other at the same till on several days."""
    from ..operators import tills

    cfg = _config(as_of)
    activity = filters.eligible_activity(ledger.current_state(ledger.scorable(_export(spark, data_dir).ledger())), cfg)
    return tills.back_to_back_cards(activity, cfg.offset_hours, max_minutes, min_days)


def silent_locations(spark: SparkSession, data_dir: str, as_of: AsOf = None, min_expected: int = 10) -> DataFrame:
    """Spells in which a usually busy location sent nothing, so that a broken feed isn't taken for calm members."""
    from ..operators import tills

    cfg = _config(as_of)
    current = ledger.current_state(_export(spark, data_dir).ledger().select("id", "ingested_at", "ts", "location_id"))
    return tills.silent_locations(filters.lookback(current, cfg), cfg.as_of_ts, min_expected)


def balance_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a member's points balance was below zero, with what was redeemed in them."""
    from ..operators import balances
    from ..tables import saved

    return balances.balance_overdrafts(saved(ledger.current_state(ledger.scorable(_export(spark, data_dir).ledger()))))


def linked_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of member accounts tied together by transactions booked to one but identified as another."""
    from ..operators import links

    ex = _export(spark, data_dir)
    booked = ledger.current_state(ex.ledger().select("id", "ingested_at", "member_id"))
    return links.linked_member_groups(booked, ex.identifications())


def reused_receipts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Receipts that earned points more than once, to catch purchases claimed twice."""
    from ..operators import misuse

    return misuse.reused_receipts(filters.eligible_activity(current_ledger(spark, data_dir), _config(as_of)))


def impossible_travel(spark: SparkSession, data_dir: str, as_of: AsOf = None, max_minutes: int = 60) -> DataFrame:
    """Members served in person in two cities within an hour, a sign of a copied or shared card."""
    from ..operators import misuse

    ex = _export(spark, data_dir)
    activity = filters.eligible_activity(ledger.current_state(ledger.scorable(ex.ledger())), _config(as_of))
    return misuse.impossible_travel(misuse.in_person_visits(activity, ex.locations(), ex.terminals()), max_minutes)


def threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, thresholds: tuple[float, ...] = (1.5, 1.75, 2.0, 3.0)
) -> DataFrame:
    """Rows and members that each signal would flag at each threshold, to tune the alert volume."""
    p = pipeline(spark, data_dir, as_of)
    return scoring.threshold_sweep(p.flagged_at(thresholds), p.cfg.signals, thresholds)
