"""Views analysts read off the report: totals, flag counts, timelines, alerts.

All of these run after scoring, so narrowing or filtering here never
changes a flag.  Per-member and per-day groupings aggregate partially before
their shuffle, which keeps a hot member's rows from reaching one task.

Functions that only sum or count report rows take ``counted``, the hourly
rows with the number of their copies in the report
(:func:`.attach.with_copies`), so the report's pairs are never built.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DIMS, FLAG_COLUMNS, SIGNALS, Signal, signal_for
from .attach import REPORT_COLUMNS, flags_set
from .filters import all_flagged, for_members
from .scan import running_moments
from .scoring import history_order

TOTALLED = (
    "earn_points",
    "earn_count",
    "phone_count",
    "barcode_count",
    "redeem_points",
    "redeem_count",
    "expired_points",
    "expired_count",
    "phone_points",
    "barcode_points",
)


def _flag_rows(condition: F.Column) -> F.Column:
    """Number of report rows whose flags meet a condition."""
    return F.coalesce(F.sum(F.when(condition, F.col("flag_copies"))), F.lit(0)).cast("long")


def _sum(measure: str) -> F.Column:
    return F.sum(F.col(measure) * F.col("row_copies")).cast("long").alias(f"total_{measure}")


def _flag_counts() -> list:
    return [_flag_rows(F.col(f) == 1).alias(f"count_{f}") for f in FLAG_COLUMNS]


def _totals(with_context: bool) -> list:
    aggs = [_sum(m) for m in TOTALLED]
    aggs += [
        F.max("offhour_earn_count").cast("long").alias("max_offhour_earn_count"),
        F.max("offhour_redeem_count").cast("long").alias("max_offhour_redeem_count"),
    ]
    if with_context:
        aggs += [_sum("context_earn_count"), _sum("context_redeem_count")]
    return aggs


def member_totals(counted: DataFrame) -> DataFrame:
    """Per member: sums of the report measures, off-hours maxima, context sums.
    Duplicate report rows count again."""
    return counted.groupBy("member_id").agg(*_totals(True))


def member_flag_counts(counted: DataFrame) -> DataFrame:
    """Per member: report rows with each flag set."""
    return counted.groupBy("member_id").agg(*_flag_counts())


def member_summary(counted: DataFrame) -> DataFrame:
    """Totals and flag counts in one pass, one row per member, sorted by member."""
    out = counted.groupBy("member_id").agg(*_totals(False), *_flag_counts())
    return out.orderBy(F.col("member_id").asc_nulls_first())


def flagged_members(counted: DataFrame, signals: Iterable[str]) -> DataFrame:
    """Distinct members with a report row on which every named flag is 1."""
    return counted.where(all_flagged(signals) & (F.col("flag_copies") > 0)).select("member_id").distinct()


def flagged_member_summary(counted: DataFrame, signals: Iterable[str]) -> DataFrame:
    """Member summaries (over all rows) of the members flagged on all signals."""
    chosen = F.bool_or(all_flagged(signals) & (F.col("flag_copies") > 0)).alias("_chosen")
    summary = counted.groupBy("member_id").agg(*_totals(False), *_flag_counts(), chosen)
    return summary.where("_chosen and member_id is not null").drop("_chosen").orderBy("member_id")


def narrowed(df: DataFrame, members: Iterable[int] | DataFrame) -> DataFrame:
    """Rows of the given members: an id list, or a frame with a member_id column."""
    if isinstance(members, DataFrame):
        return df.join(members.select("member_id").distinct(), "member_id", "left_semi")
    return for_members(df, members)


def event_timeline(events: DataFrame, newest_first: bool = False) -> DataFrame:
    """Events in time order: by member, ts and dims, or newest first by ts."""
    cols = ["ts", "member_id", *DIMS, "transaction_type_id", "earn_points", "redeem_points", "earn_count", "redeem_count"]
    out = events.select(*cols)
    if newest_first:
        return out.orderBy(F.col("ts").desc())
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in ("member_id", "ts", *DIMS)])


def hourly_timeline(report: DataFrame, newest_first: bool = False, tasks: int | None = None) -> DataFrame:
    """Report rows in local-time order, oldest or newest first, sorted by ``tasks`` tasks if given."""
    order = [F.col(c).asc_nulls_first() for c in ("local_hour_ts", "member_id", *DIMS)]
    if newest_first:
        order = [F.col("local_hour_ts").desc()]
    out = report.select(*REPORT_COLUMNS)
    if tasks is None:
        return out.orderBy(*order)
    return out.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def daily_alerts(report: DataFrame, day: date) -> DataFrame:
    """Report rows of one local day with any flag set, and how many are set."""
    day_rows = report.where(F.col("local_date") == F.lit(day))
    out = day_rows.withColumn("flags_set", flags_set().cast("int"))
    return out.where(F.col("flags_set") > 0).select(*REPORT_COLUMNS, "flags_set")


def member_risk_ranking(counted: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Members with a flag set between two local dates, ranked for triage.

    Per member: ``signals_fired`` (distinct signals set on at least one of
    the member's rows in the range), ``flagged_rows`` (rows with any flag)
    and ``last_flagged_hour`` (latest local hour with a flag).  ``risk_rank``
    is 1 plus the number of members with more signals fired, so ties share a
    rank.  The rank comes from a table of members per signal count, which
    holds at most one row per possible count (twelve), so it is broadcast
    back instead of ranking every member in one window partition.
    """
    in_range = counted.where(F.col("local_date").between(F.lit(first_day), F.lit(last_day)) & (F.col("flag_copies") > 0))
    any_flag = flags_set() > 0
    per_member = in_range.groupBy("member_id").agg(
        *[F.max(F.coalesce((F.col(f) == 1).cast("int"), F.lit(0))).alias(f"_{f}") for f in FLAG_COLUMNS],
        _flag_rows(any_flag).alias("flagged_rows"),
        F.max(F.when(any_flag, F.col("local_hour_ts"))).alias("last_flagged_hour"),
    )
    fired = sum((F.col(f"_{f}") for f in FLAG_COLUMNS[1:]), F.col(f"_{FLAG_COLUMNS[0]}"))
    members = per_member.select(
        "member_id", fired.cast("long").alias("signals_fired"), "flagged_rows", "last_flagged_hour"
    ).where(F.col("signals_fired") > 0)
    per_count = members.groupBy("signals_fired").agg(F.count(F.lit(1)).alias("_members"))
    higher = Window.orderBy(F.col("signals_fired").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "signals_fired", (F.coalesce(F.sum("_members").over(higher), F.lit(0)) + 1).cast("long").alias("risk_rank")
    )
    ranked = members.join(F.broadcast(ranks), "signals_fired")
    return ranked.select("member_id", "signals_fired", "flagged_rows", "last_flagged_hour", "risk_rank").orderBy(
        "risk_rank", F.col("flagged_rows").desc(), "member_id"
    )


def daily_flag_counts(counted: DataFrame) -> DataFrame:
    """Per local date: report rows and rows carrying each flag."""
    return counted.groupBy("local_date").agg(F.sum("row_copies").alias("report_rows"), *_flag_counts())


def location_flag_rates(counted: DataFrame) -> DataFrame:
    """Per location: rows, distinct members, rows with any flag and their share.

    Members are counted distinct per location through a (location, member)
    pre-grouping, so no distinct set is built per location.
    """
    per_member = counted.groupBy("location_id", "member_id").agg(
        F.sum("row_copies").alias("_rows"), F.sum("flagged_copies").alias("_flagged")
    )
    out = per_member.groupBy("location_id").agg(
        F.sum("_rows").cast("long").alias("report_rows"),
        F.count("member_id").cast("long").alias("members"),
        F.sum("_flagged").cast("long").alias("flagged_rows"),
    )
    return out.withColumn("flagged_share", F.col("flagged_rows") / F.col("report_rows"))


def signal_fire_rates(counted: DataFrame) -> DataFrame:
    """For each of the twelve flags: rows scored, rows flagged and their ratio."""
    aggs = []
    for f in FLAG_COLUMNS:
        aggs += [_flag_rows(F.col(f).isNotNull()).alias(f"{f}__scored"), _flag_rows(F.col(f) == 1).alias(f"{f}__flagged")]
    wide = counted.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__scored`, `{f}__flagged`" for f in FLAG_COLUMNS)
    long = wide.selectExpr(f"stack({len(FLAG_COLUMNS)}, {pairs}) AS (signal, rows_scored, rows_flagged)")
    return long.select(
        "signal",
        F.col("rows_scored").cast("long").alias("rows_scored"),
        F.col("rows_flagged").cast("long").alias("rows_flagged"),
        F.when(F.col("rows_scored") > 0, F.col("rows_flagged") / F.col("rows_scored")).alias("fire_rate"),
    )


def score_diagnostics(zscores: DataFrame, sig: Signal | None = None, multiplier: float = 1.5) -> DataFrame:
    """|z| beside |running mean of z| and multiplier x running deviation of z."""
    sig = sig or signal_for("earn_points")
    out = running_moments(
        zscores, ["member_id"], "local_date", history_order(), {sig.z_col: f"`{sig.z_col}`"}, (), prefix="_dg_", maxima=()
    )
    p = f"_dg_{sig.z_col}"
    return out.select(
        "local_hour_ts",
        "local_date",
        "member_id",
        *DIMS,
        F.abs(F.col(sig.z_col)).alias("abs_z"),
        F.abs(F.col(f"{p}_mean")).alias("abs_mean_z"),
        (F.lit(float(multiplier)) * F.col(f"{p}_sd")).alias("threshold"),
    )


def signal_warmup_status(zscores: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Per member: z-scores each signal has, and how many signals can fire."""
    per_member = zscores.groupBy("member_id").agg(
        *[F.count(s.z_col).cast("long").alias(f"scored_{s.measure}") for s in signals]
    )
    ready = None
    for s in signals:
        term = (F.col(f"scored_{s.measure}") >= s.min_history).cast("long")
        ready = term if ready is None else ready + term
    return per_member.withColumn("ready_signals", ready)


def member_activity_baseline(hourly: DataFrame) -> DataFrame:
    """Per member at the end of the window: count, truncated mean and sample
    deviation of hourly earned points and earn counts."""

    def stats(m: str, count_name: str) -> list:
        return [
            F.count(m).alias(count_name),
            F.when(F.count(m) > 0, F.expr(f"sum({m}) div nullif(count({m}), 0)")).cast("double").alias(f"mean_{m}"),
            F.stddev_samp(m).alias(f"sd_{m}"),
        ]

    return hourly.groupBy("member_id").agg(*stats("earn_points", "hours"), *stats("earn_count", "hours_count"))


def expiry_overlap_instants(events: DataFrame, expiries: DataFrame) -> DataFrame:
    """Member-instants with both events and expiries, and the pairs they make."""
    a = events.groupBy("member_id", "ts").agg(F.count(F.lit(1)).cast("long").alias("activity_rows"))
    x = expiries.groupBy("member_id", "ts").agg(F.count(F.lit(1)).cast("long").alias("expiry_rows"))
    both = a.join(x, ["member_id", "ts"], "inner")
    return both.withColumn("merged_rows", F.col("activity_rows") * F.col("expiry_rows"))


def crossed_location_keys(hourly: DataFrame) -> DataFrame:
    """Flag-join keys shared by two or more located hourly rows."""
    keyed = hourly.where(F.col("initiated_by").isNotNull() & F.col("terminal_id").isNotNull())
    groups = keyed.groupBy("local_hour_ts", "member_id", "initiated_by", "terminal_id").agg(
        F.count(F.lit(1)).cast("long").alias("hourly_rows"),
        F.count("location_id").cast("long").alias("located_rows"),
    )
    groups = groups.where(F.col("located_rows") >= 2)
    return groups.withColumn("report_rows", F.col("hourly_rows") * F.col("located_rows"))


def unflagged_report_rows(counted: DataFrame) -> DataFrame:
    """Report rows with null flags, counted by why no partner was found."""
    nulls = counted.where("unflagged")
    reason = (
        F.when(F.col("member_id").isNull(), "null_member")
        .when(F.col("initiated_by").isNull(), "null_initiator")
        .when(F.col("terminal_id").isNull(), "null_terminal")
        .otherwise("no_located_partner")
    )
    return nulls.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("report_rows"))


def multi_identified_transactions(identified: DataFrame) -> DataFrame:
    """Transactions matched by two or more identification rows."""
    per_type = identified.groupBy("id", "member_id", "transaction_type_id", "points", "id_type_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_tx = per_type.groupBy("id", "member_id", "transaction_type_id", "points").agg(
        F.sum("_n").cast("long").alias("match_count"),
        F.count("id_type_id").cast("long").alias("distinct_id_types"),
    )
    return per_tx.where(F.col("match_count") >= 2).select(
        "id", "member_id", "transaction_type_id", "points", "match_count", "distinct_id_types"
    )


def unidentified_activity(identified_marked: DataFrame) -> DataFrame:
    """Per member: earns and redemptions with no identification row at all."""
    none = identified_marked.where(~F.col("matched"))
    out = none.groupBy("member_id").agg(
        F.count_if(F.col("transaction_type_id") == 24).cast("long").alias("unidentified_earns"),
        F.count_if(F.col("transaction_type_id") == 26).cast("long").alias("unidentified_redeems"),
        F.sum(F.when(F.col("transaction_type_id") == 24, F.col("points"))).cast("long").alias("unidentified_earn_points"),
    )
    return out

