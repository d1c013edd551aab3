"""Monitoring views: place-level activity and scores, sketches, backfills.

Place-level scores reuse the member scoring with another entity: a location,
or a till identified by (location, till number) since till numbers recur
across locations.  Approximate views use Spark's mergeable sketches
(HyperLogLog++ and the quantile summary), which aggregate partially before
the shuffle however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DIMS, EARN, EXPIRE, REDEEM, Config, signal_for
from ..functions import local_date, ntz_literal, shift_hours
from .scoring import with_flags, with_zscores


def location_activity_daily(eligible: DataFrame, offset_hours: int) -> DataFrame:
    """Daily earned, redeemed and expired totals per location, one row per
    transaction (no identification or expiry multiplication)."""
    day = local_date(shift_hours("ts", offset_hours))
    t = F.col("transaction_type_id")
    per_member = eligible.groupBy(day.alias("local_date"), "location_id", "member_id").agg(
        F.sum(F.when(t == EARN, F.col("points"))).alias("_ep"),
        F.sum(F.when(t == REDEEM, F.col("points"))).alias("_rp"),
        F.sum(F.when(t == EXPIRE, F.col("points"))).alias("_xp"),
        F.count_if(t == EARN).alias("_ec"),
        F.count_if(t == REDEEM).alias("_rc"),
        F.count_if(t == EXPIRE).alias("_xc"),
    )
    return per_member.groupBy("local_date", "location_id").agg(
        F.sum("_ep").cast("long").alias("earn_points"),
        F.sum("_rp").cast("long").alias("redeem_points"),
        F.sum("_xp").cast("long").alias("expired_points"),
        F.sum("_ec").cast("long").alias("earn_count"),
        F.sum("_rc").cast("long").alias("redeem_count"),
        F.sum("_xc").cast("long").alias("expired_count"),
        F.count("member_id").cast("long").alias("members"),
    )


def _entity_scores(per_entity: DataFrame, entity: list[str], measure: str, cfg: Config) -> DataFrame:
    sig = signal_for(measure)
    order = ["`local_hour_ts` ASC"]
    rows = per_entity.withColumn("local_date", F.col("local_hour_ts").cast("date")).repartition(*entity, "local_date")
    scored = with_zscores(rows, [sig], cfg, entity=entity, order=order)
    return with_flags(scored, [sig], cfg, entity=entity, order=order)


def location_anomaly_scores(hourly: DataFrame, cfg: Config) -> DataFrame:
    """Each location's hourly earned points scored against its own history."""
    per_loc = (
        hourly.where(F.col("location_id").isNotNull())
        .groupBy("local_hour_ts", "location_id")
        .agg(F.sum("earn_points").cast("long").alias("earn_points"))
    )
    out = _entity_scores(per_loc, ["location_id"], "earn_points", cfg)
    return out.select("local_hour_ts", "location_id", "earn_points", "earn_points_z", "earn_points_flag")


def terminal_anomaly_scores(hourly: DataFrame, cfg: Config) -> DataFrame:
    """Each till's hourly earn count scored against its own history."""
    per_till = (
        hourly.where(F.col("location_id").isNotNull() & F.col("terminal_id").isNotNull())
        .groupBy("local_hour_ts", "location_id", "terminal_id")
        .agg(F.sum("earn_count").cast("long").alias("earn_count"))
    )
    out = _entity_scores(per_till, ["location_id", "terminal_id"], "earn_count", cfg)
    return out.select("local_hour_ts", "location_id", "terminal_id", "earn_count", "earn_count_z", "earn_count_flag")


def location_till_drift(tills: DataFrame, cfg: Config, k: float = 3.0) -> DataFrame:
    """Flag tills whose share of their location's hourly earn count drifts.

    ``tills`` has one row per hour, location and till.  The share is scored
    against the till's own history, and flagged when that score is an outlier
    among the till's scores so far.  A history has at most one row per hour,
    so plain windows hold it.
    """
    together = Window.partitionBy("local_hour_ts", "location_id")
    history = Window.partitionBy("location_id", "terminal_id").orderBy("local_hour_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = tills.select("local_hour_ts", "location_id", "terminal_id", "earn_count", F.sum("earn_count").over(together).alias("location_earn_count"))
    rows = rows.withColumn("share", F.col("earn_count") / F.nullif("location_earn_count", F.lit(0)))
    spread = F.stddev_samp("share").over(history)
    share_z = F.when(spread > cfg.tolerance, (F.col("share") - F.avg("share").over(history)) / spread)
    rows = rows.withColumn("share_z", share_z)
    z_spread = F.stddev_samp("share_z").over(history)
    drifts = (z_spread > cfg.tolerance) & (F.abs(F.col("share_z") - F.avg("share_z").over(history)) > k * z_spread + cfg.tolerance)
    return rows.withColumn("drift_flag", F.when(drifts, 1).otherwise(0))


def approx_daily_active_members(eligible: DataFrame, offset_hours: int, sketch_bits: int = 14) -> DataFrame:
    """Transactions (exact) and distinct members (HyperLogLog sketch) per local
    date and location."""
    day = local_date(shift_hours("ts", offset_hours))
    return eligible.groupBy(day.alias("local_date"), "location_id").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", sketch_bits)).cast("long").alias("active_members"),
    )


def approx_member_activity_profile(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per member: hours with earned points, approximate median and 95th
    percentile of hourly earned points (rank error at most hours / accuracy)."""
    rows = hourly.where(F.col("earn_points").isNotNull())
    out = rows.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.percentile_approx("earn_points", [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select(
        "member_id",
        "hours",
        F.col("_q")[0].cast("long").alias("median_earn_points"),
        F.col("_q")[1].cast("long").alias("p95_earn_points"),
    )


def _history_starts(first: date, last: date, lookback_days: int, over: Callable[[Column], Column]) -> Column:
    """The different histories that the cutoffs in [first, last] see of a member.

    A cutoff D sees the dates from D - (lookback - 1) on, so all cutoffs between
    two of the member's active dates see the same history.  Each entry has its
    first active date and the cutoffs it serves.  ``over`` turns an aggregate
    into one over the member's rows.
    """
    d = F.col("hour_ts").cast("date")
    # Of the dates that every cutoff's window reaches, only the first can start a history.
    late = d > F.lit(last - timedelta(days=lookback_days))
    active = F.array_compact(F.concat(F.sort_array(over(F.collect_set(F.when(~late, d)))), F.array(over(F.min(F.when(late, d))))))
    before = F.concat(F.array(F.lit(None).cast("date")), active)
    starts = F.transform(
        active,
        lambda begin, i: F.struct(
            begin.alias("begin"),
            F.greatest(F.lit(first), F.date_add(F.get(before, i), lookback_days)).alias("from"),
            F.least(F.lit(last), F.date_add(begin, lookback_days - 1)).alias("to"),
        ),
    )
    return F.filter(starts, lambda s: s["from"] <= s["to"])


def flag_stability_backfill(
    history: DataFrame, first: date, last: date, cfg: Config, entity: Sequence[str] = ("member_id",), chunk: str | None = "local_date"
) -> DataFrame:
    """The earned-points flag of every hour as each daily cutoff saw it.

    ``history`` must hold every row any cutoff in the range sees, i.e. be
    built with the lookback of ``first``.  Earned points of an hour do not
    depend on the cutoff, and flags look only backwards, so each different
    history is scored once, where its rows already are, and its flags are
    repeated for the cutoffs in the last step.
    """
    sig = signal_for("earn_points")
    rows = history.select("hour_ts", "local_hour_ts", *dict.fromkeys(["local_date", *entity, *([chunk] if chunk else [])]), *DIMS, "earn_points")
    if chunk is None:
        own = Window.partitionBy(*entity)
        rows = rows.withColumn("_starts", _history_starts(first, last, cfg.lookback_days, lambda c: c.over(own)))
    else:
        starts = rows.groupBy(*entity).agg(_history_starts(first, last, cfg.lookback_days, lambda c: c).alias("_starts"))
        rows = rows.join(F.broadcast(starts), list(entity))
    rows = rows.select("*", F.inline("_starts")).drop("_starts")
    d = F.col("hour_ts").cast("date")
    rows = rows.withColumn("from", F.greatest("from", F.date_add(d, 1))).where((d >= F.col("begin")) & (F.col("from") <= F.col("to")))
    by = {"entity": ["begin", *entity], "chunk": chunk}
    flagged = with_flags(with_zscores(rows, [sig], cfg, **by), [sig], cfg, **by)
    cutoffs = F.explode(F.sequence("from", "to")).alias("as_of_date")
    return flagged.select(cutoffs, "local_hour_ts", "member_id", *DIMS, "earn_points_flag")


def report_refresh_diff(before: DataFrame, after: DataFrame, key: list[str], compared: list[str]) -> DataFrame:
    """Rows added, removed or changed between two runs keyed by ``key``.

    Keys match null-safely.  ``changed_columns`` lists the compared columns
    whose values differ (null-safe), comma separated.
    """
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in key + compared], F.lit(True).alias("_in_b"))
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in key + compared], F.lit(True).alias("_in_a"))
    cond = None
    for c in key:
        term = F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
        cond = term if cond is None else cond & term
    both = b.join(a, cond, "full")
    diffs = [F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in compared]
    change = (
        F.when(F.col("_in_b").isNull(), "added").when(F.col("_in_a").isNull(), "removed").otherwise("changed")
    )
    out = both.select(
        *[F.coalesce(F.col(f"_a_{c}"), F.col(f"_b_{c}")).alias(c) for c in key],
        change.alias("change"),
        F.concat_ws(",", *diffs).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.col("changed_columns") != ""))
