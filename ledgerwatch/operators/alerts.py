"""From flags to work for investigators: cases, cold starts, and how good past alerts were."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import FLAG_COLUMNS, REVERSED, SIGNALS, Signal
from ..functions import hour_floor, hours_between
from .attach import flags_set
from .hourly import HOURLY_KEY
from .scan import running_total

HOUR = ["member_id", "local_date", "local_hour_ts"]

#: Values of a measure that share one entry of the table of earlier totals.
_VALUES_PER_CHUNK = 1024


def flagged_hours(counted: DataFrame) -> DataFrame:
    """Members' hours with any flag set in the report, with the flags that are.

    ``counted`` has each hourly row's flags once and says whether the report shows them.
    """
    shown = [F.max(F.when(F.col("flag_copies") > 0, F.col(f))).alias(f) for f in FLAG_COLUMNS]
    return counted.groupBy(HOUR).agg(*shown).where(flags_set() > 0)


def _with_case(hours: DataFrame, gap_hours: int) -> DataFrame:
    """``hours`` with ``case``: the number of the member's cases begun so far.

    Like every history here, a member's hours are never in one window: the hour
    before is in the same day, or the last of an earlier day, and cases are
    counted by day.
    """
    day = Window.partitionBy("member_id", "local_date").orderBy("local_hour_ts")
    last = hours.groupBy("member_id", "local_date").agg(F.max("local_hour_ts").alias("_last"))
    earlier_day = F.lag("_last").over(Window.partitionBy("member_id").orderBy("local_date")).alias("_earlier_day")
    marked = hours.withColumn("_same_day", F.lag("local_hour_ts").over(day))
    marked = marked.join(last.select("member_id", "local_date", earlier_day), ["member_id", "local_date"])
    gap = hours_between(F.coalesce("_same_day", "_earlier_day"), "local_hour_ts")
    marked = marked.withColumn("_begins", F.when(gap <= gap_hours, 0).otherwise(1))
    counted = running_total(marked, ["member_id"], "local_date", "_begins", name="_before")
    case = F.col("_before") + F.sum("_begins").over(day)
    return counted.withColumn("case", case).select(*hours.columns, "case")


def alert_cases(hours: DataFrame, hourly: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of a member's flagged hours, each at most ``gap_hours`` after the one before.

    ``hours`` comes from :func:`flagged_hours` and is read more than once.
    Places and points are those of all ``hourly`` rows in the flagged hours.
    """
    activity = hourly.select(*HOUR, "location_id", "earn_points", "redeem_points").join(_with_case(hours, gap_hours), HOUR)
    cases = activity.groupBy("member_id", "case").agg(
        F.min("local_hour_ts").alias("first_hour"),
        F.max("local_hour_ts").alias("last_hour"),
        F.count_distinct("local_hour_ts").alias("flagged_hours"),
        *(F.max(f).alias(f) for f in FLAG_COLUMNS),
        F.count_distinct("location_id").alias("locations"),
        F.sum("earn_points").cast("long").alias("earn_points"),
        F.sum("redeem_points").cast("long").alias("redeem_points"),
    )
    signals = flags_set().cast("int").alias("signals")
    return cases.select("member_id", "first_hour", "last_hour", "flagged_hours", signals, "locations", "earn_points", "redeem_points")


def upper_limits(values: DataFrame, percent: int) -> DataFrame:
    """Rows (signal, limit_value): the smallest value that at least ``percent`` % of a signal's values don't exceed.

    Exact, from the number of rows of each distinct value.  No task sorts all
    of them: counts run within a range of values and over ranges.
    """
    counts = values.where("value is not null").groupBy("signal", "value").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("chunk", F.floor(F.col("value") / _VALUES_PER_CHUNK))
    within = F.sum("rows").over(Window.partitionBy("signal", "chunk").orderBy("value"))
    counts = running_total(counts.withColumn("within", within), ["signal"], "chunk", "rows", name="below")
    totals = counts.groupBy("signal").agg(F.sum("rows").alias("total"))
    enough = (F.col("below") + F.col("within")) * 100 >= F.col("total") * percent
    return counts.join(totals, "signal").where(enough).groupBy("signal").agg(F.min("value").alias("limit_value"))


def signal_values(zscores: DataFrame, signals: tuple[Signal, ...]) -> DataFrame:
    """One row per hourly row and signal: its value, and how many z-scores the member has through this row."""

    def line(s: Signal) -> Column:
        value = F.abs(s.measure) if s.absolute else F.col(s.measure)
        return F.struct(
            F.lit(s.measure).alias("signal"),
            value.alias("value"),
            F.lit(s.min_history).alias("min_history"),
            F.col(s.z_col).isNotNull().cast("long").alias("_scored"),
        )

    rows = zscores.select(*HOURLY_KEY, "local_date", F.inline(F.array(*map(line, signals))))
    order = [F.col(c).asc_nulls_first() for c in HOURLY_KEY if c != "member_id"]
    today = F.sum("_scored").over(
        Window.partitionBy("member_id", "local_date", "signal").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = running_total(rows.withColumn("_today", today), ["member_id", "signal"], "local_date", "_scored", name="_earlier")
    return rows.withColumn("scores", F.col("_earlier") + F.col("_today")).drop("_scored", "_today", "_earlier", "local_date")


def cold_start_alerts(values: DataFrame, percent: int = 99) -> DataFrame:
    """Hours above the limit of all members, while the member's own history is too short to flag them.

    ``values`` comes from :func:`signal_values` and is read twice.
    """
    extreme = values.where("scores < min_history").join(upper_limits(values, percent), "signal").where("value > limit_value")
    return extreme.select(*HOURLY_KEY, "signal", "value", "limit_value")


def hours_with_activity(known_activity: DataFrame, current_ledger: DataFrame) -> DataFrame:
    """Per hourly key with an earn or redemption: whether any of its transactions is reversed in ``current_ledger``."""
    later = current_ledger.select("id", (F.col("status") == REVERSED).alias("reversed"))
    now = known_activity.withColumn("hour_ts", hour_floor("ts")).join(later, "id", "left")
    return now.groupBy(*HOURLY_KEY).agg(F.max(F.coalesce("reversed", F.lit(False)).cast("int")).alias("reversed"))


def alert_backtest(report: DataFrame, activity_hours: DataFrame) -> DataFrame:
    """Per signal, and for any of them: how many of the flagged hours were reversed, and the other way round.

    ``report`` has one row per hourly key.
    """
    same = reduce(and_, [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in HOURLY_KEY])
    cases = report.alias("r").join(activity_hours.alias("a"), same).select("reversed", *FLAG_COLUMNS)
    flags = {s.measure: F.coalesce(F.col(s.flag_col) == 1, F.lit(False)) for s in SIGNALS} | {"any": flags_set() > 0}
    totals = cases.agg(
        F.count("*").alias("hourly_rows"),
        F.count_if(F.col("reversed") == 1).alias("reversed_rows"),
        *(F.struct(F.count_if(f).alias("n"), F.count_if(f & (F.col("reversed") == 1)).alias("hit")).alias(f"_{name}") for name, f in flags.items()),
    )
    lines = [
        F.struct(
            F.lit(name).alias("signal"),
            "hourly_rows",
            "reversed_rows",
            F.col(f"_{name}.n").alias("flagged_rows"),
            F.col(f"_{name}.hit").alias("flagged_reversed_rows"),
        )
        for name in flags
    ]
    hit = F.col("flagged_reversed_rows")
    return totals.select(F.inline(F.array(*lines))).select(
        "*",
        (hit / F.nullif("flagged_rows", F.lit(0))).alias("alert_precision"),
        (hit / F.nullif("reversed_rows", F.lit(0))).alias("alert_recall"),
    )


def raised_alerts(report: DataFrame) -> DataFrame:
    """One row per hourly row and signal whose flag is 1."""
    signals = F.array_compact(F.array(*(F.when(F.col(s.flag_col) == 1, F.lit(s.measure)) for s in SIGNALS)))
    return report.select(*HOURLY_KEY, F.explode(signals).alias("signal"))


def alert_changes(feed: DataFrame, alerts: DataFrame) -> DataFrame:
    """What must be published so that the changes in ``feed`` lead to ``alerts``.

    Every alert stands once if it was raised once more than it was withdrawn, so
    one sum per alert finds both kinds of change.
    """
    counted = feed.select(*HOURLY_KEY, "signal", F.when(F.col("change") == "raised", -1).otherwise(1).alias("n"))
    both = counted.unionByName(alerts.select("*", F.lit(1).alias("n")))
    sums = both.groupBy(*HOURLY_KEY, "signal").agg(F.sum("n").alias("n")).where("n != 0")
    return sums.select(F.when(F.col("n") > 0, "raised").otherwise("withdrawn").alias("change"), *HOURLY_KEY, "signal")
