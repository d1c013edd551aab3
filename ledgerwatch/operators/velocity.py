"""Transaction velocity: previous activity, rapid hours and gaps between hours.

Like every per-member history in the library, these never put a member's
whole history in one window: work inside a minute runs on windows
partitioned by (member, minute), and the link to other minutes goes through a
small per-(member, minute) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DIMS, EARN, SYSTEM_INITIATOR, Config, Guard, Signal
from ..functions import hour_floor, hours_between
from . import hourly as hourly_ops
from .scoring import with_flags, with_zscores

EVENT_ORDER = ("ts", *DIMS, "transaction_type_id")


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def with_previous_hour(events: DataFrame) -> DataFrame:
    """Add ``previous_hour_ts``: the clock hour of the member's previous event.

    Events are ordered by ts, then dims and type ascending with nulls first;
    the first event of a member gets null.  Inside a minute the previous event
    comes from a window over (member, minute); the first event of a minute takes
    the latest timestamp of the member's previous active minute.
    """
    within = Window.partitionBy("member_id", "minute_ts").orderBy(*_asc(EVENT_ORDER))
    marked = events.withColumn("_prev_ts", F.lag("ts").over(within))
    per_minute = events.groupBy("member_id", "minute_ts").agg(F.max("ts").alias("_last_ts"))
    by_member = Window.partitionBy("member_id").orderBy("minute_ts")
    per_minute = per_minute.select("member_id", "minute_ts", F.lag("_last_ts").over(by_member).alias("_earlier_ts"))
    out = marked.join(per_minute, ["member_id", "minute_ts"], "left")
    prev = F.coalesce(F.col("_prev_ts"), F.col("_earlier_ts"))
    return out.withColumn("previous_hour_ts", hour_floor(prev)).drop("_prev_ts", "_earlier_ts")


def with_rapid_flag(events: DataFrame, more_than: int = 2, exempt: int = SYSTEM_INITIATOR) -> DataFrame:
    """1 on an earn event when the member has more than ``more_than`` events
    (earn or redeem, any dims, later ones included) in that clock hour and
    the initiator is known and not ``exempt``; else 0.  An hour's events are
    counted per minute first, so they never meet in one task."""
    per_minute = events.groupBy("member_id", "hour_ts", "minute_ts").agg(F.count(F.lit(1)).alias("_n"))
    in_hour = F.sum("_n").over(Window.partitionBy("member_id", "hour_ts")).alias("_in_hour")
    events = events.join(per_minute.select("member_id", "minute_ts", in_hour), ["member_id", "minute_ts"], "left")
    rapid = (
        (F.col("_in_hour") > more_than)
        & (F.col("transaction_type_id") == EARN)
        & F.col("initiated_by").isNotNull()
        & (F.col("initiated_by") != exempt)
    )
    return events.withColumn("rapid_flag", F.when(rapid, 1).otherwise(0).cast("int")).drop("_in_hour")


def rapid_members(rapid: DataFrame) -> DataFrame:
    """Per member with rapid earns: events, distinct hours, first and last time.

    Grouped first by (member, hour) so the distinct hour count is a plain
    count and a member's rows are pre-aggregated before the member shuffle.
    """
    hours = (
        rapid.where(F.col("rapid_flag") == 1)
        .groupBy("member_id", "hour_ts")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    return hours.groupBy("member_id").agg(
        F.sum("_n").cast("long").alias("rapid_events"),
        F.count(F.lit(1)).cast("long").alias("rapid_hours"),
        F.min("_first").alias("first_rapid_ts"),
        F.max("_last").alias("last_rapid_ts"),
    )


GAP_COLUMNS = (*hourly_ops.HOURLY_COLUMNS, "previous_hour_ts", "hours_since_previous")


def activity_gaps(events_with_previous: DataFrame, expiries: DataFrame, cfg: Config) -> DataFrame:
    """Hourly rows split by the previous event's hour, with the gap in hours.

    As the hourly rollup, with ``previous_hour_ts`` added to the grouping key
    (null on expiry-only rows); ``hours_since_previous`` counts whole hours
    from it to ``hour_ts``.
    """
    merged = hourly_ops.merged_rows(events_with_previous, expiries, cfg, carry=("previous_hour_ts",))
    minutes = hourly_ops.minute_sums(merged, cfg, extra_keys=("previous_hour_ts",))
    done = hourly_ops.hours_of_minutes(minutes.repartition("member_id", "local_date"), cfg)
    return done.withColumn("hours_since_previous", hours_between("previous_hour_ts", "hour_ts")).select(*GAP_COLUMNS)


GAP_SIGNAL = Signal("hours_since_previous", 3.0, Guard("flat"))


def gap_anomalies(gaps: DataFrame, cfg: Config) -> DataFrame:
    """z-score and flag of ``hours_since_previous`` with k = 3, guard flat.

    History per member is ordered by local date, local hour, dims and
    previous hour; the running mean of the gap is truncated toward zero.
    """
    order = [f"`{c}` ASC NULLS FIRST" for c in ("local_date", "local_hour_ts", *DIMS, "previous_hour_ts")]
    scored = with_zscores(gaps, [GAP_SIGNAL], cfg, order=order)
    flagged = with_flags(scored, [GAP_SIGNAL], cfg, order=order)
    return flagged.select(
        *GAP_COLUMNS,
        F.col(GAP_SIGNAL.z_col).alias("gap_z"),
        F.col(GAP_SIGNAL.flag_col).alias("gap_flag"),
    )
