"""What tills and locations show: cards used one right after the other, and feeds that went silent."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SYSTEM_INITIATOR
from ..functions import hour_floor, local_date, ntz_literal, shift_hours

TILL_DAY = ["location_id", "terminal_id", "local_date"]

#: Days back in which the same clock hours say what to expect.
WEEKS_BACK = (7, 14, 21, 28)
JUDGED_DAYS = 62


def back_to_back_cards(activity: DataFrame, offset_hours: int, max_minutes: int = 5, min_days: int = 2) -> DataFrame:
    """Pairs of members whom one till served right after each other on several days.

    Members meet at one instant, or at two that follow each other at the till
    within ``max_minutes``.  Every instant is paired with the one before it only.
    """
    served = activity.where(F.col("location_id").isNotNull() & F.col("terminal_id").isNotNull() & (F.col("initiated_by") != SYSTEM_INITIATOR))
    served = served.select("member_id", "location_id", "terminal_id", "ts", local_date(shift_hours("ts", offset_hours)).alias("local_date"))
    instants = served.groupBy(*TILL_DAY, "ts").agg(F.collect_set("member_id").alias("members"))
    day = Window.partitionBy(TILL_DAY).orderBy("ts")
    near = F.col("ts") - F.lag("ts").over(day) <= F.make_dt_interval(mins=F.lit(max_minutes))
    instants = instants.withColumn("before", F.when(near, F.struct(F.lag("ts").over(day).alias("ts"), F.lag("members").over(day).alias("members"))))

    def partners(ts: str, members: str) -> Column:
        return F.transform(members, lambda m: F.named_struct(F.lit("first"), F.col(ts), F.lit("other"), m))

    both = F.concat(partners("ts", "members"), F.coalesce(partners("before.ts", "before.members"), F.array()))
    pairs = instants.select(*TILL_DAY, "ts", F.explode("members").alias("member"), both.alias("both")).select("*", F.inline("both")).where("member != other")
    met = pairs.groupBy(F.least("member", "other").alias("member_id"), F.greatest("member", "other").alias("other_member_id")).agg(
        F.count_distinct("local_date").alias("meeting_days"),
        F.count_distinct("location_id", "terminal_id").alias("tills"),
        F.min("first").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    days = served.groupBy("member_id").agg(F.count_distinct("local_date").alias("days"))
    met = met.where(F.col("meeting_days") >= min_days).join(days, "member_id")
    met = met.join(days.select(F.col("member_id").alias("other_member_id"), F.col("days").alias("other_days")), "other_member_id")
    share = F.col("meeting_days") / F.least("days", "other_days")
    return met.select("member_id", "other_member_id", "meeting_days", "tills", "first_ts", "last_ts", share.alias("day_share"))


def silent_locations(recent: DataFrame, as_of: datetime, min_expected: int = 10) -> DataFrame:
    """Runs of whole hours without any transaction of a location that is usually busy then.

    An hour's expected count is the mean of the location's counts in the same
    clock hour of the last four weeks.  ``recent`` are all ledger rows of the
    lookback.  Past the first grouping, a location has one row per hour.
    """
    located = recent.where(F.col("location_id").isNotNull() & (F.col("ts") < ntz_literal(as_of)))
    counts = located.groupBy("location_id", hour_floor("ts").alias("hour")).agg(F.count("*").alias("n"), F.max("ts").alias("latest"))
    expected = counts.select("location_id", F.explode(F.array(*map(F.lit, WEEKS_BACK))).alias("days"), "hour", "n")
    expected = expected.groupBy("location_id", (F.col("hour") + F.make_dt_interval(days="days")).alias("hour")).agg(
        (F.sum("n") / len(WEEKS_BACK)).alias("expected")
    )
    first = datetime.combine(as_of.date() - timedelta(days=JUDGED_DAYS - 1), time())
    last = as_of.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)
    hours = F.sequence(ntz_literal(first), ntz_literal(last), F.make_dt_interval(hours=F.lit(1)))
    judged = counts.groupBy("location_id").agg(F.max(F.when(F.col("hour") < ntz_literal(first), F.col("latest"))).alias("before"))
    judged = judged.select("location_id", "before", F.explode(hours).alias("hour"))
    judged = judged.join(counts, ["location_id", "hour"], "left").join(expected, ["location_id", "hour"], "left")
    so_far = Window.partitionBy("location_id").orderBy("hour")
    judged = judged.withColumn("run", F.count("n").over(so_far)).withColumn("last_ts", F.coalesce(F.max("latest").over(so_far), "before"))
    silences = judged.where("n is null").groupBy("location_id", "run").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count("*").alias("silent_hours"),
        F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_transactions"),
        F.max("last_ts").alias("last_ts"),
    )
    return silences.where(F.col("expected_transactions") >= min_expected).drop("run")
