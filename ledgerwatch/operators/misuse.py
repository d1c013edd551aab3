"""Signs of misuse that single transactions show: reused receipts, cards in two cities.

Both take eligible earns and redemptions, one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import EARN, SYSTEM_INITIATOR

#: Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

IN_PERSON_TILLS = ("pos", "self_service")


def _normal(text: Column) -> Column:
    """Upper case, without surrounding white space."""
    return F.upper(F.btrim(text, F.lit(WHITE_SPACE)))


def reused_receipts(activity: DataFrame) -> DataFrame:
    """Receipts that earned points in more than one transaction.

    ``reference_no`` holds receipt numbers separated by '|'.  A transaction
    counts once for each different receipt it names, with all its points.
    """
    receipts = F.array_distinct(F.transform(F.split("reference_no", r"\|"), _normal))
    earns = activity.where((F.col("transaction_type_id") == EARN) & F.col("reference_no").isNotNull())
    named = earns.select(F.explode(receipts).alias("receipt"), "member_id", "location_id", "ts", "points").where("receipt != ''")
    found = named.groupBy("receipt").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("member_id").alias("members"),
        F.count_distinct("location_id").alias("locations"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("points").cast("long").alias("points"),
    )
    return found.where(F.col("transactions") > 1)


def in_person_visits(activity: DataFrame, locations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Distinct (member_id, ts, location_id, city) of transactions made at a staffed or self-service till."""
    places = locations.where(F.col("city").isNotNull() & (F.col("location_kind") != "online")).select("location_id", "city")
    tills = terminals.where(F.col("terminal_kind").isin(*IN_PERSON_TILLS)).select("location_id", "terminal_id")
    served = activity.where(F.col("initiated_by") != SYSTEM_INITIATOR).join(tills, ["location_id", "terminal_id"], "left_semi")
    return served.join(places, "location_id").select("member_id", "ts", "location_id", "city").distinct()


def impossible_travel(visits: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Visits at most ``max_minutes`` after the member's latest visit in another city.

    Works on instants, each with its few visits.  Where an instant has one
    city only, the latest visit elsewhere is in the instant before it, or else
    is the one that the instant before it had.  No visits are paired, and a
    member's days are separate groups: an instant near midnight also joins the
    next day's group, so a busy shared card is spread over many tasks.
    """
    limit = F.make_dt_interval(mins=F.lit(max_minutes))
    visit = F.struct("location_id", "city", _normal(F.col("city")).alias("place"))
    instants = visits.groupBy("member_id", "ts").agg(F.array_sort(F.collect_list(visit)).alias("here"))
    days = F.sequence(F.to_date("ts"), F.to_date(F.col("ts") + limit))
    instants = instants.select("*", F.explode(days).alias("day"))

    def elsewhere(among: str, ts: str, place: Column) -> Column:
        """The first of the visits ``among`` that is in another place."""
        other = F.get(F.filter(among, lambda v: v["place"] != place), F.lit(0))
        return F.when(other.isNotNull(), F.struct(F.col(ts).alias("ts"), other.alias("visit")))

    history = Window.partitionBy("member_id", "day").orderBy("ts")
    instants = instants.select("*", F.lag("ts").over(history).alias("ts_before"), F.lag("here").over(history).alias("before"))
    instants = instants.withColumn("change", elsewhere("before", "ts_before", F.col("here")[0]["place"]))
    instants = instants.withColumn("earlier", F.last("change", ignorenulls=True).over(history))

    own_day = instants.where(F.col("day") == F.to_date("ts")).select("member_id", "ts", "here", "earlier", F.explode("here").alias("own"))
    previous = F.coalesce(elsewhere("here", "ts", F.col("own.place")), F.col("earlier"))
    return (
        own_day.withColumn("previous", previous)
        .where(F.col("previous.ts") >= F.col("ts") - limit)
        .select(
            "member_id",
            "ts",
            "own.location_id",
            "own.city",
            F.col("previous.ts").alias("previous_ts"),
            F.col("previous.visit.location_id").alias("previous_location_id"),
            F.col("previous.visit.city").alias("previous_city"),
        )
    )
