"""From points earned in flagged hours to the transactions that spent them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import EARN, POSTED
from ..functions import hour_floor, minute_floor
from .hourly import HOURLY_KEY
from .scan import running_total

#: A member's points are looked at in blocks of this many.  Every transaction
#: moves at least one point, so a block has at most two rows for each of them.
_POINTS_PER_BLOCK = 1_000_000
_NEVER_SPENT = 2**63 - 1


def points_in_order(current_ledger: DataFrame) -> DataFrame:
    """Posted credits and debits with the points they move, counted per member.

    A credit from ``start`` to ``end`` gave the member's points of these numbers,
    a debit took them.  A last debit without an id stands for what is not spent
    yet.  ``current_ledger`` is read more than once.  A member's rows are summed
    by minute, then over minutes, so that no task gets a whole history.
    """
    moved = current_ledger.where((F.col("status") == POSTED) & (F.col("points") != 0)).select(
        "member_id", "id", "ts", "transaction_type_id", "location_id", "initiated_by", "terminal_id",
        (F.col("points") > 0).alias("credit"),
        F.abs("points").alias("amount"),
        minute_floor("ts").alias("minute"),
    )
    in_minute = F.sum("amount").over(Window.partitionBy("member_id", "credit", "minute").orderBy("ts", "id"))
    summed = running_total(moved.withColumn("_now", in_minute), ["member_id", "credit"], "minute", "amount", name="_earlier")
    end = F.col("_earlier") + F.col("_now")
    spans = summed.withColumn("start", end - F.col("amount")).withColumn("end", end).drop("_now", "_earlier", "amount", "minute")
    spent = F.coalesce(F.sum(F.when(~F.col("credit"), F.col("amount"))), F.lit(0)).alias("start")
    unspent = moved.groupBy("member_id").agg(spent).select("member_id", F.lit(False).alias("credit"), "start", F.lit(_NEVER_SPENT).alias("end"))
    return spans.unionByName(unspent, allowMissingColumns=True)


def trace_points(in_order: DataFrame, flagged_hours: DataFrame) -> DataFrame:
    """One row per earn of a flagged hour and debit that takes points from it, and one for what remains.

    ``in_order`` comes from :func:`points_in_order` and is read twice;
    ``flagged_hours`` has hourly keys.  Wherever a credit or a debit starts, the
    latest credit and the latest debit so far meet; their common points end with
    the first of them.
    """
    row = F.struct("start", "end", "id", "ts", "transaction_type_id", "location_id", "initiated_by", "terminal_id")
    starts = in_order.select(
        "member_id",
        F.floor(F.col("start") / _POINTS_PER_BLOCK).alias("block"),
        "start",
        F.when(F.col("credit"), row).alias("earn"),
        F.when(~F.col("credit"), row).alias("debit"),
    )
    sides = ("earn", "debit")
    latest = [F.max(side).alias(side) for side in sides]
    earlier = Window.partitionBy("member_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = starts.groupBy("member_id", "block").agg(*latest)
    before = before.select("member_id", "block", *(F.max(side).over(earlier).alias(f"_{side}") for side in sides))
    so_far = Window.partitionBy("member_id", "block").orderBy("start")
    met = starts.groupBy("member_id", "block", "start").agg(*latest).join(before, ["member_id", "block"])
    met = met.select("member_id", "start", *(F.coalesce(F.max(side).over(so_far), f"_{side}").alias(side) for side in sides))
    traced = met.where(F.col("earn.transaction_type_id") == EARN).select(
        "member_id",
        F.col("earn.id").alias("earn_id"),
        F.col("debit.id").alias("debit_id"),
        F.col("debit.transaction_type_id").alias("debit_type_id"),
        F.col("debit.ts").alias("debit_ts"),
        F.col("debit.location_id").alias("debit_location_id"),
        (F.least("earn.end", "debit.end") - F.col("start")).alias("points"),
        hour_floor("earn.ts").alias("hour_ts"),
        *(F.col(f"earn.{c}") for c in HOURLY_KEY if c not in ("hour_ts", "member_id")),
    )
    same = reduce(and_, [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in HOURLY_KEY])
    found = traced.where("points > 0").alias("t").join(flagged_hours.alias("f"), same, "left_semi")
    return found.drop(*(c for c in HOURLY_KEY if c != "member_id"))
