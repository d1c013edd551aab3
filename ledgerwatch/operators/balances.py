"""Points balances: spells in which a member had spent more than was earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import EARN, POSTED, REDEEM, REVERSED
from .scan import running_total


def _running(df: DataFrame, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the member's instants so far, by day and within the day."""
    today = F.sum(value).over(Window.partitionBy("member_id", "date").orderBy("ts"))
    summed = running_total(df.withColumn("_today", today), ["member_id"], "date", value, name="_earlier")
    return summed.withColumn(name, F.col("_earlier") + F.col("_today")).drop("_today", "_earlier")


def balance_overdrafts(current_ledger: DataFrame) -> DataFrame:
    """Longest runs of a member's successive instants with a balance below 0.

    The balance counts posted rows of all types; rows that share an instant
    count together, and null points as 0.  ``reversed_points`` are the earns
    taken back from before the run or at its start, a common cause of it.
    """
    points, posted = F.coalesce("points", F.lit(0)), F.col("status") == POSTED
    taken_back = (F.col("status") == REVERSED) & (F.col("transaction_type_id") == EARN)
    instants = current_ledger.where(posted | taken_back).groupBy("member_id", "ts").agg(
        F.count_if(posted).alias("rows"),
        F.sum(F.when(posted, points).otherwise(0)).alias("change"),
        F.sum(F.when(posted & (F.col("transaction_type_id") == REDEEM), points).otherwise(0)).alias("redeemed"),
        F.sum(F.when(taken_back, points).otherwise(0)).alias("taken_back"),
    )
    instants = _running(_running(instants.withColumn("date", F.to_date("ts")), "change", "balance"), "taken_back", "taken_back_so_far")
    instants = instants.where("rows > 0")
    below = F.col("balance") < 0
    begins = below & (F.col("balance") - F.col("change") >= 0)
    numbered = _running(instants.withColumn("begins", begins.cast("long")), "begins", "spell")
    # A spell's rows go on until the next one begins, so the first that is not below 0 ends it.
    return numbered.where("spell > 0").groupBy("member_id", "spell").agg(
        F.min("ts").alias("started_at"),
        F.min(F.when(~below, F.col("ts"))).alias("ended_at"),
        F.min(F.when(below, F.col("balance"))).alias("lowest_balance"),
        (-F.sum(F.when(below, F.col("redeemed")).otherwise(0))).alias("redeemed_points"),
        F.min_by("taken_back_so_far", "ts").alias("reversed_points"),
    ).drop("spell")
