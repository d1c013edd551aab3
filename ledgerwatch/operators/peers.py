"""Members compared with others of their tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SIGNALS, Config
from .misuse import WHITE_SPACE


def tier_peer_outliers(hourly: DataFrame, members: DataFrame, cfg: Config) -> DataFrame:
    """Per member and signal: its usual hourly value beside those of its tier.

    The usual value is the mean of the member's hours, so that each member
    counts once among its peers.  An outlier lies more than the signal's k
    deviations above their mean.  Members without a tier form one.
    """
    usual = {s.measure: F.avg(F.abs(s.measure) if s.absolute else F.col(s.measure)) for s in SIGNALS}
    means = hourly.groupBy("member_id").agg(*(mean.alias(name) for name, mean in usual.items()))
    lines = [F.struct(F.lit(s.measure).alias("signal"), F.lit(s.k).alias("k"), F.col(s.measure).alias("usual_value")) for s in SIGNALS]
    tier = F.coalesce(F.lower(F.btrim("tier", F.lit(WHITE_SPACE))), F.lit(""))
    tiers = members.select("member_id", tier.alias("tier"))
    values = means.select("member_id", F.inline(F.array(*lines))).where("usual_value is not null")
    values = values.join(tiers, "member_id", "left").withColumn("tier", F.coalesce("tier", F.lit("")))
    peers = values.groupBy("tier", "signal").agg(
        F.count("*").alias("peers"), F.avg("usual_value").alias("peer_mean"), F.stddev_samp("usual_value").alias("peer_sd")
    )
    above = F.col("usual_value") - F.col("peer_mean") > F.col("k") * F.col("peer_sd") + cfg.tolerance
    return values.join(peers, ["tier", "signal"]).select(
        "member_id",
        "signal",
        F.nullif("tier", F.lit("")).alias("tier"),
        "usual_value",
        "peers",
        "peer_mean",
        "peer_sd",
        F.when(above, 1).otherwise(0).alias("outlier"),
    )
