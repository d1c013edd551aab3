"""A stored feed of alerts, to which every night adds what it raised and withdrew.

A night is published once its run date is named, so one that stops halfway adds
nothing and can be repeated.  The alerts that stand after a night follow from
the changes up to then; no earlier night is run again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import Config
from .operators.alerts import alert_changes, raised_alerts
from .sinks import RUN_KEY, read_output, write_daily_alerts
from .tables import stored_table

FEED = (
    "run_date date, change string, hour_ts timestamp_ntz, member_id long, location_id int, "
    "initiated_by int, terminal_id int, signal string"
)


def last_night(spark: SparkSession, root: str) -> date | None:
    """The last published run date."""
    return stored_table(spark, f"{root}/keys", f"{RUN_KEY} date").agg(F.max(RUN_KEY)).first()[0]


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """All published changes."""
    if last_night(spark, root) is None:
        return spark.createDataFrame([], FEED)
    return read_output(spark, root).select(*(field.split()[0] for field in FEED.split(", ")))


def publish_night(spark: SparkSession, root: str, report: DataFrame, cfg: Config) -> None:
    """Publish how the alerts of ``report`` differ from those standing, for hours that it still looks at.

    Nights are published in order.  A night given again changes nothing.
    """
    night, last = cfg.as_of_ts.date(), last_night(spark, root)
    if last is not None and night <= last:
        return
    standing = alert_feed(spark, root)
    if cfg.first_date is not None:
        standing = standing.where(F.to_date("hour_ts") >= F.lit(cfg.first_date))
    write_daily_alerts(alert_changes(standing, raised_alerts(report)), root, night)
