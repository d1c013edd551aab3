"""Writers for the job outputs.

Every writer replaces the earlier output of its own run key (the report's
as_of date, the alert day, the whole table) by a newer version, even when the
new output is empty.  Read the tables with :func:`read_output`.
"""

from __future__ import annotations

import time
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import read_newest, write_version

RUN_KEY = "run_date"


def _replace(df: DataFrame, path: str, day: date | None) -> None:
    key = F.lit(day).cast("date").alias(RUN_KEY)
    write_version(df.select("*", key), df.sparkSession.range(1).select(key), path, time.time_ns())


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The newest output of every run key, with its ``run_date``."""
    return read_newest(spark, path, [RUN_KEY])


def write_report(report: DataFrame, path: str, as_of: datetime | date) -> None:
    """Write the report of one as_of, replacing that as_of's earlier output."""
    _replace(report, path, as_of.date() if isinstance(as_of, datetime) else as_of)


def write_daily_alerts(alerts: DataFrame, path: str, day: date) -> None:
    """Write one day's alerts, replacing that day's earlier output."""
    _replace(alerts, path, day)


def write_quarantine(rejected: DataFrame, path: str, day: date) -> None:
    """Write the rows that a check of one day found, with their reasons, replacing that day's earlier ones.

    For identifications without a matching transaction and transactions at
    unknown or closed places, whose checks return rejected rows only.
    """
    _replace(rejected, path, day)


def split_validated(validated: DataFrame, clean_path: str, quarantine_path: str, day: date) -> None:
    """Accepted rows of one day's validation to the clean table, rejected ones to the quarantine."""
    _replace(validated.where(F.col("reason").isNull()).drop("reason"), clean_path, day)
    _replace(validated.where(F.col("reason").isNotNull()), quarantine_path, day)
