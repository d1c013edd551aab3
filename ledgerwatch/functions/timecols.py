"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

All times stay wall-clock values without a zone, so results never depend on
the session time zone or daylight saving.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import OFF_HOURS


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """The timestamp truncated to its whole hour, still without zone."""
    ts = col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minute_floor(ts: Column | str) -> Column:
    """The timestamp truncated to its whole minute, still without zone."""
    ts = col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def shift_hours(ts: Column | str, hours: int) -> Column:
    """Add a fixed number of hours; no daylight saving applies."""
    return col(ts) + F.make_dt_interval(hours=F.lit(int(hours)))


def local_date(local_ts: Column | str) -> Column:
    return col(local_ts).cast("date")


def is_off_hours(ts: Column | str, hours: tuple[int, ...] = OFF_HOURS) -> Column:
    """True when the stored-clock hour of ``ts`` is one of ``hours``."""
    return F.hour(col(ts)).isin(list(hours))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, both already on the hour."""
    return F.timestamp_diff("HOUR", col(start), col(end)).cast("int")


def ntz_literal(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal; plain datetime literals would carry a zone."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_local_time(df, offset_hours: int, ts: str = "ts"):
    """Add hour bucket, local hour and local date of ``ts``."""
    return df.withColumns(
        {"hour_ts": hour_floor(ts)}
    ).withColumns(
        {"local_hour_ts": shift_hours("hour_ts", offset_hours)}
    ).withColumns(
        {"local_date": local_date("local_hour_ts")}
    )
