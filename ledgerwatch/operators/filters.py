"""Row filters: eligibility, the lookback window, off hours and narrowing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ACTIVITY_TYPES, EXPIRE, POSTED, Config, signal_for
from ..functions import is_off_hours, ntz_literal


def lookback(df: DataFrame, cfg: Config, ts: str = "ts") -> DataFrame:
    """Keep rows whose calendar date of ``ts`` is on or after the first day of
    the lookback (as_of's date minus lookback_days - 1).  There is no upper
    bound, so future-dated rows stay.  Written as a timestamp bound so that it
    reaches the Parquet reader as a pushed filter."""
    if cfg.first_date is None:
        return df
    return df.where(F.col(ts) >= ntz_literal(cfg.first_date))


def local_lookback(df: DataFrame, cfg: Config, on: str = "local_date") -> DataFrame:
    """The same cutoff applied to a local date column."""
    if cfg.first_date is None:
        return df
    return df.where(F.col(on) >= F.lit(cfg.first_date))


def posted(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == POSTED)


def eligible_activity(ledger: DataFrame, cfg: Config) -> DataFrame:
    """Posted earns and redemptions inside the lookback."""
    kept = ledger.where((F.col("status") == POSTED) & F.col("transaction_type_id").isin(list(ACTIVITY_TYPES)))
    return lookback(kept, cfg)


def eligible_expiries(ledger: DataFrame, cfg: Config) -> DataFrame:
    """Posted expiries inside the lookback."""
    kept = ledger.where((F.col("status") == POSTED) & (F.col("transaction_type_id") == EXPIRE))
    return lookback(kept, cfg)


def eligible_events(ledger: DataFrame, cfg: Config) -> DataFrame:
    """Posted earns, redemptions and expiries inside the lookback, as one pass."""
    kept = ledger.where((F.col("status") == POSTED) & F.col("transaction_type_id").isin([*ACTIVITY_TYPES, EXPIRE]))
    return lookback(kept, cfg)


def eligible_transactions(ledger: DataFrame, cfg: Config) -> DataFrame:
    """Both branches in one frame, labelled 'activity' and 'expiry'."""
    activity = eligible_activity(ledger, cfg).withColumn("branch", F.lit("activity"))
    expiry = eligible_expiries(ledger, cfg).withColumn("branch", F.lit("expiry"))
    return activity.unionByName(expiry)


def off_hours_only(df: DataFrame, cfg: Config, ts: str = "ts") -> DataFrame:
    """Rows made in off hours, judged on the stored clock."""
    return df.where(is_off_hours(ts, cfg.off_hours))


def for_members(df: DataFrame, members: Iterable[int]) -> DataFrame:
    """Narrow any stage to some members.  Every join, grouping and history of
    the pipeline is within one member, so narrowing the inputs leaves every
    value of the kept members unchanged."""
    ids = sorted({int(m) for m in members})
    return df.where(F.col("member_id").isin(ids))


def all_flagged(signals: Iterable[str]) -> Column:
    """Whether every named flag is 1; false for a null or 0 flag."""
    names = [signal_for(s).flag_col for s in signals]
    if not names:
        raise ValueError("name at least one signal")
    cond = F.lit(True)
    for name in names:
        cond = cond & F.coalesce(F.col(name) == 1, F.lit(False))
    return cond


def flagged(report: DataFrame, signals: Iterable[str]) -> DataFrame:
    """Rows on which every named flag is 1."""
    return report.where(all_flagged(signals))
