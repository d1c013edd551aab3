"""Attaching flags to hourly rows.

The established report pairs every hourly row with the flags of every
located row that shares its local hour, member, initiator and terminal; the
location itself is only required to be non-null.  n located rows on one key
therefore give n * n report rows with flags crossed between places, and a
row with a null member, initiator or terminal gets null flags.

Flags and hourly rows are the same scored rows, so instead of joining the
scored frame with itself (which would compute the scoring twice) a window
over the four keys gathers each key's located flag sets and
``explode_outer`` pairs them with every row of the key.  The window's keys
extend the partitioning by member and part of its history that the scoring
left in place, so it needs no shuffle.  A key's set holds one entry per located hourly row,
at most one per location.

Sums and counts over the report need no pairs: :func:`with_copies` says how
often the report repeats each hourly row and each row's flags.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..config import FLAG_COLUMNS
from .hourly import HOURLY_COLUMNS, PART

REPORT_COLUMNS = (*HOURLY_COLUMNS, *FLAG_COLUMNS)
ATTACH_KEYS = ("member_id", "local_date", "local_hour_ts", "initiated_by", "terminal_id")


def flags_set(cols=FLAG_COLUMNS) -> Column:
    """How many of the flags are 1; a null flag is not."""
    return reduce(add, [F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) for c in cols])


def _shared_key(scored: DataFrame) -> WindowSpec:
    """Rows that share flags; the part, if there is one, follows from member and date."""
    return Window.partitionBy(*(c for c in (PART,) if c in scored.columns), *ATTACH_KEYS)


def _keys_present() -> Column:
    return F.col("member_id").isNotNull() & F.col("initiated_by").isNotNull() & F.col("terminal_id").isNotNull()


def attach_flags(scored: DataFrame, flag_columns=FLAG_COLUMNS) -> DataFrame:
    """Every hourly row once per located partner, or once with null flags."""
    key = _shared_key(scored)
    partner = F.when(F.col("location_id").isNotNull(), F.struct(*flag_columns))
    partners = F.when(_keys_present(), F.collect_list(partner).over(key))
    gathered = scored.select(*HOURLY_COLUMNS, partners.alias("_partners"))
    paired = gathered.select(*HOURLY_COLUMNS, F.explode_outer("_partners").alias("_partner"))
    return paired.select(*HOURLY_COLUMNS, *[F.col(f"_partner.{c}").alias(c) for c in flag_columns])


def attach_own_flags(scored: DataFrame, flag_columns=FLAG_COLUMNS) -> DataFrame:
    """Each hourly row with the flags computed for that same row."""
    return scored.select(*HOURLY_COLUMNS, *flag_columns)


def with_copies(scored: DataFrame) -> DataFrame:
    """Hourly rows with their own flags, and how often :func:`attach_flags` repeats them.

    ``row_copies`` is the number of report rows made of the hourly row,
    ``flagged_copies`` how many of those carry any flag, and ``flag_copies``
    the number of report rows that carry this row's flags, 0 if none does.
    ``unflagged`` marks rows without a partner, whose report row has null flags.
    """
    key = _shared_key(scored)
    gives = _keys_present() & F.col("location_id").isNotNull()
    return scored.select(
        *REPORT_COLUMNS,
        F.greatest(F.count_if(gives).over(key), F.lit(1)).alias("row_copies"),
        F.when(gives, F.count(F.lit(1)).over(key)).otherwise(0).alias("flag_copies"),
        F.count_if(gives & (flags_set() > 0)).over(key).alias("flagged_copies"),
        (F.count_if(gives).over(key) == 0).alias("unflagged"),
    )


def with_own_copies(scored: DataFrame) -> DataFrame:
    """The same for :func:`attach_own_flags`, which repeats nothing."""
    one = F.lit(1).cast("long")
    flagged = (flags_set() > 0).cast("long")
    return scored.select(
        *REPORT_COLUMNS,
        one.alias("row_copies"),
        one.alias("flag_copies"),
        flagged.alias("flagged_copies"),
        F.lit(False).alias("unflagged"),
    )
