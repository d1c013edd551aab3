"""The current ledger: raw deliveries merged to one row per transaction id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..config import to_datetime
from ..functions import ntz_literal
from ..sources.schemas import LEDGER_COLUMNS


def current_state(raw: DataFrame, owners: bool = False) -> DataFrame:
    """Keep, for every id, the delivery with the greatest ``ingested_at``.

    Deliveries equal in id and ingested_at are copies, so ordering by all
    columns picks one of them deterministically.  A later delivery wins even
    when it carries a null status.  The window is keyed by id only, which
    spreads evenly however skewed members or locations are.  It sorts each
    delivery once; a grouping by the greatest row would sort before the shuffle
    too, and few deliveries repeat an id.

    With ``owners``, a column of that name lists all known members that any of the
    id's deliveries was booked to.
    """
    columns = [c for c in LEDGER_COLUMNS if c in raw.columns]
    arrivals = _deliveries_of_an_id(columns)
    # Up to the latest delivery, which is the one kept.
    so_far = [F.collect_set("member_id").over(arrivals).alias("owners")] if owners else []
    replaced = F.lead(F.lit(True)).over(arrivals)
    return raw.select(*columns, *so_far, replaced.alias("_replaced")).where("_replaced is null").drop("_replaced")


def _deliveries_of_an_id(columns: Sequence[str]) -> WindowSpec:
    """Each id's deliveries in order of arrival."""
    return Window.partitionBy("id").orderBy("ingested_at", *(c for c in columns if c not in ("id", "ingested_at")))


def scorable(raw: DataFrame) -> DataFrame:
    """Deliveries without receipt numbers, which no score needs and which can be
    very long.  The merge orders deliveries by all their columns, so Spark
    cannot leave them out by itself."""
    return raw.drop("reference_no")


def as_known_at(raw: DataFrame, as_of: datetime | date | str) -> DataFrame:
    """The current ledger as it stood at ``as_of``: later deliveries unseen."""
    cutoff = ntz_literal(to_datetime(as_of))
    return current_state(raw.where(F.col("ingested_at") <= cutoff))


def with_replacements(raw: DataFrame) -> DataFrame:
    """Deliveries with ``replaced_at``: when the id's next delivery arrived, null for its latest.

    One pass over the deliveries that serves :func:`standing_at` for any number of
    past dates.  A copy is replaced by the next one at its own arrival.
    """
    return raw.withColumn("replaced_at", F.lead("ingested_at").over(_deliveries_of_an_id(raw.columns)))


def standing_at(deliveries: DataFrame, as_of: datetime | date | str) -> DataFrame:
    """The rows of :func:`as_known_at`, picked from those of :func:`with_replacements`."""
    cutoff = ntz_literal(to_datetime(as_of))
    replaced_later = F.col("replaced_at").isNull() | (F.col("replaced_at") > cutoff)
    return deliveries.where((F.col("ingested_at") <= cutoff) & replaced_later).drop("replaced_at")


def by_run(deliveries: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Deliveries with both of their times moved up to the next of ``runs``, null after the last.

    :func:`standing_at` picks the same rows for each of these runs as before, but
    few different times are left, so rows can be summed before it picks.
    """

    def next_run(ts: str) -> Column:
        return F.coalesce(*(F.when(F.col(ts) <= ntz_literal(run), ntz_literal(run)) for run in sorted(runs)))

    known = deliveries.where(F.col("ingested_at") <= ntz_literal(max(runs)))
    return known.withColumns({c: next_run(c) for c in ("ingested_at", "replaced_at")})
