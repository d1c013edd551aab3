"""Hourly grain: activity and expiry events merged and rolled up per hour.

Events and expiries arrive hash-partitioned by (member_id, minute_ts); the
merge and the sums per minute keep that partitioning, so neither shuffles
again.  Minutes are then partitioned by member, and by local date as well for
busy members (:func:`with_parts`), and summed to hours by
:func:`hours_of_minutes`, which also completes the running off-hours earn count
from the member's earlier minutes and parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DIMS, EARN, HOURLY_MEASURES, Config
from ..functions import hour_floor, is_off_hours, local_date, ntz_literal, shift_hours
from .events import ACTIVITY_MEASURES
from .filters import local_lookback, lookback
from .ledger import standing_at
from .scan import running_total

# Origin of the whole-minute index used to order minutes in range frames.
_EPOCH = datetime(1970, 1, 1)

MERGED_COLUMNS = (
    "ts",
    "member_id",
    *DIMS,
    "earn_points",
    "earn_count",
    "phone_count",
    "barcode_count",
    "redeem_points",
    "redeem_count",
    "phone_points",
    "barcode_points",
    "offhour_earn_running",
    "offhour_redeem_count",
    "context_earn_count",
    "context_redeem_count",
    "expired_points",
    "expired_count",
)

HOURLY_KEY = ("hour_ts", "member_id", *DIMS)
HOURLY_COLUMNS = ("hour_ts", "local_hour_ts", "local_date", "member_id", *DIMS, *HOURLY_MEASURES)

# The part of a member's history that a row belongs to: its local date for a
# busy member, null for the others, whose history is one part.
PART = "part_local_date"

# Transactions from which on a member is busy: more than one task should score.
BUSY = 500_000

# Event columns carried through the merge besides the measures:
# the within-minute off-hours count is weighted like a measure, the rest not.
_WEIGHTED_EXTRA = ("offhour_earn_within",)
_UNWEIGHTED_EXTRA = ("offhour_earn_event", "offhour_earn_tx")


def merge_expiries(events: DataFrame, expiries: DataFrame) -> DataFrame:
    """Full outer pairing of events and expiries of one member at one instant.

    m events and n expiries at an instant give m * n rows.  Each dim takes the
    event's value, or the expiry's where the event's is null; every dim is
    decided by itself.  This is the literal pairing;
    :func:`instant_weighted_rows` gives the same hourly sums without building
    all pairs.
    """
    x = expiries.select(
        *[F.col(c).alias(f"_x_{c}") for c in ("ts", "member_id", "minute_ts", *DIMS)],
        "expired_points",
        "expired_count",
    )
    joined = events.join(
        x,
        (F.col("member_id") == F.col("_x_member_id"))
        & (F.col("minute_ts") == F.col("_x_minute_ts"))
        & (F.col("ts") == F.col("_x_ts")),
        "full",
    )
    keys = {c: F.coalesce(c, f"_x_{c}") for c in ("ts", "member_id", *DIMS)}
    return joined.select(
        *[keys[c].alias(c) for c in ("ts", "member_id", *DIMS)],
        *[c for c in MERGED_COLUMNS if c not in ("ts", "member_id", *DIMS)],
    )


def merge_expiries_union(events: DataFrame, expiries: DataFrame) -> DataFrame:
    """Events and expiries as separate rows, each expiry at its own place."""
    e = events.select(*[c for c in MERGED_COLUMNS if c not in ("expired_points", "expired_count")])
    x = expiries.select("ts", "member_id", *DIMS, "expired_points", "expired_count")
    return e.unionByName(x, allowMissingColumns=True).select(*MERGED_COLUMNS)


def _event_side(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    extra = [c for c in (*_WEIGHTED_EXTRA, *_UNWEIGHTED_EXTRA) if c in events.columns]
    measures = [m for m in ACTIVITY_MEASURES if m in events.columns]
    return events.select("ts", "member_id", *DIMS, "minute_ts", "hour_ts", *measures, *extra, *carry)


def instant_weighted_rows(events: DataFrame, expiries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose hourly sums equal those of :func:`merge_expiries`' pairs.

    At an instant with m events and n expiries, each event's measures count n
    times and each event row carries the instant's expired totals; expiries of
    an instant without events stay rows of their own.  Only an event with a
    null dim is paired with the instant's expiries one by one, because each of
    them may fill in another place.  A window per (member, instant) replaces
    the full outer join, so the frame keeps its (member_id, minute_ts)
    partitioning.  ``_w`` is each event row's multiplicity; ``carry`` names
    event columns kept as they are (null on expiry rows).
    """
    e = _event_side(events, carry).withColumn("_is_expiry", F.lit(False))
    x = expiries.select(
        "ts", "member_id", *DIMS, "minute_ts", "hour_ts", "expired_points", "expired_count", F.lit(True).alias("_is_expiry")
    )
    return _weighted(e.unionByName(x, allowMissingColumns=True))


def _weighted(both: DataFrame) -> DataFrame:
    """:func:`instant_weighted_rows` of events and expiries that are in one frame."""
    is_event = ~F.col("_is_expiry")
    instant = Window.partitionBy("member_id", "minute_ts", "ts")
    # One entry per place with expiries at the instant.
    expiry = F.when(F.col("_is_expiry"), F.struct(*DIMS, "expired_points", "expired_count"))
    both = both.withColumns(
        {
            "_m": F.count_if(is_event).over(instant),
            "_n": F.count_if(F.col("_is_expiry")).over(instant),
            "_xp": F.sum("expired_points").over(instant),
            "_xc": F.sum("expired_count").over(instant),
            "_partners": F.collect_list(expiry).over(instant),
        }
    )
    kept = both.where(~F.col("_is_expiry") | (F.col("_m") == 0))
    has_gap = reduce(or_, [F.col(c).isNull() for c in DIMS])
    partners = F.when(is_event & has_gap & (F.col("_n") > 0), F.sort_array("_partners"))
    others = [c for c in kept.columns if c != "_partners"]
    kept = kept.select(*others, F.posexplode_outer(partners).alias("_nth", "_partner"))
    paired = F.col("_partner").isNotNull()
    weight = F.when(paired, 1).otherwise(F.greatest(F.col("_n"), F.lit(1)))
    out = {c: F.when(is_event, F.col(c) * weight) for c in both.columns if c in (*ACTIVITY_MEASURES, *_WEIGHTED_EXTRA)}
    # Counted once per event, however many pairs it has.
    out |= {c: F.when(F.coalesce("_nth", F.lit(0)) == 0, F.col(c)) for c in both.columns if c in _UNWEIGHTED_EXTRA}
    out |= {c: F.coalesce(c, f"_partner.{c}") for c in DIMS}
    for c, total in (("expired_points", "_xp"), ("expired_count", "_xc")):
        out[c] = F.when(paired, F.col(f"_partner.{c}")).when(is_event, F.col(total)).otherwise(F.col(c))
    out["_w"] = F.when(is_event, weight.cast("long"))
    return kept.withColumns(out).drop("_m", "_n", "_xp", "_xc", "_is_expiry", "_nth", "_partner")


def union_rows(events: DataFrame, expiries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Events and expiries as separate rows, for the hourly grouping."""
    e = _event_side(events, carry).withColumn("_w", F.lit(1).cast("long"))
    x = expiries.select("ts", "member_id", *DIMS, "minute_ts", "hour_ts", "expired_points", "expired_count")
    return e.unionByName(x, allowMissingColumns=True)


def merged_rows(events: DataFrame, expiries: DataFrame, cfg: Config, carry: tuple[str, ...] = ()) -> DataFrame:
    """The merge the configuration asks for, ready for the hourly grouping."""
    if cfg.expiry_merge == "union":
        return union_rows(events, expiries, carry)
    return instant_weighted_rows(events, expiries, carry)


def merged_events(both: DataFrame, cfg: Config, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`merged_rows` of the events and expiries of :func:`.events.all_events`."""
    rows = _event_side(both, ("expired_points", "expired_count", "is_expiry", *carry)).withColumnRenamed("is_expiry", "_is_expiry")
    if cfg.expiry_merge == "union":
        return rows.withColumn("_w", F.when(~F.col("_is_expiry"), F.lit(1).cast("long"))).drop("_is_expiry")
    return _weighted(rows)


def _sum(c: str) -> F.Column:
    return F.sum(c).cast("long")


def minute_sums(merged: DataFrame, cfg: Config, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum merged rows per minute, member and dims; add local time.

    Rows whose local date falls before the lookback are dropped.  The off-hours
    earn count is left in parts (``_oh_*`` and ``_w_sum``) for
    :func:`hours_of_minutes`.
    """
    sums = [_sum(m).alias(m) for m in HOURLY_MEASURES if m != "offhour_earn_count"]
    sums += [
        _sum("offhour_earn_within").alias("_oh_within_sum"),
        _sum("_w").alias("_w_sum"),
        _sum("offhour_earn_event").alias("_oh_events"),
        _sum("offhour_earn_tx").alias("_oh_tx"),
    ]
    grouped = merged.groupBy("member_id", "minute_ts", "hour_ts", *DIMS, *extra_keys).agg(*sums)
    local = grouped.withColumn("local_hour_ts", shift_hours("hour_ts", cfg.offset_hours))
    local = local.withColumn("local_date", local_date("local_hour_ts"))
    return local_lookback(local, cfg)


def busy_members(transactions: DataFrame, busy: int = BUSY) -> list[int]:
    """Members with at least ``busy`` transactions: at most one for each ``busy`` rows."""
    counts = transactions.groupBy("member_id").agg(F.count(F.lit(1)).alias("_transactions"))
    return [r[0] for r in counts.where(F.col("_transactions") >= busy).select("member_id").collect()]


def with_parts(minutes: DataFrame, busy: Sequence[int]) -> DataFrame:
    """Add ``part_local_date`` and partition by member and, if anyone is busy, by part.

    A busy member's history is spread over many tasks day by day; any other
    fits in one task, which saves a summary per member and day.
    """
    if not busy:
        return minutes.withColumn(PART, F.lit(None).cast("date")).repartition("member_id")
    part = F.when(F.col("member_id").isin(list(busy)), F.col("local_date"))
    return minutes.withColumn(PART, part).repartition("member_id", PART)


def _offhour_part(minutes: DataFrame, cfg: Config, part: str, split: bool) -> DataFrame:
    """``minutes`` with ``offhour_earn_count``: what each row adds to its hour's count.

    ``running`` mode: each event contributes its running count of the
    member's off-hours earn events so far, i.e. the within-minute count plus
    the total of all earlier minutes; the latter comes from a window over
    earlier minutes of the same part plus the totals of earlier parts.
    ``per_hour`` mode: off-hours earn transactions.
    """
    if cfg.offhour_earn == "per_hour":
        return minutes.withColumn("offhour_earn_count", F.col("_oh_tx"))
    minute_index = F.timestamp_diff("MINUTE", ntz_literal(_EPOCH), F.col("minute_ts")).cast("long")
    earlier_minutes = (
        Window.partitionBy("member_id", part).orderBy(minute_index).rangeBetween(Window.unboundedPreceding, -1)
    )
    with_here = minutes.withColumn("_oh_here", F.coalesce(F.sum("_oh_events").over(earlier_minutes), F.lit(0)))
    before = F.col("_oh_here")
    if split:
        with_here = running_total(with_here, ["member_id"], part, "_oh_events", name="_oh_parts")
        before = before + F.col("_oh_parts")
    return with_here.withColumn("offhour_earn_count", F.col("_oh_within_sum") + before * F.col("_w_sum"))


def hours_of_minutes(minutes: DataFrame, cfg: Config, part: str = "local_date", split: bool = True) -> DataFrame:
    """Sum the rows of :func:`minute_sums` per stored hour: the 21 hourly columns.

    Measures are null when every input is null, so an expiry-only hour has
    null counts.  ``part`` names the column that splits a member's history;
    without ``split``, every history is one part, and ``minutes`` is read once.
    """
    extra = [c for c in minutes.columns if c not in (*HOURLY_COLUMNS, "minute_ts") and not c.startswith("_")]
    keys = [c for c in HOURLY_COLUMNS if c not in HOURLY_MEASURES]
    hours = _offhour_part(minutes, cfg, part, split).groupBy(*keys, *extra).agg(*[_sum(m).alias(m) for m in HOURLY_MEASURES])
    return hours.select(*HOURLY_COLUMNS, *extra)


def additive(cfg: Config) -> bool:
    """Whether an hourly row is the sum of its transactions, whatever else the member did."""
    return cfg.offhour_earn == "per_hour" and cfg.expiry_merge == "union"


def hours_standing_at(hours: DataFrame, cfg: Config) -> DataFrame:
    """The hourly rows of ``cfg``'s run, from rows kept apart by when their transactions stood.

    ``hours`` has the columns of :func:`.ledger.by_run`, and only sums that are :func:`additive`.
    """
    standing = local_lookback(lookback(standing_at(hours, cfg.as_of_ts), cfg, "hour_ts"), cfg)
    keys = [c for c in (*HOURLY_COLUMNS, PART) if c not in HOURLY_MEASURES]
    return standing.groupBy(*keys).agg(*[_sum(m).alias(m) for m in HOURLY_MEASURES]).select(*HOURLY_COLUMNS, PART)


def offhour_per_hour(activity: DataFrame, cfg: Config) -> DataFrame:
    """Off-hours earn transactions per hourly key, each transaction once."""
    tx = activity.withColumn("hour_ts", hour_floor("ts"))
    earn_off = (F.col("transaction_type_id") == EARN) & is_off_hours("ts", cfg.off_hours)
    grouped = tx.groupBy("hour_ts", "member_id", *DIMS).agg(F.count_if(earn_off).cast("long").alias("offhour_earn_count"))
    local = grouped.withColumn("_ld", local_date(shift_hours("hour_ts", cfg.offset_hours)))
    return local_lookback(local, cfg, on="_ld").drop("_ld")
