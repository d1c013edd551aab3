"""Event grain: transactions grouped per instant, member, place and type.

Every event-level frame is hash-partitioned by (member_id, minute_ts).  The
hot keys of a loyalty ledger are members (a shared walk-in card can carry a
large share of all rows), and splitting each member by minute spreads even
that card's busiest hour over many tasks.  All later event work, the expiry
merge and the sums per minute run on that same partitioning, so the ledger is
shuffled once after the identification join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BARCODE, EARN, EXPIRE, PHONE, REDEEM, Config
from ..functions import hour_floor, is_off_hours, minute_floor
from ..sources.schemas import LEDGER_COLUMNS
from .scan import running_total

EVENT_KEY = ("ts", "member_id", "location_id", "initiated_by", "terminal_id", "transaction_type_id")

ACTIVITY_MEASURES = (
    "earn_count",
    "phone_count",
    "barcode_count",
    "earn_points",
    "phone_points",
    "barcode_points",
    "redeem_count",
    "redeem_points",
    "offhour_redeem_count",
    "context_earn_count",
    "context_redeem_count",
)


def partition_by_member_minute(df: DataFrame) -> DataFrame:
    """Add ``hour_ts`` and ``minute_ts``, and hash-partition by (member_id, minute_ts)."""
    df = df.withColumns({"hour_ts": hour_floor("ts"), "minute_ts": minute_floor("ts")})
    return df.repartition("member_id", "minute_ts")


def with_id_type(activity: DataFrame, ids: DataFrame, mark_matches: bool = False) -> DataFrame:
    """Left-join identification rows by member and transaction id.

    Each matching row yields one output row; a transaction without a match
    keeps one row with a null ``id_type_id``.  With ``mark_matches`` a boolean
    ``matched`` column tells the two kinds of null apart.
    """
    right = ids.select(
        F.col("transaction_id").alias("_tid"),
        F.col("member_id").alias("_mid"),
        "id_type_id",
        F.lit(True).alias("matched"),
    )
    joined = activity.join(right, (F.col("id") == F.col("_tid")) & (F.col("member_id") == F.col("_mid")), "left")
    cols = [c for c in activity.columns] + ["id_type_id"]
    if mark_matches:
        return joined.select(*cols, F.coalesce(F.col("matched"), F.lit(False)).alias("matched"))
    return joined.select(*cols)


def identification_counts(ids: DataFrame) -> DataFrame:
    """Per (transaction, member): identification rows, and those by phone or card.

    Attaching these counts instead of the rows themselves gives the same
    channel sums as the row-multiplying join, keeps one row per transaction
    through the big shuffle, and lets per-transaction counts stay exact.
    The rows are shuffled by transaction alone, as the merged ledger is, so
    the join after the counting needs no second shuffle.
    """
    return ids.repartition("transaction_id").groupBy("transaction_id", "member_id").agg(
        F.count(F.lit(1)).alias("id_matches"),
        F.count_if(F.col("id_type_id") == PHONE).alias("id_phone"),
        F.count_if(F.col("id_type_id") == BARCODE).alias("id_barcode"),
    )


def with_id_counts(activity: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the identification counts, unless ``activity`` has them already."""
    if "id_matches" in activity.columns:
        return activity
    counts = identification_counts(ids).withColumnRenamed("member_id", "_mid")
    joined = activity.join(
        counts, (F.col("id") == F.col("transaction_id")) & (F.col("member_id") == F.col("_mid")), "left"
    )
    return joined.select(
        *activity.columns,
        F.coalesce("id_matches", F.lit(0)).alias("id_matches"),
        F.coalesce("id_phone", F.lit(0)).alias("id_phone"),
        F.coalesce("id_barcode", F.lit(0)).alias("id_barcode"),
    )


def _count(cond, weight) -> F.Column:
    """Rows the identification join would yield for qualifying transactions."""
    return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("long")


def activity_events(activity: DataFrame, ids: DataFrame, cfg: Config) -> DataFrame:
    """One row per instant, member, dims and type, with channel counts and sums.

    Counts and sums equal those over the identification join's rows: a
    transaction matched by two identification rows counts twice, and an
    unmatched one counts in the totals but in no channel.  The result carries
    ``hour_ts``, ``minute_ts``, ``offhour_earn_tx`` (off-hours earn transactions,
    each counted once) and the within-minute off-hours columns of
    :func:`mark_offhour_within`; :func:`with_offhour_running` completes the
    running count where a caller needs it per event.
    """
    tx = partition_by_member_minute(with_id_counts(activity, ids))
    return mark_offhour_within(_per_event(tx, _activity_measures(cfg)), cfg)


def _per_event(tx: DataFrame, measures: dict[str, Column], extra_keys: tuple[str, ...] = ()) -> DataFrame:
    keys = ("member_id", "minute_ts", "hour_ts", *(k for k in EVENT_KEY if k != "member_id"), *extra_keys)
    return tx.groupBy(*keys).agg(*(value.alias(name) for name, value in measures.items()))


def _activity_measures(cfg: Config) -> dict[str, Column]:
    earn = F.col("transaction_type_id") == EARN
    redeem = F.col("transaction_type_id") == REDEEM
    off = is_off_hours("ts", cfg.off_hours)
    rows = F.greatest(F.col("id_matches"), F.lit(1))
    points = F.col("points")
    has_id = F.col("id").isNotNull()
    has_points = points.isNotNull()
    return {
        "earn_count": _count(earn & has_id, rows),
        "phone_count": _count(earn & has_points, F.col("id_phone")),
        "barcode_count": _count(earn & has_points, F.col("id_barcode")),
        "earn_points": F.sum(F.when(earn, points * rows)),
        "phone_points": F.sum(F.when(earn & (F.col("id_phone") > 0), points * F.col("id_phone"))),
        "barcode_points": F.sum(F.when(earn & (F.col("id_barcode") > 0), points * F.col("id_barcode"))),
        "redeem_count": _count(redeem & has_id, rows),
        "redeem_points": F.sum(F.when(redeem, points * rows)),
        "offhour_redeem_count": _count(redeem & off, rows),
        "context_earn_count": _count(earn, rows),
        "context_redeem_count": _count(redeem, rows),
        "offhour_earn_tx": F.count_if(earn & off).cast("long"),
    }


def _expiry_measures() -> dict[str, Column]:
    is_expiry = F.col("transaction_type_id") == EXPIRE
    return {
        "expired_points": F.sum(F.when(is_expiry, F.col("points"))),
        "expired_count": F.count(F.when(is_expiry, F.col("id"))),
    }


def mark_offhour_within(events: DataFrame, cfg: Config) -> DataFrame:
    """Add the within-minute part of the running off-hours earn count.

    ``offhour_earn_event`` is 1 on an off-hours earn event row;
    ``offhour_earn_within`` counts such rows of the member in the same minute
    with ts <= this ts (equal timestamps share one value).  The window is
    partitioned by (member, minute), the frame's own partitioning.
    """
    earn_off = (F.col("transaction_type_id") == EARN) & is_off_hours("ts", cfg.off_hours)
    marked = events.withColumn("offhour_earn_event", earn_off.cast("long"))
    within = Window.partitionBy("member_id", "minute_ts").orderBy("ts")
    return marked.withColumn("offhour_earn_within", F.sum("offhour_earn_event").over(within))


def with_offhour_running(events: DataFrame) -> DataFrame:
    """Running count of the member's off-hours earn event rows with ts <= this ts.

    The within-minute count plus the member's total of earlier minutes, from the
    two-level scan of :func:`.scan.running_total`.
    """
    before = running_total(
        events, ["member_id"], "minute_ts", "offhour_earn_event", include_current_chunk=False, name="_oh_before"
    )
    return before.withColumn(
        "offhour_earn_running", (F.col("offhour_earn_within") + F.col("_oh_before")).cast("long")
    ).drop("_oh_before")


def expiry_events(expiries: DataFrame) -> DataFrame:
    """Posted expiries grouped to the event grain: expired points and count."""
    return _per_event(partition_by_member_minute(expiries), _expiry_measures())


def all_events(transactions: DataFrame, ids: DataFrame, cfg: Config, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`activity_events` and :func:`expiry_events` in one frame.

    ``is_expiry`` tells them apart; each kind has nulls in the other's columns.
    The ledger is merged and shuffled once for both.  Transactions that differ in
    ``extra_keys`` are kept apart.
    """
    tx = partition_by_member_minute(with_id_counts(transactions, ids))
    activity, expiry = _activity_measures(cfg), _expiry_measures()
    marked = mark_offhour_within(_per_event(tx, activity | expiry, extra_keys), cfg)
    is_expiry = F.col("transaction_type_id") == EXPIRE
    of_activity = (*activity, "offhour_earn_event", "offhour_earn_within")
    return marked.withColumns(
        {c: F.when(~is_expiry, F.col(c)) for c in of_activity}
        | {c: F.when(is_expiry, F.col(c)) for c in expiry}
        | {"is_expiry": is_expiry}
    )
