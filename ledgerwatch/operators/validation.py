"""Data-quality checks: rows the report cannot use, with a reason each.

Reference tables (transaction types, locations, tills) are small code
tables, and Spark picks the join from their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ACTIVITY_TYPES, EXPIRE, LOCAL_OFFSET_HOURS
from ..functions import local_date, shift_hours
from ..sources.schemas import LEDGER_COLUMNS

def ledger_validation(raw: DataFrame, types: DataFrame) -> DataFrame:
    """Every delivery with ``reason`` null (accepted) or the first problem found.

    null_status, unknown_type (code absent from the type table), null_points
    (earn, redeem or expiry without points), sign_mismatch (points against the
    type's expected sign).
    """
    codes = (types.select(F.col("transaction_type_id").alias("_type"), "points_sign"))
    joined = raw.join(codes, F.col("transaction_type_id") == F.col("_type"), "left")
    scored_types = list(ACTIVITY_TYPES) + [EXPIRE]
    reason = (
        F.when(F.col("status").isNull(), "null_status")
        .when(F.col("_type").isNull(), "unknown_type")
        .when(F.col("points").isNull() & F.col("transaction_type_id").isin(scored_types), "null_points")
        .when(
            F.col("points_sign").isin(1, -1) & (F.col("points") * F.col("points_sign") < 0),
            "sign_mismatch",
        )
    )
    return joined.select(*LEDGER_COLUMNS, reason.alias("reason"))


def identification_mismatches(ids: DataFrame, current: DataFrame) -> DataFrame:
    """Identification rows naming no current transaction, or another member."""
    owners = current.select(F.col("id").alias("_id"), F.col("member_id").alias("ledger_member_id"))
    joined = ids.join(owners, F.col("transaction_id") == F.col("_id"), "left")
    reason = F.when(F.col("_id").isNull(), "unknown_transaction").when(
        ~F.col("member_id").eqNullSafe(F.col("ledger_member_id"))
        | F.col("member_id").isNull()
        | F.col("ledger_member_id").isNull(),
        "member_mismatch",
    )
    out = joined.select("transaction_id", "member_id", "id_type_id", "ledger_member_id", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def place_validation(
    current: DataFrame, locations: DataFrame, terminals: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Transactions at unknown or closed locations, or unknown, not yet
    installed or retired tills.  Rows without a location are not checked."""
    locs = (locations.select(F.col("location_id").alias("_loc"), "opened_on", "closed_on"))
    tills = (
        terminals.select(
            F.col("location_id").alias("_tloc"), F.col("terminal_id").alias("_till"), "installed_at", "retired_at"
        )
    )
    rows = current.where(F.col("location_id").isNotNull())
    rows = rows.join(locs, F.col("location_id") == F.col("_loc"), "left")
    rows = rows.join(
        tills, (F.col("location_id") == F.col("_tloc")) & (F.col("terminal_id") == F.col("_till")), "left"
    )
    day = local_date(shift_hours("ts", offset_hours))
    has_till = F.col("terminal_id").isNotNull()
    reason = (
        F.when(F.col("_loc").isNull(), "unknown_location")
        .when(
            (day < F.col("opened_on")) | (F.col("closed_on").isNotNull() & (day > F.col("closed_on"))),
            "location_not_open",
        )
        .when(has_till & F.col("_till").isNull(), "unknown_till")
        .when(has_till & (F.col("ts") < F.col("installed_at")), "till_not_installed")
        .when(has_till & F.col("retired_at").isNotNull() & (F.col("ts") >= F.col("retired_at")), "till_retired")
    )
    out = rows.select(
        "id", "member_id", "ts", "transaction_type_id", "status", "location_id", "terminal_id", reason.alias("reason")
    )
    return out.where(F.col("reason").isNotNull())


def late_arrivals(raw: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per local date and type: deliveries, those over a day late, largest delay."""
    day = local_date(shift_hours("ts", offset_hours))
    late = F.col("ingested_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(24))
    delay = F.timestamp_diff("HOUR", F.col("ts"), F.col("ingested_at"))
    return raw.groupBy(day.alias("local_date"), "transaction_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count_if(late).cast("long").alias("late_deliveries"),
        F.max(delay).cast("long").alias("max_delay_hours"),
    )
