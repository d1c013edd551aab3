"""Declared schemas of the ledger export.

Every reader checks a file against these before any work starts, so a type
drift upstream fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("transaction_type_id", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("points", T.LongType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("initiated_by", T.IntegerType()),
        T.StructField("terminal_id", T.IntegerType()),
        T.StructField("reference_no", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

IDENTIFICATIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("id_type_id", T.IntegerType()),
    ]
)

TRANSACTION_TYPES = T.StructType(
    [
        T.StructField("transaction_type_id", T.IntegerType()),
        T.StructField("type_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("points_sign", T.IntegerType()),
        T.StructField("member_initiated", T.BooleanType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("location_kind", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

TERMINALS = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("terminal_id", T.IntegerType()),
        T.StructField("terminal_kind", T.StringType()),
        T.StructField("installed_at", T.TimestampNTZType()),
        T.StructField("retired_at", T.TimestampNTZType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("tier", T.StringType()),
        T.StructField("enrolled_on", T.DateType()),
    ]
)

LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)

# Table name in an export folder -> declared schema.
TABLES = {
    "point_transactions": LEDGER,
    "transaction_id_types": IDENTIFICATIONS,
    "transaction_types": TRANSACTION_TYPES,
    "locations": LOCATIONS,
    "terminals": TERMINALS,
    "members": MEMBERS,
}
