"""Small ledgers built row by row for the rule tests.

Every ledger here is made up for the tests: one or a few members, posted
transactions and one till unless a test says otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.config import Config
from ledgerwatch.plans.pipeline import Pipeline
from ledgerwatch.sources.schemas import IDENTIFICATIONS, LEDGER

EARN, REDEEM, EXPIRE = 24, 26, 28


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ledger rows with defaults: member 1, an earn of 10 points, posted,
    location 1, initiator 1, till 1, ingested at the transaction time."""
    out = []
    for i, r in enumerate(rows, start=1):
        when = ts(r["ts"]) if isinstance(r["ts"], str) else r["ts"]
        out.append(
            (
                r.get("id", i),
                r.get("member_id", 1),
                when,
                r.get("type", EARN),
                r.get("status", 1),
                r.get("points", 10),
                r.get("location_id", 1),
                r.get("initiated_by", 1),
                r.get("terminal_id", 1),
                r.get("reference_no"),
                r.get("ingested_at", when),
            )
        )
    return spark.createDataFrame(out, LEDGER)


def ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Identification rows (transaction_id, member_id, id_type_id)."""
    return spark.createDataFrame(rows, IDENTIFICATIONS)


def pipeline(spark, rows, id_rows=(), as_of="2024-01-31", **options) -> Pipeline:
    cfg = Config(as_of=as_of, **options)
    return Pipeline(ledger(spark, rows), ids(spark, list(id_rows)), cfg, checkpoint=False)


def hourly_series(spark, points_by_hour: list, measure_type: int = EARN, start: str = "2024-01-02") -> list[dict]:
    """One earn per hour with the given points (None skips the hour)."""
    rows = []
    for h, p in enumerate(points_by_hour):
        if p is None:
            continue
        rows.append({"ts": f"{start} {h:02d}:15:00" if h < 24 else f"2024-01-03 {h - 24:02d}:15:00",
                     "points": p, "type": measure_type})
    return rows
