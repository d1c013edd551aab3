"""Laws of the report: input order and partitioning do not matter, and
members never affect each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from ledgerwatch.config import Config
from ledgerwatch.plans.defaults import REPORT_AS_OF
from ledgerwatch.plans.pipeline import Pipeline
from ledgerwatch.sources import Export


def report(ledger, ids):
    return Pipeline.from_raw(ledger, ids, Config(as_of=REPORT_AS_OF)).report


def test_report_ignores_input_order_and_partitioning(spark, sf0001):
    ex = Export(spark, sf0001)
    base = report(ex.ledger(), ex.identifications())
    shuffled = report(
        ex.ledger().repartition(5).orderBy(F.rand(7)),
        ex.identifications().repartition(3).orderBy(F.rand(3)),
    )
    assert rows_of(base.collect()) == rows_of(shuffled.collect())


def test_members_never_affect_each_other(spark, sf0001):
    ex = Export(spark, sf0001)
    base = report(ex.ledger(), ex.identifications())
    # The busiest member (the shared card) and two quiet ones.
    counts = base.groupBy("member_id").count().orderBy(F.desc("count"), "member_id").collect()
    chosen = [counts[0]["member_id"], counts[len(counts) // 2]["member_id"], counts[-1]["member_id"]]
    alone = report(
        ex.ledger().where(F.col("member_id").isin(chosen)),
        ex.identifications().where(F.col("member_id").isin(chosen)),
    )
    want = base.where(F.col("member_id").isin(chosen))
    assert rows_of(alone.collect()) == rows_of(want.collect())
