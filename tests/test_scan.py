"""The chunked running scan against a brute-force running window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerwatch.operators.scan import running_moments, running_total


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_moments_equal_whole_history_window(spark, seed):
    rng = random.Random(seed)
    rows = []
    for member in range(4):
        width = rng.randint(1, 7)
        for i in range(rng.randint(1, 60)):
            chunk = i // width
            value = None if rng.random() < 0.2 else rng.choice([0, 5, 5, 5, rng.randint(-1000, 10**6)])
            rows.append((member, chunk, i, value))
    df = spark.createDataFrame(rows, "member long, chunk int, pos int, x long").repartition(3)
    out = running_moments(df, ["member"], "chunk", ["pos ASC"], {"v": "x"}, truncate=["v"], prefix="r_")
    brute = Window.partitionBy("member").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    expect = df.select(
        "member",
        "pos",
        F.count("x").over(brute).alias("n"),
        F.expr("sum(x) OVER (PARTITION BY member ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
        .alias("s"),
        F.stddev_samp("x").over(brute).alias("sd"),
        F.max("x").over(brute).alias("mx"),
    )
    got = {(r.member, r.pos): r for r in out.collect()}
    for e in expect.collect():
        g = got[(e.member, e.pos)]
        assert g.r_v_n == e.n
        if e.n:
            assert g.r_v_mean == float(int(e.s / e.n) if e.s >= 0 else -int(-e.s / e.n))
            assert g.r_v_max == float(e.mx)
        else:
            assert g.r_v_mean is None
        if e.sd is None:
            assert g.r_v_sd is None
        else:
            assert g.r_v_sd == pytest.approx(e.sd, rel=1e-9, abs=1e-9)


def test_flat_series_has_exactly_zero_deviation(spark):
    rows = [(1, i // 3, i, 0.1) for i in range(30)]
    df = spark.createDataFrame(rows, "member long, chunk int, pos int, x double")
    out = running_moments(df, ["member"], "chunk", ["pos ASC"], {"v": "x"}).collect()
    assert all(r.v_sd is None or r.v_sd <= 1e-12 for r in out)


def test_running_total_of_earlier_chunks(spark):
    df = spark.createDataFrame([(1, 0, 2), (1, 0, 3), (1, 2, 4), (1, 5, 1), (2, 0, 7)], "m long, c int, v long")
    out = sorted((r.m, r.c, r.t) for r in running_total(df, ["m"], "c", "v", name="t").collect())
    assert out == [(1, 0, 0), (1, 0, 0), (1, 2, 5), (1, 5, 9), (2, 0, 0)]


def test_short_histories_are_scored_whole_and_busy_ones_by_day(spark, sf0001):
    from ledgerwatch.config import Config
    from ledgerwatch.operators.hourly import PART
    from ledgerwatch.plans.pipeline import Pipeline
    from ledgerwatch.sources import Export

    export = Export(spark, sf0001)
    plain, split = (
        Pipeline.from_raw(export.ledger(), export.identifications(), Config(as_of="2026-10-01"), **busy) for busy in ({}, {"busy": 30})
    )
    assert plain.history.where(f"{PART} is not null").count() == 0
    days = split.history.groupBy("member_id").agg(F.count(PART).alias("split"), F.count("*").alias("all")).collect()
    assert {r["split"] for r in days} > {0} and all(r["split"] in (0, r["all"]) for r in days)
    want, got = (rows_of(p.report.collect()) for p in (plain, split))
    assert len(want) > 0 and got == want
