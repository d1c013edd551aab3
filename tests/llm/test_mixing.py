"""Source targets, the mix that meets them, and its shards."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerwatch.llm.mixing import _dealt, mixed, mixture_plan, source_targets

from .conftest import documents, prose


def reshared(sizes):
    """Targets by resharing the excess until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        total = sum(weight[s] for s in names if s not in capped)
        targets = {s: 2 * sizes[s] if s in capped else left * weight[s] / total for s in names}
        above = {s for s in names if targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        capped |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 100, "c": 1000, None: 50}, {"é": 7, "z": 7, "Z": 7}, {"a": 5}, {"a": 0, "b": 9}])
def test_targets(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(totals).collect()}
    assert found == pytest.approx(reshared(sizes))


def test_mix_meets_targets_and_fills_shards_evenly(spark):
    rows = [(i, prose(5 + i % 30, i), None, ("a", "b", "b", "c")[i % 4]) for i in range(1200)]
    docs = documents(spark, rows)
    plan = mixture_plan(docs).collect()
    taken, targets = Counter(), {}
    for r in plan:
        assert r["size"] == len(r["text"].split()) and len(r["shards"]) <= 2
        taken[r["source"]] += r["size"] * len(r["shards"])
        targets[r["source"]] = r["target"]
    assert dict(taken) == pytest.approx(targets, rel=0.01)
    copies = mixed(docs, levels=2).collect()
    assert len(copies) == sum(len(r["shards"]) for r in plan)
    shards = Counter(r["shard"] for r in copies)
    assert set(shards) == {0, 1, 2, 3} and max(shards.values()) < 1.3 * min(shards.values())
    assert sorted(map(str, mixture_plan(docs.repartition(7)).collect())) == sorted(map(str, plan))


@pytest.mark.parametrize("units", [1, 7, 1003])
def test_every_shard_gets_as_many_blocks(spark, units):
    chosen = spark.range(units).selectExpr("if(id % 3 = 0, null, 'a') as source", "cast(id div 2 as int) as block", "cast(id % 2 as int) as copy")
    dealt = [shard for r in _dealt(chosen, 1, 3).collect() for shard in r["shards"]]
    counts = [dealt.count(shard) for shard in range(8)]
    assert sum(counts) == len(dealt) == units and max(counts) - min(counts) <= 1


def test_odd_documents(odd_documents, odd_rows, no_documents):
    rows = mixture_plan(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    sizes = {r["doc_id"]: r["size"] for r in rows if r["doc_id"] is not None}
    assert sizes == {1: 120, 2: 120, 3: 0, 4: 0, 5: 0, 6: 3, 7: 60_000, 8: 4}
    assert all(r["shards"] == [] for r in rows if not r["size"])
    assert mixture_plan(no_documents).count() == mixed(no_documents).count() == 0
