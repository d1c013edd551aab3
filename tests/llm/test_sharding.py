"""Shards of equal size in which equal texts stay together."""

from __future__ import annotations

from collections import Counter, defaultdict

from ledgerwatch.llm.sharding import shard_assignments

from .conftest import documents


def dealt(docs, **options):
    """Rows by doc_id, after checking that sizes are even and slots have no gaps."""
    rows = shard_assignments(docs, **options).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    shards = options.get("shards", 24)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_groups_stay_together_as_far_as_shards_can_hold_them(spark):
    texts = [f"only {i}" for i in range(600)] + [f"copied {i % 60}" for i in range(200)] + ["everywhere"] * 400
    docs = documents(spark, list(enumerate(texts)))
    rows = dealt(docs, shards=8)
    places = defaultdict(Counter)
    for r in rows:
        places[texts[r["doc_id"]]][r["shard"]] += 1
    # 400 copies need three shards of 150; the small groups fit anywhere.
    assert sum(len(p) > 1 for t, p in places.items() if t.startswith("copied")) <= 3
    assert sum(n for _, n in places["everywhere"].most_common(3)) >= 360
    assert sorted(map(str, rows)) == sorted(map(str, dealt(docs.repartition(7), shards=8)))


def test_only_copies(spark):
    """Without other documents to fill up with, groups are cut where sizes ask for it."""
    dealt(documents(spark, [(i, f"text {i // 7}") for i in range(100)]), shards=9)
    dealt(documents(spark, [(i, "same") for i in range(50)]), shards=4)


def test_links_by_another_column(spark):
    docs = documents(spark, [(i, f"text {i}", None, f"site {i % 10}" if i % 3 else None) for i in range(300)])
    shards = defaultdict(set)
    for r in dealt(docs, link="source", shards=5):
        if r["doc_id"] % 3:
            shards[r["doc_id"] % 10].add(r["shard"])
    assert sum(map(len, shards.values())) <= 13


def test_odd_documents(odd_documents, odd_rows, no_documents):
    rows = dealt(odd_documents, shards=3)
    assert len(rows) == len(odd_rows)
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] in (3, 4)} == {(8, 0)}
    assert dealt(no_documents) == []
