"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from conftest import rows_of
from ledgerwatch.llm import near_duplicates
from ledgerwatch.llm.near_duplicates import duplicate_groups, keep_one_of_each_group

from .conftest import documents, prose


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return [(doc_id, len(sets[doc_id]), root[doc_id], root[doc_id] == doc_id) for doc_id in sets]


def copies(seed: int):
    """Texts and copies of them with more and more words replaced."""
    pick, rows = random.Random(seed), []
    for text in range(6):
        words = prose(80, 100 * seed + text).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[pick.randrange(80)] = "neu"
            rows.append((len(rows), " ".join(changed)))
    ids = list(range(len(rows)))
    pick.shuffle(ids)
    return [(ids[i], text) for i, text in rows]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = copies(3) + [(100, "one two"), (101, "One  TWO"), (102, "two one"), (103, "")]
    assert rows_of(duplicate_groups(documents(spark, rows)).collect()) == rows_of(brute_force(rows))


def test_groups_cut_into_blocks_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    rows = copies(4)
    assert rows_of(duplicate_groups(documents(spark, rows)).collect()) == rows_of(brute_force(rows))


def test_odd_documents(odd_documents, no_documents):
    found = {(row["doc_id"], row["component_id"], row["kept"]) for row in duplicate_groups(odd_documents).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (None, None, True)} <= found
    kept = keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 9
    assert duplicate_groups(no_documents).count() == 0
