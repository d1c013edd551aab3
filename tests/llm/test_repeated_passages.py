"""Passage removal against a set of all windows seen so far."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerwatch.llm.repeated_passages import window_anchors, without_repeated_passages
from ledgerwatch.llm.words import words_of

from .conftest import documents, prose


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        keep = [True] * len(words)
        for i, window in enumerate(windows):
            if window in seen:
                keep[i : i + 50] = [False] * 50
        seen.update(windows)
        out[doc_id] = (len(words), " ".join(w for w, k in zip(words, keep) if k))
    return out


def test_removal_equals_a_search_for_every_window(spark):
    pick = random.Random(5)
    passages = [prose(n, n) for n in (49, 50, 51, 90, 200)]
    rows = [(doc_id, " ".join(pick.choice([*passages, prose(30, 1000 + doc_id)]) for _ in range(4))) for doc_id in range(40)]
    got = {r["doc_id"]: (r["n_words"], r["text"]) for r in without_repeated_passages(documents(spark, rows)).collect()}
    assert got == brute_force(rows)
    assert any(text.count(" ") + 1 < n for n, text in got.values())


def test_a_short_text_on_its_own_has_no_windows():
    for n in range(61):
        at, anchor = window_anchors(words_of(pa.array([prose(n, n)])))
        assert len(at) == len(anchor) == max(0, n - 49)


def test_odd_documents(odd_documents, odd_rows, no_documents):
    rows = without_repeated_passages(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert by_id[1]["removed"] == [] and by_id[2]["text"] == "" and by_id[2]["removed"][0]["after"] == 120
    assert by_id[3]["n_words"] == by_id[4]["n_words"] == by_id[5]["n_words"] == 0
    assert by_id[7]["n_words"] == 60_000 and by_id[7]["removed"] == []
    assert sorted(r["n_words"] for r in rows if r["doc_id"] is None) == [0, 120]
    assert all(r["removed"] == [] for r in rows if r["doc_id"] is None)
    assert without_repeated_passages(no_documents).count() == 0
