"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random

from ledgerwatch.llm.periodic_runs import repetition_report, without_repetition

from .conftest import documents


def brute_force(words):
    """Rows (start, length, period); of periods that fit one stretch the smallest counts."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looped_texts():
    pick = random.Random(5)
    for _ in range(400):
        words = []
        while len(words) < pick.randint(1, 300):
            loop = pick.choices("ab" if pick.random() < 0.5 else "abcdefgh", k=pick.randint(1, 40))
            words += (loop * 9)[: pick.randint(1, len(loop) * 8)]
        yield words


def test_runs_equal_those_of_every_period(spark):
    texts = list(looped_texts())
    found = {r["doc_id"]: r for r in without_repetition(documents(spark, [(i, " ".join(w)) for i, w in enumerate(texts)])).collect()}
    assert sum(len(r["runs"]) for r in found.values()) > 500
    for i, words in enumerate(texts):
        runs = brute_force(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["text"] == collapsed(words, runs)


def test_report(spark):
    # Two runs with eight periods each: the earlier one is the strongest.
    text = "x \t" + "go on " * 8 + "\n" + "stop " * 8 + "a b c " * 4
    row = repetition_report(documents(spark, [(1, text)])).first()
    listed = "1,16,2\n17,8,1\n25,12,3\n"
    assert tuple(row)[1:6] == (3, 1, 16, 2, 8000)
    assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"x go on stop a b c").hexdigest()


def test_odd_documents(odd_documents, odd_rows, no_documents):
    rows = without_repetition(odd_documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in rows) == sorted((i or 0, len((t or "").encode().split())) for i, t, *_ in odd_rows)
    nothing = hashlib.sha256(b"").hexdigest()
    empty = [tuple(r)[1:] for r in repetition_report(odd_documents).where("doc_id in (3, 4, 5)").collect()]
    assert empty == [(0, None, None, None, None, nothing, nothing)] * 3
    assert repetition_report(no_documents).count() == 0
