"""Ranked search against the score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerwatch.llm import lexical_search
from ledgerwatch.llm.lexical_search import ranked_documents

from .conftest import documents

QUERIES = "item_id long, text string, terms string, id string"


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[0-9a-z\u0080-\U0010ffff]+", lower))


def brute_force(docs, queries, k):
    held = [(i, terms(text)) for i, text, *_ in docs]
    n, length = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    df = Counter(word for _, t in held for word in t)
    out = set()
    for item, text in queries:
        scores = []
        for i, found in held:
            m = 25 + 75 * sum(found.values()) * n // length
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1))) * (10**9 * found[word] // (1000 * found[word] + 8 * m))
                for word, times in terms(text).items()
                if found[word]
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_results_equal_all_scores(spark, monkeypatch):
    for name, value in (("BLOCK_POSTINGS", 2000), ("GROUP_TERMS", 100), ("FIRST_MASKS", 2)):
        monkeypatch.setattr(lexical_search, name, value)
    pick = random.Random(3)
    # Few words, some of them in nearly every text, make ties and repeated masks.
    words = ["The", "the", "of", *(f"w{i}" for i in range(90)), "É", "a-b"]
    docs = [(i, " ".join(pick.choices(words, weights=[40, 40, 30, *range(1, 91), 5, 5], k=pick.randint(0, 40)))) for i in range(500)]
    queries = [(i, " ".join(pick.choices(words, k=3 + i))) for i in range(80)]
    found = ranked_documents(documents(spark, docs), spark.createDataFrame([(*q, "x", "x") for q in queries], QUERIES), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, queries, 7)


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    queries = [(1, "123 vital"), (1, "123 vital"), (2, None), (3, " -- "), (4, "nowhere"), (None, "123"), (5, "ÉLAN Élan")]
    wanted = spark.createDataFrame([(*q, "x", "x") for q in queries], QUERIES)
    found = {tuple(r) for r in ranked_documents(odd_documents, wanted).collect()}
    assert found == brute_force(odd_rows, {q for q in queries if q[0]}, 10)
    assert {(r[0], r[2]) for r in found} == {(1, 6), (1, 8), (5, 8)}
    assert ranked_documents(no_documents, wanted).count() == ranked_documents(odd_documents, wanted.limit(0)).count() == 0
