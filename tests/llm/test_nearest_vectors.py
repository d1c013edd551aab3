"""Vector search against all inner products."""

from __future__ import annotations

import math
import random

from ledgerwatch.llm import nearest_vectors
from ledgerwatch.llm.nearest_vectors import top_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, block string"


def brute_force(rows, wanted, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    out = set()
    for query in wanted:
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def test_results_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest_vectors, "FIRST_DEPTH", 4)
    pick = random.Random(1)
    # Few values per component make ties, also across blocks.
    rows = [(i, [pick.choice((-0.5, 0.0, 0.25, 1.0)) for _ in range(5)]) for i in range(400)]
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    found = top_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(0, 400, 20), 7)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [0.5]), (5, [0.5]), (6, []), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    assert [tuple(r) for r in top_vectors(vectors, vectors).orderBy("query_id").collect()] == [(0, 1, 5, 1024 * 512), (5, 1, 0, 1024 * 512)]
    assert top_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
