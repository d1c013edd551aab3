"""Language model scores: exact single-word scores, proper probabilities, better than single words."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.language_model import BUCKETS, _estimates, _packed, _pair, _read, _tokens, learned_weights, score_documents

from .conftest import documents, prose


def test_counts_and_single_word_scores(spark):
    rows = [(i, prose(40, i % 7) + " Same Ending here") for i in range(60)] + [(60, "never seen words"), (61, None)]
    found = {r["doc_id"]: r for r in score_documents(documents(spark, rows), F.col("doc_id") < 50).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, text in rows}
    counts = Counter(t for i in range(50) for t in tokens[i])
    total = sum(counts.values())
    for i, row in found.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    held_out = [found[i] for i in range(50, 60)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_rare_pairs_keep_their_counts(spark):
    """Among two million tokens, pairs seen twice still tell a known order of words from a new one."""
    pairs = [(f"left{i}", f"right{i}") for i in range(2000)]
    filler = "one two three four five six seven eight nine ten " * 1000
    # Each left word has one partner; two texts hold the pair.
    rows = [(i, " ".join(f"{a} {b}" for a, b in pairs[i // 2 :: 100])) for i in range(200)]
    rows += [(i, filler) for i in range(200, 420)]
    known, new = (" ".join(f"{a} {pairs[(i + shift) % 2000][1]}" for i, (a, _) in enumerate(pairs[:50])) for shift in (0, 7))
    found = score_documents(documents(spark, [*rows, (1000, known), (1001, new)]), F.col("doc_id") < 1000).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[1000] > score[1001] + 25


def test_probabilities_after_any_word_sum_to_one():
    """All known words, the end of a text and one unknown word, after a known and an unknown word."""
    tokens, before, _ = _tokens(pa.array(["a b a c", "b b a", "c"]))
    counts = Counter((tokens | np.uint64(1)).tolist()) + Counter((_pair(before, tokens) & ~np.uint64(1)).tolist())
    known = len(set(tokens.tolist()))
    for context in ("a", "never"):
        texts = pa.table({"text": [f"{context} {word}" for word in ("a", "b", "c", "unseen")] + [context]})
        keys = _read(texts)[1]
        held = pa.table({"slice": [0], "total": _packed(np.array([counts[k] for k in keys.tolist()]), np.array([len(keys)]))})
        lengths, _, estimate, count = _estimates(texts, held, "total", len(tokens))
        second = np.cumsum(lengths) - lengths + 1
        assert (0.6 * estimate[second] + 0.3 * count[second] / len(tokens) + 0.1 / (known + 1)).sum() == pytest.approx(1)


def test_weights_follow_the_better_estimate():
    weights = learned_weights(np.array([3, 3]), np.array([[0.9, 0.1, 0.01], [0.0, 0.1, 0.01]]), np.array([900.0, 100.0]))
    assert weights.shape == (BUCKETS, 3) and np.allclose(weights.sum(axis=1), 1)
    assert weights[3].argmax() == 0 and weights[3, 1] > weights[3, 2]


def test_odd_documents(odd_documents, no_documents):
    found = score_documents(odd_documents, F.col("doc_id") != 8).collect()
    assert len(found) == 10  # the repeated row comes back once
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[3]["n_tokens"] == by_id[4]["n_tokens"] == by_id[5]["n_tokens"] == 1
    assert by_id[2]["n_tokens"] == 121 and by_id[8]["n_known"] == 1
    assert score_documents(no_documents, F.lit(True)).count() == 0
    assert score_documents(odd_documents, F.lit(False)).where("n_known > 0").count() == 0
