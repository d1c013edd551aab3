"""Language labels: forward-backward against all labellings, held-out accuracy, switching texts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import random

from ledgerwatch.llm import languages
from ledgerwatch.llm.languages import UNKNOWN, features_of, in_known_languages, label_probabilities, predict_languages, word_scores
from ledgerwatch.llm.words import words_of

from .conftest import documents

SYLLABLES = {"aa": ("the", "ing", "wh", "ou", "er"), "bb": ("sch", "ein", "ü", "ver", "er")}


def text(lang: str, n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def test_probabilities_equal_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(languages, "SEGMENT", 2)
    draw = np.random.default_rng(0)
    scores, moves = draw.normal(size=(7, 2)), draw.normal(size=(2, 2))
    found, expected = label_probabilities(scores, np.array([0, 0, 5, 7]), moves)
    want, pairs = np.zeros((7, 2)), np.zeros((2, 2))
    for first, after in ((0, 5), (5, 7)):
        weights = {
            way: np.exp(sum(scores[first + i, x] for i, x in enumerate(way)) + sum(moves[a, b] for a, b in zip(way, way[1:])))
            for way in product((0, 1), repeat=after - first)
        }
        for way, weight in weights.items():
            share = weight / sum(weights.values())
            for i, x in enumerate(way):
                want[first + i, x] += share
            for a, b in zip(way, way[1:]):
                pairs[a, b] += share
    assert np.allclose(found, want) and np.allclose(expected, pairs)


def test_held_out_texts_and_switching_texts(spark):
    rows = [(i, text(lang, 20, i), lang, None) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = documents(spark, rows)
    found = predict_languages(docs, docs.where("doc_id < 100")).where("doc_id >= 100").collect()
    assert sum(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in found) >= 99
    model = languages.fit_languages(docs)
    words = words_of(pa.array([text("aa", 30, 1000) + " " + text("bb", 30, 1001)]), lower=True)
    labels = label_probabilities(word_scores(features_of(words), model.weights), words.first, model.transitions)[0].argmax(axis=1)
    assert (labels == np.repeat([0, 1], 30)).mean() > 0.95


def test_language_with_long_texts_only_is_learned(spark):
    rows = [(i, text("aa", 20, i), "aa") for i in range(40)] + [(100 + i, text("bb", 5000, i), "bb") for i in range(3)]
    docs = documents(spark, [*rows, (200, text("bb", 20, 7)), (201, text("aa", 20, 77))])
    found = {r["doc_id"]: r["lang_pred"] for r in predict_languages(docs, docs).collect()}
    assert (found[200], found[201]) == ("bb", "aa")


def test_odd_documents(odd_documents, odd_rows, no_documents):
    found = predict_languages(odd_documents, odd_documents).collect()
    assert len(found) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] is not None}
    assert all(by_id[i] == UNKNOWN for i in (3, 4, 5, 6)) and by_id[1] != UNKNOWN
    kept = in_known_languages(odd_documents, odd_documents)
    assert kept.columns == odd_documents.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 7, 8, None}
    assert predict_languages(no_documents, no_documents).count() == 0
    assert predict_languages(odd_documents, no_documents).where(f"lang_pred != '{UNKNOWN}'").count() == 0
