"""Benchmark texts in documents: hand-made cases."""

from __future__ import annotations

from ledgerwatch.llm.decontamination import find_contamination, without_contaminated

from .conftest import documents, prose

LONG = prose(20, 9)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_spans_items_and_the_rule(spark):
    items = benchmark(spark, [(10, LONG), (9, LONG), (2, "Short Item, here"), (3, None), (4, " - "), (None, "nameless item")])
    rows = [
        (1, "before " + LONG.upper().replace(" ", " -- ") + " after"),
        (2, " ".join(LONG.split()[:12])),
        (3, prose(200, 10) + " short item here"),
        (4, "short item; here! short item here"),
        (5, "short ITEM hère"),
    ]
    found = {r["doc_id"]: r for r in find_contamination(documents(spark, rows), items).collect()}
    assert (found[1]["n_words"], found[1]["n_hit"], found[1]["items"], found[1]["contaminated"]) == (22, 20, ["10", "9"], True)
    assert [(s["start"], s["length"]) for s in found[1]["spans"]] == [(i, 13) for i in range(1, 9)]
    assert (found[2]["n_hit"], found[2]["contaminated"]) == (0, False)
    assert (found[3]["n_hit"], found[3]["items"], found[3]["contaminated"]) == (3, ["2"], False)
    assert (found[4]["n_hit"], found[4]["n_items"], found[4]["contaminated"]) == (6, 1, True)
    assert found[5]["n_hit"] == 0
    kept = without_contaminated(documents(spark, rows), items)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 5}


def test_odd_documents(spark, odd_documents, no_documents):
    items = benchmark(spark, [(1, "élan vital")])
    found = {r["doc_id"]: r for r in find_contamination(odd_documents, items).collect()}
    assert len(found) == 9
    assert found[3]["n_words"] == found[4]["n_words"] == 0 and found[6]["n_words"] == 1
    # Only A-Z are folded, so the upper-case accents differ.
    assert [(s["start"], s["length"]) for s in found[8]["spans"]] == [(2, 2)]
    assert find_contamination(no_documents, items).count() == 0
    assert find_contamination(odd_documents, items.limit(0)).where("n_hit > 0 or contaminated").count() == 0
