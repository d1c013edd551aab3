"""Recurring line templates; all lines are made up."""

from __future__ import annotations

from ledgerwatch.llm.line_templates import without_boilerplate

from .conftest import documents, prose


def test_recurring_templates_stay_in_their_first_document(spark):
    names = ["Ada", "Bo", "Cy", "Di"]
    rows = [
        (i, f"{prose(12, i)}\nPrinted on 2024-01-{i + 10} at noon\n\nWritten by {names[i % 4]} for the daily readers of this paper\n{prose(9, 50 + i)}")
        for i in range(6)
    ] + [(6, "Printed on some other day entirely")]
    found = {r["doc_id"]: r for r in without_boilerplate(documents(spark, rows), min_documents=4).collect()}
    assert found[0]["text"] == rows[0][1] and found[0]["n_dropped"] == 0
    for i in range(1, 6):
        assert found[i]["text"] == f"{prose(12, i)}\n\n{prose(9, 50 + i)}"
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (5, 2)
    assert found[6]["text"] == rows[6][1]


def test_odd_documents(odd_documents, odd_rows, no_documents):
    cleaned = without_boilerplate(odd_documents, min_documents=2)
    assert set(cleaned.columns) == {*odd_documents.columns} | {"n_lines", "n_dropped"}
    rows = cleaned.collect()
    assert len(rows) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert by_id[1]["n_dropped"] == 0 and by_id[2]["text"] == "" and by_id[3]["text"] is None and by_id[3]["n_lines"] == 0
    assert by_id[4]["n_lines"] == 1 and by_id[5]["text"] == " \t\n "
    assert all(r["n_dropped"] == 0 for r in rows if r["doc_id"] is None)
    assert without_boilerplate(no_documents).count() == 0
