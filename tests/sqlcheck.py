"""Run a DuckDB statement over an export folder and compare with a DataFrame."""

from __future__ import annotations

import os

import duckdb

from conftest import rows_of

TABLES = ("point_transactions", "transaction_id_types", "transaction_types", "locations", "terminals", "members")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(df, folder: str, sql: str) -> int:
    names, expected = duck_rows(folder, sql)
    got = df.select(*names).collect()
    got_rows, want_rows = rows_of(got), rows_of(expected)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    diffs = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
    return len(got_rows)
