"""Documents that every corpus operator must cope with; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, version string, size string, shards string, kept string, start string, items string, anchor string"


def prose(n: int, seed: int) -> str:
    """``n`` made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(("ka", "lo", "mi", "ten", "ur", "sa")) for _ in range(pick.randint(1, 5))) for _ in range(n))


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, *(None,) * (4 - len(row)), *("x",) * 7) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    same = prose(120, 1)
    return [
        (1, same, "aa", "s1"),
        (2, same, "aa", None),
        (2, same, "aa", None),
        (3, None, None, "s1"),
        (4, "", "aa", "s2"),
        (5, " \t\n ", "bb", "s2"),
        (6, "... 123 !!", "bb", ""),
        (7, prose(60_000, 2), "bb", "s1"),
        (8, "Élan ÉLAN élan\x0bvital", "aa", "s3"),
        (None, same, "aa", "s1"),
        (None, None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
