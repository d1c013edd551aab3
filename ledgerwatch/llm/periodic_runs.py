"""Passages that repeat themselves, such as the loops of a stuck generator or crawler.

A run is a stretch of words that equals itself shifted by its smallest period,
is at least MIN_REPEATS periods long, and cannot be extended.  A run and its
shifted self overlap, so some word n-gram of the overlap's least length must
occur twice, one period apart.  Periods are searched in octaves, because longer
ones guarantee longer n-grams.  All n-grams of a text are indexed, and each
occurrence is paired with the next one only: an n-gram at least as long as the
period has no nearer copy inside a run.  Pairs of one lag at successive words
lie on one diagonal; the first one is the seed, and the others are already
covered by its extension.

A text is handled in one piece, in time proportional to n log n.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import Words, pieces, words_of

MIN_REPEATS = 4
MIN_WORDS = 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])


class Runs(NamedTuple):
    """Runs by text, start and period; ``start`` counts from the text's first word."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _runs_of_octave(words: Words, texts: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of runs with a period from ``shortest`` to below its double."""
    overlap = max(MIN_WORDS - shortest, (MIN_REPEATS - 1) * shortest)
    at, grams = words.windows(overlap)
    order = np.argsort(grams, kind="stable")
    grams, at = grams[order], at[order]
    lag = at[1:] - at[:-1]
    near = np.flatnonzero((grams[1:] == grams[:-1]) & (lag >= shortest) & (lag < 2 * shortest))
    near = near[texts[at[near]] == texts[at[near + 1]]]
    near = near[np.argsort(at[near])]
    at, lag = at[near], lag[near]
    # A pair right after one of the same lag is covered by that one's extension.
    seed = np.ones(len(at), bool)
    seed[1:] = (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])
    first = np.flatnonzero(seed)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    length = at[last] - at[first] + overlap + lag[first]
    found = np.stack([at[first], length, lag[first]], axis=1)
    return found[length >= np.maximum(MIN_WORDS, MIN_REPEATS * lag[first])]


def runs_of(words: Words) -> Runs:
    """All runs of each text."""
    texts, longest = words.text_of_word(), int(words.counts().max(initial=0))
    found, shortest = [np.zeros((0, 3), np.int64)], 1
    while longest >= max(MIN_WORDS, MIN_REPEATS * shortest):
        found.append(_runs_of_octave(words, texts, shortest))
        shortest *= 2
    start, length, period = np.concatenate(found).T
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return Runs(texts[start], start - words.first[texts[start]], length, period)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for batch in batches for p in pieces(batch)):
        texts = piece.column("text")
        words = words_of(texts)
        runs = runs_of(words)
        ends = np.searchsorted(runs.text, np.arange(len(piece) + 1))
        kept = []
        for row, text in enumerate(texts):
            # Splits at the same characters as words_of.
            left = (text.as_py() or "").encode().split()
            if ends[row] < ends[row + 1]:
                here = slice(ends[row], ends[row + 1])
                drop = np.zeros(len(left) + 1, np.int64)
                np.add.at(drop, runs.start[here] + runs.period[here], 1)
                np.add.at(drop, runs.start[here] + runs.length[here], -1)
                left = [left[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
            kept.append(b" ".join(left).decode())
        spans = pa.StructArray.from_arrays([pa.array(a, pa.int64()) for a in runs[1:]], fields=list(_RUN))
        spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
        yield pa.record_batch([piece.column("doc_id"), pa.array(words.counts(), pa.int64()), spans, pa.array(kept)], schema=_FIELDS)


def without_repetition(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, runs, text): every document with its runs collapsed.

    ``runs`` has start, length and period in words, by start, then period.  Of
    each run the first period stays in ``text``; the words left are joined by one
    space.  A null or empty text has no words and becomes empty.  Repeated rows
    and rows without a doc_id are handled like others; further columns are left
    out.  Words with the same 64-bit hash count as equal.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return texts.mapInArrow(_collapsed, f"doc_id long, n_words long, runs {runs}, text string")


def strongest(runs: Column) -> Column:
    """The run with most periods; ties go to the smallest start, then period."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), stronger)


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of the runs and of the text without them."""
    found = without_repetition(documents).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
