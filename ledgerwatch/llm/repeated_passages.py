"""Removal of long passages that already occur in an earlier document.

A window is 50 consecutive words of one text, unchanged.  Every word covered
by a window whose words also stand in a document with a smaller doc_id goes;
overlapping windows merge into maximal removal intervals.

Windows are compared by Rabin-Karp hashes.  To avoid moving a hash for every
word of the corpus, each window is first represented by an anchor, the
smallest hash among the short runs of words inside it (winnowing, Schleimer,
Wilkerson and Aiken, 2003).  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so anchors are few.  Only windows whose anchor
occurs in several documents are hashed in full and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import growing, saved
from ledgerwatch.llm.words import Words, pieces, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 8

#: What tells documents apart; never null, so that all joins with the texts share one shuffle of them.
KEY = ["id", "version"]


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of each window."""
    at, lowest = words.windows(ANCHOR_WORDS)
    width, span = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    if len(at) < width:
        return at[:0], lowest[:0]
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        span += step
    # Runs never cross texts, so a run of short runs lies in one text if its ends do.
    at = at[: len(lowest)]
    rows = words.text_of_word()
    inside = at + WINDOW_WORDS <= words.first[rows[at] + 1] if len(at) else np.zeros(0, bool)
    return at[inside], lowest[inside]


def _keys(piece: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [piece.column(name).take(pa.array(rows)) for name in KEY]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            words = words_of(piece.column("text"))
            at, anchor = window_anchors(words)
            rows = words.text_of_word()[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])
            yield pa.RecordBatch.from_arrays([*_keys(piece, rows[new]), pa.array(anchor[new].view(np.int64))], [*KEY, "anchor"])


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            words = words_of(piece.column("text"))
            at, anchor = window_anchors(words)
            shared = piece.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            suspect = np.isin(anchor, shared)
            starts, window = words.windows(WINDOW_WORDS)
            rows = words.text_of_word()[starts[suspect]]
            yield pa.RecordBatch.from_arrays(
                [
                    *_keys(piece, rows),
                    pa.array(starts[suspect] - words.first[rows], pa.int32()),
                    pa.array(window[suspect].view(np.int64)),
                ],
                [*KEY, "start", "window"],
            )


def removal_intervals(starts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal intervals [first word, word after the last) covered by windows."""
    starts = np.sort(starts)
    cut = np.flatnonzero(np.diff(starts) > WINDOW_WORDS) + 1
    return [(int(run[0]), int(run[-1]) + WINDOW_WORDS) for run in np.split(starts, cut) if len(run)]


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            counts, texts, removed = [], [], []
            for text, starts in zip(piece.column("text"), piece.column("starts")):
                # bytes.split() cuts at ASCII white space only, as words are defined.
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                spans = removal_intervals(starts.values.to_numpy()) if starts.is_valid else []
                counts.append(len(words))
                if spans:
                    keep = np.ones(len(words), bool)
                    for first, after in spans:
                        keep[first:after] = False
                    words = compress(words, keep)
                texts.append(b" ".join(words).decode())
                removed.append([{"first": first, "after": after} for first, after in spans])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(texts, pa.string()),
                    pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                ],
                ["doc_id", "n_words", "text", "removed"],
            )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, text, removed), one per document.

    ``text`` holds the kept words, joined by single spaces; ``removed`` lists
    the removal intervals as word positions of the input text.  A null text
    has no words.  A passage repeated only within one document, or between
    rows with the same doc_id, stays.  Rows without a doc_id come after none
    and before none, so they stay whole.  Other columns are ignored.
    """
    text = F.col("text").cast("string")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    number = F.coalesce("doc_id", F.lit(0).cast(id_type))
    documents = documents.select("doc_id", text.alias("text"), number.alias("id"), F.xxhash64(text, F.isnull("doc_id")).alias("version"))
    key = f"id {id_type}, version long"

    anchors = saved(documents.where("doc_id is not null").mapInArrow(_anchors, f"{key}, anchor long"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    places = saved(anchors.join(shared.select("anchor"), "anchor").groupBy(KEY).agg(F.collect_set("anchor").alias("anchors")))

    suspects = documents.join(growing(places), KEY).mapInArrow(_suspects, f"{key}, start int, window long")
    earliest = suspects.groupBy("window").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    repeats = suspects.join(growing(earliest), "window").where("id > earliest")
    starts = repeats.groupBy(KEY).agg(F.collect_set("start").alias("starts"))
    return documents.join(growing(starts), KEY, "left").mapInArrow(
        _without_repeats,
        f"doc_id {id_type}, n_words long, text string, removed array<struct<first: int, after: int>>",
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the export's documents: word counts and a digest of the kept text."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    lengths = F.transform("removed", lambda span: span["after"] - span["first"])
    return kept.select(
        "doc_id",
        "n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
