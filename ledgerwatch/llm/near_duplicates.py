"""Groups of near-duplicate documents, by MinHash and exact verification.

Documents are sets of five-word shingles; two are linked when the Jaccard
similarity of their sets is at least 0.75.

1. Every text is sketched by fast similarity sketching (Dahlgaard, Knudsen
   and Thorup, 2017): rounds of hashed bin placement, where round i puts each
   shingle into one random bin and the last rounds sweep the bins one by one,
   so that every coordinate of the sketch is filled, however small the set.
2. Coordinates are banded.  Documents that share a band are candidates; a
   pair at the threshold is missed by all bands with a probability below
   0.0001.  Documents with equal sets count as one from here on.
3. Candidates connected through bands form candidate groups, and within each
   group full shingle sets decide on the links.  Large groups are cut into
   blocks, and every pair of blocks is compared in a task of its own.
4. Connected components of the verified links are the duplicate groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.components import components
from ledgerwatch.llm.tables import growing, saved
from ledgerwatch.llm.words import mix, pieces, words_of

SHINGLE_WORDS = 5
#: Links need 100 * shared shingles >= PERCENT * shingles of both together.
PERCENT = 75
BANDS, BAND_SIZE = 50, 6
#: Shingles that one comparison task holds at once.
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text's begin."""
    words = words_of(texts, lower=True)
    at, hashes = words.windows(SHINGLE_WORDS)
    rows = words.text_of_word()[at]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    rows = np.concatenate([rows, short])
    hashes = np.concatenate([hashes, words.whole()[short]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def similarity_sketches(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set's stay unfilled."""
    n = len(first) - 1
    sketches = np.full(n * size, _EMPTY)
    rows = np.repeat(np.arange(n), np.diff(first))
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for turn in range(2 * size):
        if not len(rows):
            break
        value = mix(hashes + seeds[turn])
        if turn < size:
            bins = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        rank = (np.uint64(turn) << np.uint64(50)) | (mix(value) >> np.uint64(14))
        np.minimum.at(sketches, rows * size + bins, rank)
        unfilled = (sketches.reshape(n, size) == _EMPTY).any(axis=1)[rows]
        if not unfilled.all():
            rows, hashes = rows[unfilled], hashes[unfilled]
    return sketches.reshape(n, size)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and sketch; equal keys mean equal bands."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_SIZE):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
    return keys.view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            hashes, first = shingle_sets(piece.column("text"))
            keys = band_keys(similarity_sketches(hashes, first, BANDS * BAND_SIZE))
            same = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(same, pa.binary()),
                    _lists(keys.ravel(), np.arange(len(keys) + 1) * BANDS),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(x) for x in ("doc_id", "component", "blocks")), _lists(*shingle_sets(piece.column("text")))],
                ["doc_id", "component", "blocks", "shingles"],
            )


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set it is linked to, directly or through others.

    A breadth-first search: each set reached is compared at once with all
    that have not been reached yet, so a group of close copies needs few
    comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    root = np.full(len(sets), -1)
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start] = start
        reached = [start]
        while reached:
            rest = root[owner] < 0
            flat, owner = flat[rest], owner[rest]
            if not len(flat):
                break
            one = sets[reached.pop()]
            at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
            shared = np.bincount(owner[one[at] == flat], minlength=len(sets))
            near = np.flatnonzero((root < 0) & (100 * shared >= PERCENT * (sizes + len(one) - shared)))
            root[near] = start
            reached.extend(near)
    return root


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Verified links within each candidate group, as a star around its first document."""
    found = []
    for _, members in group.groupby(["component", "low", "high"], sort=False):
        ids = members["doc_id"].to_numpy()
        if len(ids) > 1:
            root = linked_sets([np.asarray(s).view(np.uint64) for s in members["shingles"]])
            linked = root != np.arange(len(ids))
            found.append(pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def _candidate_groups(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (node, component, n_shingles): documents connected through shared bands."""
    first = sketched.join(classes, "set_key").where("doc_id = node")
    keys = first.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    edges = keys.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return components(edges).join(first.select("node", "n_shingles").distinct(), "node")


def _verified_links(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges (a, b) between documents of one candidate group whose full sets are similar."""
    sizes = groups.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES)
    # A block is sent to every pair that it is part of, so tasks follow what is sent.
    sent = F.sum(F.col("size") * F.greatest(blocks - 1, F.lit(1)))
    tasks = sizes.agg(F.coalesce(sent, F.lit(0))).first()[0] // BLOCK_SHINGLES * 4 + 16
    placed = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", blocks.alias("blocks"))
    sets = documents.join(growing(placed), "doc_id").mapInArrow(_sets, "doc_id long, component long, blocks long, shingles array<long>")
    # Every pair of blocks meets once; a group of one block is a pair with itself.
    others = F.expr("filter(sequence(0L, blocks - 1), other -> other != own or blocks = 1)")
    paired = sets.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks")).withColumn("other", F.explode(others))
    paired = paired.select("doc_id", "component", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    task = F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks))
    return paired.groupBy(task.alias("task")).applyInPandas(_links, "a long, b long")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per document.

    ``component_id`` is the smallest doc_id that a document is linked to,
    directly or through others; ``kept`` marks that document.  Texts without
    words are null or empty sets and linked with nothing.  Texts of fewer than
    five words are one shingle.  Rows that repeat a doc_id are one document
    with several texts; rows without a doc_id take no part and come back with
    a null component and ``kept`` true.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = saved(documents.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    named = sketched.where("doc_id is not null and n_shingles > 0")
    classes = saved(named.groupBy("set_key").agg(F.min("doc_id").alias("node")))
    links = saved(_verified_links(documents, saved(_candidate_groups(named, classes))))
    merged = classes.join(components(links), "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    out = sketched.select("doc_id", "n_shingles", "set_key").join(merged, "set_key", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that duplicate another one with a smaller doc_id."""
    dropped = duplicate_groups(documents).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(growing(dropped), "doc_id", "left_anti").select(documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the export's documents."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
