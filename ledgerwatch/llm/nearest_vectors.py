"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors are compared as integers, each component times 1024 rounded down, so
scores are exact and ties are real.  Candidates fall into blocks and queries
into groups; one task searches one block for one group.  Within a block every
dimension has a sorted list.  A query reads all lists from the end that suits
its sign, scores each vector it meets, and stops when the sum of the next
entries, which bounds every vector not met yet, is below the k-th best score.
The best of all blocks are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
#: Entries read from each list before the bound is checked for the first time.
FIRST_DEPTH = 64


def integer_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows (vec_id, vector) with integer components, one per vec_id.

    Vectors that are null or empty, or hold null or non-finite components, and
    rows without a vec_id are left out; of rows that share one, the lowest
    vector counts.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", value.alias("v")).where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & usable)
    return rows.groupBy("vec_id").agg(F.min(F.transform("v", lambda x: F.floor(SCALE * x))).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def threshold_search(rows: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int) -> np.ndarray:
    """Indexes of the k best rows for one query but its own, best first; ``order`` sorts each column."""
    n = len(rows)
    used = np.flatnonzero(query)
    lists = np.where(query[used] > 0, order[::-1, used], order[:, used])
    met = ids == own
    scores = np.full(n, np.iinfo(np.int64).min)
    best, depth, read = np.zeros(0, np.int64), FIRST_DEPTH, 0
    while True:
        new = np.zeros(n, bool)
        new[lists[read:depth].ravel()] = True
        if depth >= n:
            new[:] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores[new] = (rows[new] @ query).astype(np.int64)
        pool = np.concatenate([best, new])
        if len(pool) > k:
            kth = np.partition(scores[pool], len(pool) - k)[len(pool) - k]
            pool = pool[scores[pool] >= kth]
        best = pool[np.lexsort((ids[pool], -scores[pool]))][:k]
        if depth >= n:
            return best
        bound = (rows[lists[depth], used] * query[used]).sum()
        if len(best) == k and scores[best[-1]] > bound:
            return best
        read, depth = depth, depth * 4


def _search(k: int):
    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            width = max(block["vector"].map(len).max(), queries["vector"].map(len).max())
            rows, wanted = _matrix(block["vector"], width), _matrix(queries["vector"], width)
            order = np.argsort(rows, axis=0, kind="stable")
            # Products of doubles are much faster, and exact up to 2**53.
            if width * float(np.abs(rows).max()) * float(np.abs(wanted).max()) < 2**53:
                rows, wanted = rows.astype(float), wanted.astype(float)
            ids = block["vec_id"].to_numpy()
            for own, query in zip(queries["vec_id"], wanted):
                best = threshold_search(rows, ids, order, query, own, k)
                scores = (rows[best] @ query).astype(np.int64)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[best], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k best of ``vectors`` for each of ``queries``.

    Both have vec_id (integer) and a vector column.  A query is not compared
    with the row of its own vec_id; ties go to the smaller vec_id.  Vectors of
    different lengths are compared as if the shorter one ended in zeros.
    """
    candidates, wanted = (integer_vectors(df, vector).withColumn("vec_id", F.col("vec_id").cast("long")) for df in (vectors, queries))
    blocks, groups = (df.count() // size + 1 for df, size in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))

    def place(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = candidates.select("*", place(blocks).alias("block")).select("*", every(groups).alias("group"))
    right = wanted.select("*", place(groups).alias("group")).select("*", every(blocks).alias("block"))
    found = (
        left.groupBy("block", "group")
        .cogroup(right.groupBy("block", "group"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of the export among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_vectors(vectors, vectors.where("vec_id % 100 = 0"))
