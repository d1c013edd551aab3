"""The best documents for each of many queries, by exact lexical ranking.

A term counts for more the fewer documents hold it, and less with every
repetition in one document, the more so in long ones.  All scores are integers,
so ties are real.

Documents fall into blocks and queries into groups; one task searches one block
for one group.  It gives every document a mask with one bit for each of the
query's terms that it holds.  Documents with the same mask share an upper bound
for their score, so masks are evaluated by descending bound until the k-th best
score is out of reach for the rest.  The best of all blocks are ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import growing, saved
from ledgerwatch.llm.words import pieces, words_of

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Bits that tell which terms the queries can hold, whatever their number.
VOCABULARY_BITS = 1 << 20
_BITMAP_BITS = 1 << 15
#: Postings of one block of documents, and terms of one group of queries.
BLOCK_POSTINGS = 4_000_000
GROUP_TERMS = 1_000_000
#: Masks evaluated before the bound is checked for the first time.
FIRST_MASKS = 64

_TERMS = "id long, n long, terms array<long>, counts array<long>"


def _counted_terms(vocabulary: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns (id, text) into each text's number of terms and the counts of those in ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch)):
            words = words_of(piece.column("text"), lower=True, separators=_BETWEEN_TERMS)
            terms, rows = words.hash.view(np.int64), words.text_of_word()
            if vocabulary is not None:
                known = vocabulary[terms & (VOCABULARY_BITS - 1)]
                terms, rows = terms[known], rows[known]
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            first = np.flatnonzero(new)
            offsets = np.searchsorted(rows[first], np.arange(len(piece) + 1)).astype(np.int32)
            lists = (terms[first], np.diff(np.append(first, len(terms))))
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in lists]
            yield pa.record_batch([piece.column("id"), pa.array(words.counts(), pa.int64()), *arrays], ["id", "n", "terms", "counts"])

    return counted


def _vocabulary(queries: DataFrame) -> np.ndarray:
    """Which remainders of term hashes occur in the queries: VOCABULARY_BITS bits, however many queries."""
    bit = queries.select(F.explode("terms").alias("term")).select(F.col("term").bitwiseAND(VOCABULARY_BITS - 1).alias("bit"))
    maps = bit.groupBy(F.floor(F.col("bit") / _BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % _BITMAP_BITS).alias("bits"))
    known = np.zeros(VOCABULARY_BITS, bool)
    for part, bits in maps.collect():
        known[part * _BITMAP_BITS : (part + 1) * _BITMAP_BITS] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return known


class _Block:
    """Postings of a block of documents, by term."""

    def __init__(self, block: pd.DataFrame, documents: int, length: int) -> None:
        self.ids = block["id"].to_numpy()
        dampening = 25 + 75 * block["n"].to_numpy() * documents // length
        rows = np.repeat(np.arange(len(block)), block["terms"].map(len))
        terms, counts = (np.concatenate(block[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.values = (1_000_000_000 * counts // (1000 * counts + 8 * dampening[rows]))[order]
        self.terms, first = np.unique(terms[order], return_index=True)
        self.ends = np.append(first, len(terms))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, ascending, and its value in each."""
        at = int(np.searchsorted(self.terms, term))
        here = slice(self.ends[at], self.ends[at + 1]) if at < len(self.terms) and self.terms[at] == term else slice(0, 0)
        return self.rows[here], self.values[here]

    def masks(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with any term, sorted by mask; where each mask starts; and the masks as rows of bits."""
        words = np.zeros((len(found) // 64 + 1, len(self.ids)), np.uint64)
        for bit, (rows, _) in enumerate(found):
            words[bit // 64, rows] |= np.uint64(1 << bit % 64)
        rows = np.flatnonzero(words.any(axis=0))
        rows = rows[np.lexsort(words[:, rows])]
        sorted_words = words[:, rows]
        new = np.ones(len(rows), bool)
        new[1:] = (sorted_words[:, 1:] != sorted_words[:, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        bits = np.unpackbits(np.ascontiguousarray(sorted_words[:, first].T).view(np.uint8), axis=1, bitorder="little")
        return rows, np.append(first, len(rows)), bits[:, : len(found)]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, ties to the smaller id."""
        found = [(*self.postings(term), weight) for term, weight in zip(terms, weights) if weight > 0]
        found = [f for f in found if len(f[0])]
        if not found:
            return self.ids[:0], np.zeros(0, np.int64)
        rows, ends, bits = self.masks([f[:2] for f in found])
        bounds = bits.astype(np.int64) @ np.array([weight * values.max() for _, values, weight in found])
        order = np.argsort(-bounds, kind="stable")
        best, scores, read, upto = self.ids[:0], np.zeros(0, np.int64), 0, FIRST_MASKS
        while read < len(order) and (len(best) < k or scores[-1] <= bounds[order[read]]):
            chosen = np.concatenate([rows[ends[m] : ends[m + 1]] for m in order[read:upto]])
            new = np.zeros(len(chosen), np.int64)
            for docs, values, weight in found:
                at = np.minimum(np.searchsorted(docs, chosen), len(docs) - 1)
                new += np.where(docs[at] == chosen, weight * values[at], 0)
            best, scores = np.append(best, self.ids[chosen]), np.append(scores, new)
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            read, upto = upto, upto * 4
        return best[scores > 0], scores[scores > 0]


def _search(k: int, documents: int, length: int):
    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")]
        if len(block) and len(queries):
            postings = _Block(block, documents, length)
            for item, terms, weights in zip(queries["id"], queries["terms"], queries["weights"]):
                ids, scores = postings.best(terms, weights, k)
                found.append(pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores}))
        return pd.concat(found)

    return search


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k best of ``documents`` for each of ``queries``.

    Both have a text, documents a doc_id and queries an item_id (integers).  A
    score is above 0; equal ones rank by ascending doc_id.  Null texts have no
    terms.  Documents without doc_id count in the statistics but are never
    found; queries without item_id are left out, and of those that share one,
    the lowest text counts.  Repeated documents are found as often as they stand
    in the table.
    """
    wanted = queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("id")).agg(F.min("text").alias("text"))
    wanted = saved(wanted.mapInArrow(_counted_terms(None), _TERMS))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    indexed = saved(texts.mapInArrow(_counted_terms(_vocabulary(wanted)), _TERMS))
    n, length, postings = indexed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()

    holding = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    terms = wanted.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("id", F.col("t.terms").alias("term"), "t.counts")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1))) * F.col("counts")
    weighted = terms.join(growing(holding), "term").groupBy("id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
    weighted = saved(weighted.select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))

    blocks = postings // BLOCK_POSTINGS + 1
    groups = (weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // GROUP_TERMS + 1

    def place(parts: int):
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    left = indexed.where("id is not null and size(terms) > 0").select("*", place(blocks).alias("block")).select("*", every(groups).alias("group"))
    right = weighted.select("*", place(groups).alias("group")).select("*", every(blocks).alias("block"))
    found = (
        left.groupBy("block", "group")
        .cogroup(right.groupBy("block", "group"))
        .applyInPandas(_search(k, n, length), "item_id long, doc_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the export that match each benchmark item best."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(documents, benchmark)
