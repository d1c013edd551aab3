"""Scoring texts with an interpolated n-gram language model.

The probability of a word after another one mixes three estimates: how often
it followed that word, how often it occurs at all, and a uniform share for
every known word and one unknown:

    p(w | v) = a[b] * c(v, w) / c(v) + u[b] * c(w) / N + z[b] / (V + 1)

After a word never seen in training, c(w) / N stands in for the first estimate.
The weights depend on the bucket b of the context's frequency.  They are
learned by expectation-maximisation on a deleted part of the training
documents, against counts of the rest (Jelinek and Mercer, 1980).

Every word and every word pair of the training documents keeps its exact
count.  The documents are dealt into parts of some megabytes of text, and the
keys of words and pairs into as many slices.  Each part sends the distinct keys
of its texts to their slices, which add up the parts' counts and send the sums
back.  So no table of all pairs has to fit into one place, and a frequent pair
costs each part one key, like a rare one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import saved
from ledgerwatch.llm.words import mix, pieces, words_of

#: Contexts that make up less than this share of all tokens are in the first bucket.
WORD_SHARE = 1 / 2**23
#: One part in this many is deleted to learn the weights.
DELETED_PART = 10
BUCKETS = 13
ROUNDS = 60
#: The end of a text, which is also the context of its first word.
END = np.uint64(1)
#: Text of one part, and the fewest parts, so that small inputs are spread as well.
PART_BYTES, LEAST_PARTS = 8 << 20, 80


class Totals(NamedTuple):
    tokens: int
    kept_tokens: int
    words: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, the token before each, and where each text's begin."""
    words = words_of(texts, lower=True)
    tokens = np.insert(words.hash, words.first[1:], END)
    before = np.roll(tokens, 1)
    before[:1] = END
    return tokens, before, words.first + np.arange(len(words.first))


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _read(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A part's number of tokens per text, its sorted distinct keys, and the places of each token's word and pair among them."""
    read = [_tokens(piece.column("text")) for batch in texts.to_batches() for piece in pieces(batch)]
    tokens, before = (np.concatenate([r[i] for r in read]) for i in (0, 1))
    lengths = np.concatenate([np.diff(r[2]) for r in read])
    # The lowest bit tells words from pairs.
    keys, place = np.unique(np.concatenate([tokens | np.uint64(1), _pair(before, tokens) & ~np.uint64(1)]), return_inverse=True)
    return lengths, keys, place[: len(tokens)], place[len(tokens) :]


def _packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of ``values`` of the given lengths, as binary values."""
    ends = np.append(0, np.cumsum(lengths)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of the column's runs, in order."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _asked(parts: int):
    """A part's distinct keys and their counts in its training texts, by slice."""

    def asked(texts: pa.Table) -> pa.Table:
        lengths, keys, word, pair = _read(texts)
        learned = np.repeat(texts["training"].to_numpy().astype(bool), lengths)
        count = np.bincount(word[learned], minlength=len(keys)) + np.bincount(pair[learned], minlength=len(keys))
        # Slices are ranges of keys, so sorted keys stay in order.
        slices, number = np.unique((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_counts=True)
        part = np.full(len(slices), texts["part"][0].as_py())
        return pa.table({"slice": slices.astype(np.int64), "part": part, "keys": _packed(keys, number), "counts": _packed(count, number)})

    return asked


def _answered(asked: pa.Table) -> pa.Table:
    """The counts over all parts of the keys that each part asked for, and the slice's totals in one of the rows.

    Deleted parts also get the counts without deleted parts.
    """
    keys, place = np.unique(_unpacked(asked["keys"], np.uint64), return_inverse=True)
    count = _unpacked(asked["counts"], np.int64)
    number = np.array([len(keys) // 8 for keys in asked["keys"].to_pylist()])
    deleted = asked["part"].to_numpy() % DELETED_PART == 0
    in_deleted = np.repeat(deleted, number)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, count)
    kept = total.copy()
    np.subtract.at(kept, place[in_deleted], count[in_deleted])
    word = keys & np.uint64(1) == 1
    sums = {"tokens": total[word].sum(), "kept_tokens": kept[word].sum(), "words": np.count_nonzero(total[word])}
    once = np.arange(len(number)) == 0
    return pa.table(
        {
            "slice": asked["slice"],
            "part": asked["part"],
            "total": _packed(total[place], number),
            "kept": _packed(kept[place[in_deleted]], number * deleted),
            **{name: once * np.int64(n) for name, n in sums.items()},
        }
    )


def context_bucket(count, total):
    """Bucket of a context's frequency: 0 for rare contexts, then one for every two doublings."""
    share = np.maximum(count, 1) / max(total, 1) / WORD_SHARE
    return np.where(share < 1, 0, np.minimum(np.log2(np.maximum(share, 1)) // 2 + 1, BUCKETS - 1)).astype(np.int64)


def _estimates(texts: pa.Table, counts: pa.Table, column: str, tokens: int):
    """Number of tokens per text; per token its context's bucket, its pair estimate and its word's count."""
    lengths, _, word, pair = _read(texts)
    found = _unpacked(counts.sort_by("slice")[column], np.int64)
    count = found[word]
    # Every text ends in an end token, so the one before a text's first word is one, too.
    context = np.roll(count, 1)
    estimate = np.where(context > 0, found[pair] / np.maximum(context, 1), count / max(tokens, 1))
    return lengths, context_bucket(context, tokens), estimate, count


def _held_out_cells(totals: Totals):
    """Counts of deleted tokens by bucket and by powers of two of the pair estimate and of the word's count."""

    def cells(texts: pa.Table, counts: pa.Table) -> pa.Table:
        lengths, bucket, estimate, count = _estimates(texts, counts, "kept", totals.kept_tokens)
        power = np.where(estimate > 0, np.round(-2 * np.log2(np.maximum(estimate, 1e-9))), -1).astype(np.int64)
        level = np.where(count > 0, np.round(4 * np.log2(np.maximum(count, 1))), -1).astype(np.int64)
        learned = np.repeat(texts["training"].to_numpy().astype(bool), lengths)
        shape = BUCKETS, 64, 256
        cell, number = np.unique(np.ravel_multi_index((bucket, power + 1, level + 1), shape)[learned], return_counts=True)
        bucket, power, level = np.unravel_index(cell, shape)
        return pa.table({"bucket": bucket, "power": power - 1, "level": level - 1, "n": number})

    return cells


def learned_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights per bucket, by expectation-maximisation.

    ``estimates`` has a row of three probabilities for each of ``n`` tokens.
    Every weight starts from, and is smoothed with, one token's worth of each.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (n / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, i], BUCKETS) for i in range(3)], axis=1) + 1 / 3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(totals: Totals, weights: np.ndarray):
    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        lengths, bucket, estimate, count = _estimates(texts, counts, "total", totals.tokens)
        mixed = weights[bucket, 0] * estimate + weights[bucket, 1] * count / max(totals.tokens, 1) + weights[bucket, 2] / (totals.words + 1)
        base = (count + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
        first = np.cumsum(lengths) - lengths
        known, base, mixed = (np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(mixed)))
        scored = pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": lengths.astype(np.int64),
                "n_known": known,
                "train_tokens": np.full(len(lengths), totals.tokens, np.int64),
                "base_score": base,
                "score": mixed,
            }
        )
        # Equal rows have equal versions, so they are all in this part.
        return scored.take(np.unique(texts["version"].to_numpy(), return_index=True)[1])

    return score


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score), one per document.

    The model learns from the rows of ``documents`` (doc_id, text) where
    ``training`` holds.  Scores are log10 probabilities of whole texts, each
    ending in an end token; ``base_score`` is that of single words with half a
    count added.  A null text is empty.  Repeated equal rows come back once.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = DELETED_PART * math.ceil(max(LEAST_PARTS, size / PART_BYTES) / DELETED_PART)
    rows = rows.withColumn("version", F.xxhash64("doc_id", "text")).withColumn("part", F.pmod("version", F.lit(parts)))

    asked = rows.select("part", "text", "training").groupBy("part").applyInArrow(_asked(parts), "slice long, part long, keys binary, counts binary")
    counts = saved(
        asked.groupBy("slice").applyInArrow(_answered, "slice long, part long, total binary, kept binary, tokens long, kept_tokens long, words long")
    )
    totals = Totals(*counts.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in Totals._fields)).first())

    deleted = F.col("part") % DELETED_PART == 0
    texts = rows.where(deleted).select("part", "text", "training").groupBy("part")
    cells = texts.cogroup(counts.where(deleted).select("part", "slice", "kept").groupBy("part"))
    cells = cells.applyInArrow(_held_out_cells(totals), "bucket long, power long, level long, n long")
    cells = cells.groupBy("bucket", "power", "level").agg(F.sum("n").alias("n")).toPandas()
    power, level = (cells[c].to_numpy(float) for c in ("power", "level"))
    estimates = np.stack(
        [
            np.where(power >= 0, 2 ** (-power / 2), 0),
            np.where(level >= 0, 2 ** (level / 4), 0) / max(totals.kept_tokens, 1),
            np.full(len(cells), 1 / (totals.words + 1)),
        ],
        axis=1,
    )
    weights = learned_weights(cells["bucket"].to_numpy(np.int64), estimates, cells["n"].to_numpy(float))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.groupBy("part")
        .cogroup(counts.select("part", "slice", "total").groupBy("part"))
        .applyInArrow(_score(totals, weights), f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of the export's documents; a fifth is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
