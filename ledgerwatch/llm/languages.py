"""Language of texts by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes and character n-grams
(runs of three bytes, with the word's edges as a byte of their own) and from
a lexicon of whole words; learned transitions tie neighbouring words together.
Forward-backward then gives each word's language probabilities, so a text that
switches languages is labelled part by part, and a document gets the language
with the highest mean probability.

The model is trained on a sample of labelled documents, bounded per language,
laid end to end in random order: the seams teach it how languages switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.words import Words, pieces, words_of

#: Labelled documents to learn from, per language, and about how many characters of each.
TRAINING_DOCUMENTS = 250
TRAINING_CHARS = 20_000
UNKNOWN = "und"
#: Mean probability below which a text counts as being in no known language.
LEAST_SCORE = 0.3

#: Rows of the weight table for n-grams, and again for words.
FEATURES = 1 << 16
EPOCHS, RATE = 4, 0.3
#: Words handled one by one within a chain; chains advance by whole segments.
SEGMENT = 48


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Features(NamedTuple):
    """Weight rows of a text's n-grams, where each word's begin, and weight rows of its words."""

    ngrams: np.ndarray
    first: np.ndarray
    lexicon: np.ndarray


def features_of(words: Words) -> Features:
    lengths = words.end - words.start
    first = np.concatenate([[0], np.cumsum(lengths)])[: len(lengths)].astype(np.int64)
    at = np.arange(lengths.sum()) + np.repeat(words.start - first, lengths)
    data = words.data.astype(np.uint32)
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    here = data[at]
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[first] = 32
    after[first + lengths - 1] = 32
    codes = (before << np.uint32(16)) | (here << np.uint32(8)) | after
    ngrams = (codes * np.uint32(2654435761)) >> np.uint32(16)
    return Features(ngrams.astype(np.int64), first, FEATURES + (words.hash >> np.uint64(48)).astype(np.int64))


def word_scores(features: Features, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    if not len(features.first):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[features.ngrams], features.first, axis=0) + weights[features.lexicon]


def label_probabilities(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of words ``first[i]:first[i + 1]``.

    Returns each word's label probabilities and the expected transitions.
    Chains are cut into segments whose transfer matrices are computed for all
    at once; then only segments, not words, have to follow each other.
    """
    n, k = scores.shape
    lengths = np.diff(first)
    segments = -(-lengths // SEGMENT)
    place = np.concatenate([[0], np.cumsum(segments)])
    chain = np.repeat(np.arange(len(lengths)), segments)
    rank = np.arange(place[-1]) - place[chain]
    start = first[chain] + rank * SEGMENT
    size = np.minimum(first[chain + 1] - start, SEGMENT)
    move = np.exp(transitions)
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)) if n else scores

    transfer = np.tile(np.eye(k), (len(start), 1, 1))
    for step in range(size.max(initial=0)):
        on = np.flatnonzero(size > step)
        moved = transfer[on] @ move
        if step == 0:
            moved[rank[on] == 0] = np.eye(k)
        moved *= likely[start[on] + step][:, None, :]
        transfer[on] = moved / moved.sum(axis=(1, 2), keepdims=True)

    ahead, behind = np.full((len(start), k), 1.0 / k), np.full((len(start), k), 1.0 / k)
    for turn in range(1, segments.max(initial=0)):
        now = place[:-1][segments > turn] + turn
        value = np.einsum("si,sij->sj", ahead[now - 1], transfer[now - 1])
        ahead[now] = value / value.sum(axis=1, keepdims=True)
        now = place[1:][segments > turn] - 1 - turn
        value = np.einsum("sij,sj->si", transfer[now + 1], behind[now + 1])
        behind[now] = value / value.sum(axis=1, keepdims=True)

    forward = np.zeros((n, k))
    for step in range(size.max(initial=0)):
        on = np.flatnonzero(size > step)
        moved = ahead[on] @ move
        if step == 0:
            moved[rank[on] == 0] = 1.0
        moved *= likely[start[on] + step]
        ahead[on] = moved / moved.sum(axis=1, keepdims=True)
        forward[start[on] + step] = ahead[on]
    backward = np.zeros((n, k))
    for step in range(size.max(initial=0) - 1, -1, -1):
        on = np.flatnonzero(size > step)
        backward[start[on] + step] = behind[on]
        moved = (likely[start[on] + step] * behind[on]) @ move.T
        behind[on] = moved / moved.sum(axis=1, keepdims=True)
    probabilities = forward * backward
    probabilities /= probabilities.sum(axis=1, keepdims=True)

    follows = np.ones(n, bool)
    follows[first[:-1][lengths > 0]] = False
    after = np.flatnonzero(follows)
    later = likely[after] * backward[after]
    # Each pair's weight is one over the total of its row and column products.
    total = np.einsum("ti,ij,tj->t", forward[after - 1], move, later, optimize=True)
    expected = move * (forward[after - 1].T @ (later / total[:, None]))
    return probabilities, expected


def train(texts: pa.Array, labels: np.ndarray, languages: list[str]) -> Model:
    """Fit the model to whole texts with one language each (indexes into ``languages``)."""
    k = len(languages)
    weights, transitions = np.zeros((2 * FEATURES, k)), np.zeros((k, k))
    past, past_moves = np.full(weights.shape, 1e-6), np.full((k, k), 1e-6)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(labels)], ["text", "label"])
    for _ in range(EPOCHS):
        for piece in pieces(batch):
            words = words_of(piece.column("text"), lower=True)
            if not len(words.hash):
                continue
            features = features_of(words)
            truth = np.repeat(np.asarray(piece.column("label")), words.counts())
            chain = np.array([0, len(truth)])
            probabilities, expected = label_probabilities(word_scores(features, weights), chain, transitions)
            error = np.eye(k)[truth] - probabilities
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            sizes = np.diff(np.append(features.first, len(features.ngrams)))
            for label in range(k):
                gradient = np.bincount(features.ngrams, np.repeat(error[:, label], sizes), 2 * FEATURES)
                gradient += np.bincount(features.lexicon, error[:, label], 2 * FEATURES)
                past[:, label] += gradient**2
                weights[:, label] += RATE * gradient / np.sqrt(past[:, label])
            past_moves += (seen - expected) ** 2
            transitions += RATE * (seen - expected) / np.sqrt(past_moves)
    return Model(languages, weights.astype(np.float32), transitions)


def fit_languages(labelled: DataFrame) -> Model | None:
    """Learn from a sample of ``labelled`` (doc_id, text, lang); None if nothing is labelled.

    Takes up to TRAINING_DOCUMENTS whole documents per language, in the order of
    a hash of their doc_id.  Those of more than TRAINING_CHARS characters come
    last, and only as far as the language's texts stay below the product of both
    limits; its first document is always taken.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    first = Window.partitionBy("lang").orderBy(F.col("chars") > TRAINING_CHARS, F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", F.length("text").cast("long").alias("chars")).withColumn("order", F.row_number().over(first))
    chosen = chosen.where(F.col("order") <= TRAINING_DOCUMENTS)
    chars = F.sum("chars").over(Window.partitionBy("lang").orderBy("order"))
    chosen = chosen.withColumn("so_far", chars).where((F.col("order") == 1) | (F.col("so_far") <= TRAINING_DOCUMENTS * TRAINING_CHARS))
    chosen = chosen.select("doc_id")
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text", F.xxhash64("doc_id").alias("order"))
    sample = sample.toPandas().sort_values(["order", "text"])
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"]))
    return train(pa.array(sample["text"], pa.large_string()), np.searchsorted(languages, sample["lang"]), languages)


def _labelled(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    words = words_of(texts, lower=True)
    scores = word_scores(features_of(words), model.weights).astype(float)
    probabilities, _ = label_probabilities(scores, words.first, model.transitions)
    sums = np.vstack([np.zeros(len(model.languages)), np.cumsum(probabilities, axis=0)])
    mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts(), 1)[:, None]
    known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    names = np.array(model.languages, object)[mean.argmax(axis=1)]
    return np.where(known, names, UNKNOWN), np.where(known, mean.max(axis=1).clip(0, 1), 0.0)


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                names, scores = _labelled(shared.value, piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return predict


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (doc_id, lang_pred, score), one per row of ``documents`` (doc_id, text).

    The model learns from ``labelled`` (doc_id, text, lang).  ``score`` is the
    mean probability of the predicted language over the text's words.  A text
    that is null or has no letter, and every text if nothing is labelled, gets
    UNKNOWN and 0.  Only the text decides; other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    model = fit_languages(labelled)
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_predict(shared), f"doc_id {id_type}, lang_pred string, score double")


def in_known_languages(documents: DataFrame, labelled: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``documents`` whose text is in one of the labelled languages, unchanged.

    Texts without letters go, and so do texts whose best language scores below
    ``least_score``.  If nothing is labelled, nothing can be told and all stay.
    """
    model = fit_languages(labelled)
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                names, scores = _labelled(shared.value, piece.column("text"))
                yield piece.filter(pa.array((names != UNKNOWN) & (scores >= least_score)))

    return documents.mapInArrow(select, documents.schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each of the export's documents; a quarter is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict_languages(documents, documents.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
