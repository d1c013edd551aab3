"""Finding benchmark texts inside training documents.

Words are lower-case runs of letters and digits, so punctuation and spacing
never hide a match.  Every run of 13 consecutive words of a benchmark item is
a window; an item with fewer words is one shorter window.  A document word is
hit when it lies inside an occurrence of any window.

Each window is looked up by its anchor, the longest of its words, which is
rarely a common one.  The set of anchors is broadcast as a list of hash
buckets, whose number is bounded whatever the benchmark's size, and every
document is scanned against it where it is read.  Only the surroundings of
the words found there are joined with the windows, and compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import growing, saved

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
#: Anchors fall into this many hash buckets.
BUCKETS = 1 << 20

#: ASCII characters that are neither letters nor digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of a text in their own case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _SEPARATORS), "")


def _joined(words: Column) -> Column:
    """Words as one text, with A-Z in lower case and other letters unchanged."""
    return F.translate(F.array_join(words, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _anchor_hash(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (window, length, anchor, offset, items), one per distinct window.

    ``anchor`` is the hash of the window's longest word and ``offset`` its
    place in the window; ``items`` are the items that have the window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.expr(f"explode(sequence(1, greatest(size(words) - {WINDOW_WORDS - 1}, 1)))")
    windows = items.select("item", "words", starts.alias("start")).select("item", F.slice("words", F.col("start"), WINDOW_WORDS).alias("words"))
    longest = F.array_max(F.transform("words", lambda word, at: F.struct(F.length(word).alias("n"), (-at).alias("back"), word.alias("word"))))
    return (
        windows.select("item", _joined(F.col("words")).alias("window"), F.size("words").alias("length"), longest.alias("longest"))
        .groupBy("window", "length")
        .agg(F.min(F.struct(_anchor_hash(F.col("longest.word")).alias("anchor"), (-F.col("longest.back")).alias("offset"))).alias("by"), F.collect_set("item").alias("items"))
        .select("window", "length", "by.*", "items")
    )


def _bucket(anchor: Column) -> Column:
    return F.pmod(anchor, F.lit(BUCKETS)).cast("int")


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, n_hit, n_items, items, spans, contaminated), one per doc_id.

    ``items`` are the benchmark items with windows in the document, sorted as
    strings; ``spans`` the places of the windows as structs of first word
    (from 0) and length.  A null or empty text has no words and no hits, and
    an item without words matches nothing.  Rows that repeat a doc_id, or
    have none, are judged together.  Other columns are ignored.
    """
    windows = saved(benchmark_windows(benchmark))
    buckets = [row[0] for row in windows.select(_bucket(F.col("anchor"))).distinct().collect()]

    words = documents.select("doc_id", _words(F.col("text")).alias("words"))
    found = F.transform("words", lambda word, at: F.when(_bucket(_anchor_hash(word)).isin(buckets), at))
    around = WINDOW_WORDS - 1
    places = F.transform(
        F.array_compact(found),
        lambda at: F.struct(
            at.alias("at"),
            _anchor_hash(F.get("words", at)).alias("anchor"),
            F.slice("words", F.greatest(at - around, F.lit(0)) + 1, 2 * around + 1).alias("near"),
        ),
    )
    scanned = words.select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"))
    # One more place, without surroundings, brings the word count of every document.
    own = F.array(F.struct(F.lit(-1).alias("at"), F.xxhash64("doc_id").alias("anchor"), F.lit(None).cast("array<string>").alias("near")))
    scanned = scanned.select("doc_id", "n_words", F.explode(F.concat(own, "places")).alias("place")).select(
        "doc_id", F.when(F.col("place.at") < 0, F.col("n_words")).alias("n_words"), "place.*"
    )
    start = F.col("at") - F.col("offset")
    first = F.greatest(F.col("at") - around, F.lit(0))
    same = F.when(start >= 0, _joined(F.slice("near", F.greatest(start - first + 1, F.lit(1)), F.col("length"))) == F.col("window"))
    matched = scanned.join(windows, "anchor", "left").withColumn("same", F.coalesce(same, F.lit(False)))
    judged = matched.where("at < 0 or same").groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("same"), F.struct(start.alias("start"), "length"))).alias("spans"),
        F.collect_set(F.when(F.col("same"), F.col("items"))).alias("items"),
    )
    hit = F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.start + s.length - 1)))))")
    judged = judged.select("doc_id", "n_words", hit.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"), F.array_sort("spans").alias("spans"))
    contaminated = (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", "spans", contaminated.alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(growing(found), "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the export's benchmark, with a digest of the items."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
