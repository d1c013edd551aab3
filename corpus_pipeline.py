"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps:

1. documents in a language that the labelled ones are written in;
2. without lines whose template recurs across documents;
3. one document of each group of near duplicates;
4. documents that are not contaminated with benchmark texts;
5. copies of them, mixed to the sources' target weights and dealt to shards.

``run`` applies them to an export's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import without_contaminated
from ledgerwatch.llm.languages import in_known_languages
from ledgerwatch.llm.line_templates import without_boilerplate
from ledgerwatch.llm.mixing import mixed
from ledgerwatch.llm.near_duplicates import keep_one_of_each_group
from ledgerwatch.llm.tables import saved


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language."""
    return in_known_languages(docs, docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that had nothing else go."""
    cleaned = without_boilerplate(docs)
    left = cleaned.where((F.col("n_dropped") == 0) | (F.trim(F.col("text")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat the export's benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Copies of documents, by shard, in the sources' target shares."""
    return mixed(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made of the export's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
