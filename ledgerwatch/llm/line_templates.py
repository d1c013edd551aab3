"""Removal of lines whose template recurs across many documents.

Lines are parsed as log messages are, by a tree of fixed depth (Drain; He,
Zhu, Zheng and Lyu, 2017): first by token count, then by the leading tokens,
then by the rest of the line.  Tokens with digits are variable fields, and in
longer lines so is any one quarter of the tokens, which lets names, titles and
other changing words fall under one template.

A template found in many documents is boilerplate.  It stays in the first
document that has it and goes from all others.  Only hashes of lines are
counted and joined; texts are moved once, to take the lines out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import growing, saved

LEADING_TOKENS = 2
#: Shorter lines have no variable quarter.
QUARTERED_TOKENS = 8
#: A template is boilerplate from this many documents on.  Lines that fewer share
#: mostly stand in near copies, which are better removed whole.
MIN_DOCUMENTS = 20

KEY = ["doc_id", "version"]


def line_templates(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, version, line, template): the templates that each line falls under.

    ``line`` counts from 0; ``template`` is a hash of the path through the
    tree.  Blank lines have no template.
    """
    lines = documents.select(*KEY, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    tokens = F.array_remove(F.split(F.translate("content", "\t\r", "  "), " "), "")
    fields = F.transform(tokens, lambda token: F.when(token.rlike("[0-9]"), "<*>").otherwise(token))
    tokens = F.when(F.col("content").rlike("[0-9]"), fields).otherwise(tokens)
    lines = lines.select(*KEY, "line", tokens.alias("tokens")).where("size(tokens) > 0")
    quarter = F.ceil(F.size("tokens") / 4).cast("int")
    quarters = [F.xxhash64(F.slice("tokens", quarter * i + 1, quarter)) for i in range(4)]
    branch = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS))
    lines = lines.select(*KEY, "line", F.size("tokens").alias("n"), branch.alias("branch"), F.array(*quarters).alias("quarters"))
    whole = F.array(F.xxhash64("branch", "quarters"))
    variable = [F.xxhash64("branch", F.lit(i), *(F.col("quarters")[j] for j in range(4) if j != i)) for i in range(4)]
    templates = F.when(F.col("n") < QUARTERED_TOKENS, whole).otherwise(F.array(*variable))
    return lines.select(*KEY, "line", F.explode(templates).alias("template"))


def without_boilerplate(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without recurring lines, and with n_lines and n_dropped.

    Blank lines and lines of rare templates stay as they are, in order.  A null
    text stays null and has no lines; an empty one has one blank line.  Rows
    that repeat a doc_id count as one document; rows without a doc_id are not
    counted and stay whole.  Columns named n_lines or n_dropped are replaced.
    """
    rows = documents.select("doc_id", "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), F.struct(*(c for c in documents.columns if c != "text")).alias("row"))
    templates = saved(line_templates(rows.select(*KEY, "text").where("doc_id is not null")))
    pairs = templates.select("template", "doc_id").distinct()
    recurring = pairs.groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_documents)
    dropped = templates.join(growing(recurring), "template").where("doc_id > first").groupBy(KEY).agg(F.collect_set("line").alias("dropped"))

    lines = F.split("text", "\n")
    joined = rows.join(growing(dropped), KEY, "left").withColumn("lines", F.when(F.col("dropped").isNotNull(), lines))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's documents without recurring lines, and how many lines each had and lost."""
    cleaned = without_boilerplate(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")
