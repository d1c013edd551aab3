"""Mixing document sources to target weights, dealt out to output shards.

Each source gets a target number of words from its weight.  Its documents fall
into a fixed number of blocks by hash, and the mix takes whole passes over the
source plus as many blocks, in a permuted order, as come nearest to the
target.  The chosen blocks then go down a splitting tree: at every node a
random half of the blocks goes left, so each source's quota splits as a
multivariate hypergeometric draw and all shards get the same number of blocks.
A shard is a disjoint set of permuted blocks, to be shuffled where it is
written.

No task gets more than the blocks of one source or the totals of all.  All
choices are hashes of a seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import saved

BLOCKS = 512
SHARD_LEVELS = 4
#: The permuted order of all chosen blocks is counted in 2**ORDER_BITS ranges.
ORDER_BITS = 10
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
SHARE = 1.5
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t \\n \\v \\f \\r; null has none.

    Counts the single spaces left between words, which is much cheaper than
    matching a pattern at every character of the corpus.
    """
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for code in range(9, 14):
        spaced = F.replace(spaced, F.lit(chr(code)), F.lit(" "))
    spaced = F.trim(spaced)
    single = F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " +", " ")).otherwise(spaced)
    gaps = F.octet_length(single) - F.octet_length(F.replace(single, F.lit(" "), F.lit("")))
    return F.when(spaced == "", 0).otherwise(gaps + 1).cast("long")


def source_targets(totals: DataFrame) -> DataFrame:
    """Rows (source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh WEIGHTS in turn.  A target is
    capped at MOST_COPIES times the source, and the excess goes to the others
    by weight.  All targets are then the smaller of the cap and one common
    level times the weight, and a source is capped if the mix can still be
    paid for at the level where it reaches its cap.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), turn % len(WEIGHTS) + 1)
    cap = MOST_COPIES * F.col("source_size").cast("double")
    rows = totals.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", F.col("cap") / F.col("weight"))
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.sum("cap").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    budget = SHARE * F.sum("source_size").over(everything)
    rows = rows.withColumn("budget", budget).withColumn("capped", spent <= F.col("budget"))
    paid = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    others = F.sum(F.when(F.col("capped"), 0).otherwise(F.col("weight"))).over(everything)
    level = (F.col("budget") - paid) / F.nullif(others, F.lit(0))
    return rows.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def _chosen_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Rows (source, block, copy): every pass over a block that the mix takes.

    Whole passes come first.  The rest of the target is filled from blocks in
    permuted order, each taken if it still fits, so that small blocks close the gap.
    """
    order = F.xxhash64("source", "block", F.lit(seed))
    sources = blocks.groupBy("source", "source_size", "target").agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "block", "size"))).alias("blocks"))
    passes = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_COPIES)).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    taken = F.expr(
        "aggregate(blocks, struct(rest as left, cast(array() as array<int>) as taken), (so_far, b) -> "
        "if(b.size > 0 and b.size <= so_far.left, "
        "struct(so_far.left - b.size as left, array_append(so_far.taken, b.block) as taken), so_far)).taken"
    )
    sources = sources.withColumn("passes", passes).withColumn("rest", rest).withColumn("more", taken)
    copies = F.expr(
        "flatten(transform(blocks, b -> transform(filter(sequence(1, passes + 1), "
        "n -> n <= passes or array_contains(more, b.block)), n -> struct(b.block as block, n as copy))))"
    )
    return sources.select("source", F.explode(copies).alias("unit")).select("source", "unit.*")


def _dealt(chosen: DataFrame, seed: int, levels: int) -> DataFrame:
    """Rows (source, block, shards): the shard of every copy, from the splitting tree.

    All units stand in one permuted order.  Every node of the tree has a stretch
    of it and gives the first half to its left child, so a unit's place alone
    leads to its shard.  Places are counted within ranges of the order and then
    over these, so no task gets the units of all sources.
    """
    order = F.xxhash64("source", "block", "copy", F.lit(seed + 1))
    units = chosen.withColumn("order", order).withColumn("range", F.shiftrightunsigned("order", 64 - ORDER_BITS))
    up_to, everything = Window.orderBy("range"), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = units.groupBy("range").agg(F.count("*").alias("n"))
    ranges = ranges.select("range", (F.sum("n").over(up_to) - F.col("n")).alias("before"), F.sum("n").over(everything).alias("units"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("order", "source", "block", "copy")) - 1
    placed = units.withColumn("within", within).join(F.broadcast(ranges), "range")
    shard = F.expr(
        f"aggregate(array_repeat(0, {levels}), struct(0L as shard, before + within as place, units), (node, level) -> "
        "if(2 * node.place < node.units, "
        "struct(2 * node.shard as shard, node.place as place, (node.units + 1) div 2 as units), "
        "struct(2 * node.shard + 1 as shard, node.place - (node.units + 1) div 2 as place, node.units div 2 as units))).shard"
    )
    return placed.withColumn("shard", shard.cast("int")).groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards"))


def mixture_plan(documents: DataFrame, seed: int = 0, levels: int = SHARD_LEVELS) -> DataFrame:
    """``documents`` with size, source_size, target and shards.

    ``shards`` has the output shard of each copy that the mix takes, none to
    MOST_COPIES of them, out of 2**levels shards.  A null or empty text has
    size 0 and is not taken.  Rows without a source form one, and a repeated
    row is taken as often as its twin.  Columns of ``documents`` that have one
    of these names are replaced.
    """
    added = ("size", "source_size", "target", "shards")
    documents = documents.drop(*added)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    sized = documents.withColumn("size", word_count(F.col("text")))
    blocks = saved(sized.select("source", block.alias("block"), "size").groupBy("source", "block").agg(F.sum("size").alias("size")))
    targets = saved(source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size"))))
    same_source = blocks["source"].eqNullSafe(targets["source"])
    totals = blocks.join(targets, same_source).select(blocks["source"], "block", "size", "source_size", "target")
    dealt = _dealt(_chosen_blocks(totals, seed), seed, levels)
    plan = totals.drop("size").alias("t").join(dealt.alias("d"), F.expr("t.source <=> d.source and t.block = d.block"), "left")
    plan = saved(plan.select(F.col("t.source").alias("plan_source"), F.col("t.block").alias("plan_block"), "source_size", "target", "shards"))
    here = sized["source"].eqNullSafe(plan["plan_source"]) & (block == plan["plan_block"])
    shards = F.when(F.col("size") > 0, F.col("shards"))
    return sized.join(plan, here, "left").select(
        *documents.columns, "size", "source_size", "target", F.coalesce(shards, F.array().cast("array<int>")).alias("shards")
    )


def mixed(documents: DataFrame, seed: int = 0, levels: int = SHARD_LEVELS) -> DataFrame:
    """One row per copy that the mix takes: the columns of ``documents`` and its ``shard``.

    Rows are dealt to partitions by shard and shuffled there; a shard spreads
    over several partitions, so that none has to hold it whole.
    """
    rows = documents.select("doc_id", "source", "text", F.struct(*(c for c in documents.columns if c != "text")).alias("row"))
    copies = mixture_plan(rows, seed, levels).select("row", "text", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("row.doc_id", "copy", F.lit(seed))
    copies = copies.withColumn("order", order).repartition("shard", F.pmod("order", F.lit(BLOCKS))).sortWithinPartitions("shard", "order")
    return copies.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "shard"), "shard")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each of the export's documents."""
    plan = mixture_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))
