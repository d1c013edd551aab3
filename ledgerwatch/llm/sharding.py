"""Documents dealt to shards of equal size that keep linked documents together.

Documents are linked when their texts, or values of another column, are equal.
Balanced label propagation moves them: every document starts in a shard of its
own hash, and in each round goes where most of its neighbours are, as far as
that shard has room.  Linked documents are interchangeable, so a round works on
units, small parts of a group, and never on a hot group's rows.  Documents
without links follow no neighbour; they fill the shards up in the end.

All choices are hashes, so reruns agree.  The driver sees totals of shards only.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import growing, saved

SHARDS = 24
#: Parts of one group that can move on their own.
UNITS = 1024
#: Rows numbered by one task.
PIECE_ROWS = 2_000
#: A group larger than a shard fills one shard a round; others settle in a few.
MOST_ROUNDS = 30
#: Resolution of the share of groups that is let in.
_ALL = 1_000_000_000


def _of_shard(values: list[int], shard: str) -> Column:
    """The value that belongs to the shard in a column; null if there is none."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), F.col(shard))


def _with_favourites(units: DataFrame, rooms: list[int]) -> DataFrame:
    """Units with ``to``, the shard that they want to go to, and ``fits``: whether it can take their whole group.

    Shards without room are out of the question.  Of the others, one that can
    take the whole group comes first, then the one that holds most of it.  Units
    leave a full shard only if the group then stays together.
    """
    held = units.groupBy("link", "shard").agg(F.sum("n").alias("held"), F.max("total").alias("total"))
    room = _of_shard(rooms, "shard")
    fits = (F.col("total") - F.col("held") <= room).alias("fits")
    best = F.max(F.struct(fits, "held", F.xxhash64("link", "shard").alias("draw"), "shard")).alias("best")
    joined = units.join(growing(held.where(room > 0).groupBy("link").agg(best)), "link", "left")
    moves = (F.col("best.shard") != F.col("shard")) & (F.col("best.fits") | (room > 0))
    return joined.select(*units.columns, F.when(moves, F.col("best.shard")).alias("to"), "best.fits")


def propagated(units: DataFrame, shards: int, capacity: int) -> DataFrame:
    """Rows (link, part, shard) from units (link, part, n, total) after label propagation.

    A shard lets in about as many documents as it has room for, and none once
    99 % are taken.  If more want to come, it lets in a share of the groups; of a
    group that is too large for it, a share of the units.
    """
    units = units.withColumn("shard", F.pmod(F.xxhash64("link", "part"), F.lit(shards)).cast("int"))
    rooms = [capacity] * shards
    for turn in range(MOST_ROUNDS):
        units = saved(_with_favourites(units, rooms))
        flows = [tuple(r) for r in units.groupBy("shard", "to").agg(F.sum("n")).collect()]
        rooms = [capacity - sum(n for at, _, n in flows if at == shard) for shard in range(shards)]
        wanted = [sum(n for _, to, n in flows if to == shard) for shard in range(shards)]
        if not any(wanted):
            break
        let_in = [min(_ALL, _ALL * max(room, 0) // want) if want else 0 for room, want in zip(rooms, wanted)]
        alone = F.when(~F.col("fits"), F.col("part"))
        luck = F.pmod(F.xxhash64("link", alone, F.lit(turn)), F.lit(_ALL))
        admitted = F.when(luck < _of_shard(let_in, "to"), F.col("to"))
        units = units.withColumn("shard", F.coalesce(admitted, "shard")).drop("to", "fits")
        rooms = [room - want * share // _ALL for room, want, share in zip(rooms, wanted, let_in)]
        rooms = [room if room > capacity // 100 else 0 for room in rooms]
    return units.select("link", "part", "shard")


def _numbered(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` with ``number``: from 0 without gaps within each value of ``key``.

    Rows are numbered in pieces, each of which starts where the one before ends.
    """
    rows = saved(rows.withColumn("piece", F.pmod(F.xxhash64("doc_id", "link"), F.lit(count // PIECE_ROWS + 1))))
    sizes = rows.groupBy(key, "piece").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(key).orderBy("piece")) - F.col("rows")
    starts = sizes.select(key, "piece", before.alias("first"))
    within = F.row_number().over(Window.partitionBy(key, "piece").orderBy("doc_id", "link", "size")) - 1
    numbered = rows.withColumn("within", within).join(growing(starts), [key, "piece"])
    return numbered.withColumn("number", F.col("first") + F.col("within")).drop("piece", "within", "first")


def shard_assignments(documents: DataFrame, shards: int = SHARDS, link: str = "text") -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot): one for each of ``documents``.

    Shards get equal numbers of documents, or one more.  ``slot`` numbers a
    shard's documents from 0.  ``size`` is the text's UTF-8 bytes plus 8.
    Documents with equal values of ``link`` stay together where a shard can
    hold them; two values with the same 64-bit hash count as equal.  A null text
    counts as empty; with another ``link``, rows without one are not linked.
    Repeated rows are dealt as rows of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    linked_by = F.xxhash64(text) if link == "text" else F.when(F.col(link).isNotNull(), F.xxhash64(link))
    rows = saved(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            linked_by.alias("link"),
            F.pmod(F.xxhash64("doc_id"), F.lit(UNITS)).cast("int").alias("part"),
        )
    )
    count = rows.count()
    quotas = [count // shards + (shard < count % shards) for shard in range(shards)]
    units = rows.where("link is not null").groupBy("link", "part").agg(F.count("*").alias("n"))
    units = units.withColumn("total", F.sum("n").over(Window.partitionBy("link"))).where("total > 1")
    placed = rows.join(growing(propagated(units, shards, max(quotas))), ["link", "part"], "left").drop("part")
    # The documents without links have a number of their own, after the shards'.
    numbered = saved(_numbered(placed.withColumn("shard", F.coalesce("shard", F.lit(shards))), "shard", count))
    found = dict(numbered.groupBy("shard").count().collect())
    kept = [min(found.get(shard, 0), quota) for shard, quota in enumerate(quotas)]
    # Then come those that their shard has no room for.
    surplus = accumulate([found.get(shards, 0), *(found.get(shard, 0) - n for shard, n in enumerate(kept))])
    skipped = [start - n for start, n in zip(surplus, kept)]
    rooms = [0, *accumulate(quota - n for quota, n in zip(quotas, kept))]
    stays = F.col("number") < _of_shard([*kept, 0], "shard")
    queue = F.col("number") + _of_shard([*skipped, 0], "shard")
    dealt = numbered.withColumn("queue", F.when(~stays, queue))
    room = F.size(F.filter(F.array(*(F.lit(r).cast("long") for r in rooms[:-1])), lambda start: start <= F.col("queue"))) - 1
    dealt = dealt.withColumn("shard", F.when(stays, F.col("shard")).otherwise(room).cast("int"))
    filled = F.col("queue") + _of_shard([n - start for n, start in zip(kept, rooms)], "shard")
    return dealt.select("doc_id", "size", "text_crc32", "shard", F.coalesce(filled, "number").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each of the export's documents; shards have equal numbers of rows."""
    dealt = shard_assignments(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
