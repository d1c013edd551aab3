"""Structured Streaming jobs that keep ledger views current as deliveries arrive.

Deliveries stream in from the raw ledger folder in any order of arrival.
Every view here depends on a member's whole history (the latest delivery per
id, running off-hours counts, per-hour velocity, baselines), so a late
delivery can change rows far from its own hour.  Each micro-batch therefore:

1. adds its deliveries to a log that is partitioned by id, and reads the parts
   of those ids to find their latest delivery and all members they were ever
   booked to, in case a correction moved an id;
2. adds each latest delivery to a log partitioned by member, once for each of
   those members, so that a member's part alone tells what is theirs;
3. reads the parts of these members, recomputes the view for them with the
   batch operators, and writes it as their newest version, so a member without
   rows left disappears from the view.

A micro-batch costs as much as the history of the members it touches, and a few
hours of deliveries touch most members.  So a run takes everything that has
arrived in one micro-batch, unless it is told to take only some files at a time.

The stream's checkpoint and all tables live under one root in the cluster's
shared checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Config
from ..operators import events, ledger
from ..operators.velocity import with_rapid_flag
from ..plans.pipeline import Pipeline, materialize
from ..session import checkpoint_root, tune
from ..sources import Export
from ..sources.schemas import LEDGER
from ..tables import saved
from ..versions import read_newest, write_version

View = Callable[[DataFrame, DataFrame], DataFrame]

#: Parts of each log; a micro-batch reads those that its ids and members fall into.
PARTS = 64


def stream_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ledgerwatch-streams", f"{name}-{uuid.uuid4().hex[:12]}")


def ledger_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw ledger of an export folder, stored as files or folders, read as a stream."""
    stream = spark.readStream.schema(LEDGER)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{data_dir}/point_transactions*.parquet")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_state_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the current ledger (latest delivery per id) from the stream.

    Every micro-batch is added to the delivery log, and the table reads as the
    latest delivery per id.  No state is kept between batches, and a batch
    replayed after a failure only adds copies, which change nothing.
    """
    tune(spark)
    root = root or stream_root(spark, "current-ledger")
    log = os.path.join(root, "deliveries")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log)

    _run(ledger_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(add), os.path.join(root, "checkpoint"))
    return ledger.current_state(spark.read.schema(LEDGER).parquet(log))


def _add(rows: DataFrame, path: str, key: str) -> None:
    """Append rows to a log partitioned by a hash of ``key``."""
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    rows.withColumn("part", part).repartition("part").write.mode("append").partitionBy("part").parquet(path)


def _of(keys: DataFrame, path: str, key: str) -> DataFrame:
    """A log's rows for the given keys, from the parts that can hold them."""
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    parts = [r[0] for r in keys.select(part).distinct().collect()]
    log = keys.sparkSession.read.parquet(path)
    return log.where(F.col("part").isin(parts)).join(keys, key, "left_semi").drop("part")


def refresh_stream(
    spark: SparkSession, data_dir: str, view: View, name: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep ``view(current_ledger_part, identifications)`` current per member.

    ``view`` maps a current ledger restricted to some members to the view's
    rows for them (it must carry ``member_id``).  Called again with the same
    ``root``, it resumes with the files that arrived since.
    """
    tune(spark)
    root = root or stream_root(spark, name)
    by_id, by_member, out = (os.path.join(root, name) for name in ("by-id", "by-member", "view"))
    ids = Export(spark, data_dir).identifications()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _add(batch, by_id, "id")
        known = _of(batch.select("id"), by_id, "id")
        latest = ledger.current_state(known, owners=True)
        _add(latest.withColumn("owner", F.explode_outer("owners")).drop("owners"), by_member, "owner")
        owners = saved(known.select(F.col("member_id").alias("owner")).distinct())
        touched = owners.withColumnRenamed("owner", "member_id")
        current = saved(ledger.current_state(_of(owners, by_member, "owner")).join(touched, "member_id", "left_semi"))
        write_version(view(current, ids), touched, out, batch_id)

    _run(ledger_stream(spark, data_dir, files_per_batch).writeStream.foreachBatch(refresh), os.path.join(root, "checkpoint"))
    return read_newest(spark, out, ["member_id"])


def hourly_view(current: DataFrame, ids: DataFrame) -> DataFrame:
    """Hourly activity with every date kept."""
    return Pipeline(current, ids, Config.uncut()).hourly


def rapid_view(current: DataFrame, ids: DataFrame) -> DataFrame:
    """Rapid-transaction marks of every activity event, every date kept."""
    p = Pipeline(current, ids, Config.uncut())
    return with_rapid_flag(materialize(p.activity_events)).select(*events.EVENT_KEY, "rapid_flag")


def flags_view(current: DataFrame, ids: DataFrame) -> DataFrame:
    """The twelve flags of every hourly row, over every date kept."""
    from ..config import FLAG_COLUMNS
    from ..plans.jobs import SCORE_KEY

    p = Pipeline(current, ids, Config.uncut())
    return p.scored.select(*SCORE_KEY, *FLAG_COLUMNS)


def ledger_current_state_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the current-ledger stream over the export's ledger; read its table."""
    return current_state_stream(spark, data_dir, root, files_per_batch)


def hourly_activity_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the hourly-activity stream over the export's ledger; read its table."""
    from ..operators.hourly import HOURLY_COLUMNS

    return refresh_stream(spark, data_dir, hourly_view, "hourly", root, files_per_batch).select(*HOURLY_COLUMNS)


def rapid_transactions_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the rapid-transaction stream over the export's ledger; read its table."""
    return refresh_stream(spark, data_dir, rapid_view, "rapid", root, files_per_batch).select(*events.EVENT_KEY, "rapid_flag")


def anomaly_flags_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the flag stream over the export's ledger; read the maintained flags."""
    from ..config import FLAG_COLUMNS
    from ..plans.jobs import SCORE_KEY

    return refresh_stream(spark, data_dir, flags_view, "flags", root, files_per_batch).select(*SCORE_KEY, *FLAG_COLUMNS)
