"""The current ledger as a stored table that each day's deliveries are merged into.

``<root>/rows`` holds ledger rows, partitioned by the date of ``ts`` and by the
run that wrote them; ``<root>/log`` has one row per load, with the dates whose
rows it changed.  A run rewrites those dates only and is in force once its log
rows are written, so one that stops halfway changes nothing and can be repeated.
A date's rows are those of the last run that changed it.  Readers pick them, and
a first date, by partition: the report's lookback reads no older file.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sources.schemas import LEDGER, LEDGER_COLUMNS
from .tables import growing, saved, stored_table

LOG_COLUMNS = ("load_date", "deliveries", "new_ids", "replaced_ids", "corrected_ids", "ledger_ids", "touched_dates")
_LOG = "load_date date, " + ", ".join(f"{c} long" for c in LOG_COLUMNS[1:]) + ", run string, dates array<date>"
_ROWS = T.StructType([*LEDGER.fields, T.StructField("run", T.StringType()), T.StructField("ts_date", T.DateType())])


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load: what it added, replaced and corrected."""
    return stored_table(spark, f"{root}/log", _LOG).select(*LOG_COLUMNS)


def _in_force(spark: SparkSession, root: str) -> Column:
    """Whether a partition has its date's newest rows.  The driver sees one entry per calendar date."""
    changes = stored_table(spark, f"{root}/log", _LOG).select("load_date", "run", F.explode("dates").alias("ts_date"))
    newest = changes.groupBy("ts_date").agg(F.max_by("run", "load_date")).collect()
    if not newest:
        return F.lit(False)
    runs = F.create_map(*(F.lit(value) for entry in newest for value in entry))
    return F.try_element_at(runs, F.col("ts_date")) == F.col("run")


def stored_ledger(spark: SparkSession, root: str, first_date: date | None = None) -> DataFrame:
    """The stored ledger, one row per id; with ``first_date``, only transactions from that date on."""
    rows = stored_table(spark, f"{root}/rows", _ROWS).where(_in_force(spark, root))
    if first_date is not None:
        rows = rows.where(F.col("ts_date") >= F.lit(first_date))
    return rows.select(*LEDGER_COLUMNS)


def unused_parts(spark: SparkSession, root: str) -> DataFrame:
    """Partitions (run, ts_date) that no reader needs any more, for whoever clears old files."""
    return stored_table(spark, f"{root}/rows", _ROWS).where(~F.coalesce(_in_force(spark, root), F.lit(False))).select("run", "ts_date").distinct()


def _steps(deliveries: DataFrame, before: DataFrame) -> DataFrame:
    """Per load and id: the row stored before (``was``), the one after (``now``), and whether later loads leave it.

    Rows already stored come first, without a load date.
    """
    row = F.struct("ingested_at", *(c for c in LEDGER_COLUMNS if c not in ("id", "ingested_at")))
    latest = deliveries.groupBy("id", "load_date").agg(F.max(row).alias("now"), F.count("*").alias("deliveries"))
    stored = before.select("id", F.lit(None).cast("date").alias("load_date"), row.alias("now"), F.lit(0).cast("long").alias("deliveries"))
    loads = Window.partitionBy("id").orderBy(F.col("load_date").asc_nulls_first())
    return latest.unionByName(stored).select(
        "*", F.lag("now").over(loads).alias("was"), F.lead("id").over(loads).isNull().alias("stays")
    )


def _log_of(steps: DataFrame, ids_before: int) -> DataFrame:
    """Log rows of the loads; a load touches the dates of the rows it adds, replaces and writes instead."""
    compared = [c for c in LEDGER_COLUMNS if c not in ("id", "ingested_at")]
    was, now = (F.struct(*(F.col(f"{side}.{c}") for c in compared)) for side in ("was", "now"))
    replaced = F.col("was").isNotNull()
    dates = F.array_union(F.collect_set(F.to_date("was.ts")), F.collect_set(F.to_date("now.ts")))
    loads = steps.where("load_date is not null").groupBy("load_date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_if(~replaced).alias("new_ids"),
        F.count_if(replaced).alias("replaced_ids"),
        F.count_if(replaced & ~was.eqNullSafe(now)).alias("corrected_ids"),
        dates.alias("dates"),
    )
    # One row per calendar date: small enough for a window without a key.
    ids = F.sum("new_ids").over(Window.orderBy("load_date")) + F.lit(ids_before)
    return loads.withColumn("ledger_ids", ids).withColumn("touched_dates", F.size("dates").cast("long"))


def _put_in_force(log: DataFrame, root: str) -> None:
    """Add the run's log rows, as one file."""
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")


def load_deliveries(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge the deliveries that arrived since the last load into the stored ledger; return the log.

    A load is all deliveries of one calendar date of ``ingested_at``; several
    dates can be merged in one run, as for a first fill.  Dates up to the last
    logged one are done and not read again.  Of the stored ledger, a run reads
    the ids of all rows, and whole rows only of the dates that it changes.
    """
    last, ids_before = load_log(spark, root).agg(F.max("load_date"), F.coalesce(F.max("ledger_ids"), F.lit(0))).first()
    if last is not None:
        deliveries = deliveries.where(F.col("ingested_at") >= F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    arrived = saved(deliveries.select(*LEDGER_COLUMNS, F.to_date("ingested_at").alias("load_date")))
    ids = saved(arrived.select("id").distinct())

    rows = stored_table(spark, f"{root}/rows", _ROWS).where(_in_force(spark, root))
    held = [r[0] for r in rows.select("id", "ts_date").join(ids, "id", "left_semi").select("ts_date").distinct().collect()]
    before = rows.where(F.col("ts_date").isin(held)).join(ids, "id", "left_semi")
    steps = saved(_steps(arrived, before))

    run = uuid.uuid4().hex
    log = saved(_log_of(steps, ids_before).select(*LOG_COLUMNS, F.lit(run).alias("run"), "dates"))
    touched = [r[0] for r in log.select(F.explode("dates")).distinct().collect()]
    if not touched:
        return load_log(spark, root)
    unchanged = rows.where(F.col("ts_date").isin(touched)).join(growing(ids), "id", "left_anti").select(*LEDGER_COLUMNS)
    changed = steps.where("stays").select("id", "now.*").select(*LEDGER_COLUMNS)
    content = unchanged.unionByName(changed).select("*", F.lit(run).alias("run"), F.to_date("ts").alias("ts_date"))
    # Sorted by id, so that the search for known ids can skip parts of files.
    content = content.repartitionByRange("ts_date", "id").sortWithinPartitions("ts_date", "id")
    content.write.mode("append").partitionBy("run", "ts_date").parquet(f"{root}/rows")
    _put_in_force(log, root)
    return load_log(spark, root)
