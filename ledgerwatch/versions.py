"""Tables whose parts are replaced by writing newer versions of them.

A part is all rows of one key: a report date, an alert day, a member.  Writing
a version adds its rows and then the keys that it replaces, so a part that has
become empty is replaced too.  Readers take the newest version of each key.
Nothing is ever deleted or rewritten: a run that stops halfway leaves rows
that no key names, and a repeated run replaces its earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(rows: DataFrame, keys: DataFrame, path: str, version: int) -> None:
    """Replace the parts named by ``keys`` with ``rows``; both have the key columns."""
    run = uuid.uuid4().hex
    for name, df in (("rows", rows), ("keys", keys)):
        stamped = df.withColumn("version", F.lit(version).cast("long")).withColumn("run", F.lit(run))
        stamped.write.mode("append").parquet(f"{path}/{name}")


def read_newest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest version of every part; of two with one version, always the same one."""
    newest = spark.read.parquet(f"{path}/keys").groupBy(key).agg(F.max(F.struct("version", "run")).alias("newest"))
    newest = newest.select(*key, "newest.*")
    rows = spark.read.parquet(f"{path}/rows")
    found = rows.join(newest, [*key, "version", "run"], "left_semi")
    return found.select(*(c for c in rows.columns if c not in ("version", "run")))
