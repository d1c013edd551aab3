"""Session settings the pipeline's plans are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Joins whose keys extend a partitioning already in place (member and day,
# member and hour) reuse it instead of reshuffling both sides; adaptive
# execution re-plans partition counts and splits skewed join partitions.
# The JVM never compiles methods above 8000 bytes of bytecode, which a fused stage
# over twelve signals exceeds; below the limit Spark generates smaller ones.
RECOMMENDED = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED` to the session and return it."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state.

    Read from ``spark.checkpoint.dir``.  Only a local session may go without
    it and gets a folder under its warehouse; on a cluster every machine would
    see a folder of its own there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerwatch_checkpoints"
    if not sc.getCheckpointDir():
        # Dataset.checkpoint() writes under the context's folder, which a
        # setting given after the context started has not reached yet.
        sc.setCheckpointDir(folder)
    return folder
