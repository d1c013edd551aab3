"""Tables written between steps or runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .session import checkpoint_root


def growing(df: DataFrame) -> DataFrame:
    """Mark the side of a join whose size follows the data, so that it is never broadcast."""
    return df.hint("merge")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    As Parquet, later steps read only the columns they need and Spark knows
    the table's real size when it picks a join.  The folder, made here, goes
    when the application ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty before anything was written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
