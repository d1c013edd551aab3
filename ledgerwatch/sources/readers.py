"""Readers for the ledger export: Parquet files or catalog tables.

Readers only declare the scan; filters and projections applied later are
pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the declared schema."""


def _describe(schema: T.StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_schema(df: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with the declared type.

    Extra columns are dropped; the result has the declared columns in the
    declared order.
    """
    found = _describe(df.schema)
    problems = []
    for name, want in _describe(declared).items():
        got = found.get(name)
        if got is None:
            problems.append(f"missing column {name} ({want})")
        elif got != want:
            problems.append(f"column {name} is {got}, declared {want}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_source(spark: SparkSession, source: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet path, or a catalog table when ``source`` is no path."""
    looks_like_path = "/" in source or source.endswith(".parquet") or os.path.exists(source)
    df = spark.read.parquet(source) if looks_like_path else spark.table(source)
    return check_schema(df, declared, source)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Raw ledger deliveries, repeats and corrections included."""
    return read_source(spark, source, schemas.LEDGER)


def read_identifications(spark: SparkSession, source: str) -> DataFrame:
    """How each transaction's member was identified, rows as stored."""
    return read_source(spark, source, schemas.IDENTIFICATIONS)


def read_transaction_types(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.TRANSACTION_TYPES)


def read_locations(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.LOCATIONS)


def read_terminals(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.TERMINALS)


class Export:
    """The tables of one ledger export folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_source(self.spark, table_path(self.folder, name), schemas.TABLES[name])

    def ledger(self) -> DataFrame:
        return self._read("point_transactions")

    def identifications(self) -> DataFrame:
        return self._read("transaction_id_types")

    def transaction_types(self) -> DataFrame:
        return self._read("transaction_types")

    def locations(self) -> DataFrame:
        return self._read("locations")

    def terminals(self) -> DataFrame:
        return self._read("terminals")

    def members(self) -> DataFrame:
        return self._read("members")
