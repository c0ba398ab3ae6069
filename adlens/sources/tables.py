"""Readers that enforce the declared schemas.

A table is read with its declared schema; a stored file whose columns or
types differ raises :class:`SchemaMismatch` instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlens.session import join_path
from adlens.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored columns {got} differ from declared {want}")


def read_declared(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and check that its stored schema equals ``schema``."""
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, path)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Tables with a declared schema are checked against it; the others (shared
    tables such as ``events``) are read as stored.
    """
    path = table_path(base_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)
