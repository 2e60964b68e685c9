"""Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallygrid.schemas import TABLES


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``folder/name.parquet`` with the declared schema of ``name``.

    Declaring the schema skips inference and makes a type change fail loudly.
    Column pruning and filters reach the Parquet scan as usual.
    """
    declared = schema if schema is not None else TABLES[name]
    return spark.read.schema(declared).parquet(f"{folder.rstrip('/')}/{name}.parquet")
