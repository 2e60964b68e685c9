"""Broadcast only what has been measured, and spread rows over as many tasks as they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygrid.config import max_broadcast_bytes, rows_per_range

# A field's share of a row in memory, besides the bytes of a text.
_FIELD_BYTES = 16


def _field_bytes(field: T.StructField) -> Column:
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0)) + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)


def measure(df: DataFrame) -> tuple[int, int]:
    """Number of rows of ``df`` and about how many bytes they take up in memory, in one small job."""
    row = sum((_field_bytes(f) for f in df.schema.fields), F.lit(_FIELD_BYTES))
    found = df.agg(F.count(F.lit(1)), F.sum(row.cast("long"))).first()
    return found[0], found[1] or 0


def bounded_broadcast(df: DataFrame, size: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take up at most ``config.max_broadcast_bytes``.

    ``size`` is an upper bound of their bytes, where one is known already; otherwise one small
    job measures them. Above the bound the frame is returned unhinted, so the join shuffles both
    sides and adaptive execution can split skewed partitions.
    """
    bytes_ = measure(df)[1] if size is None else size
    return F.broadcast(df) if bytes_ <= max_broadcast_bytes(df.sparkSession) else df


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in tasks of about ``config.rows_per_range`` rows.

    ``rows`` is about how many rows ``df`` has. Spark's own number of tasks is fixed by a
    setting, so each would hold more as tables grow.
    """
    session = df.sparkSession
    return df.repartition(max(session.sparkContext.defaultParallelism, rows // rows_per_range(session) + 1), *keys)
