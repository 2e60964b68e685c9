"""Versioned tables: each write is a new version made visible by one commit record.

Layout of a table at ``path``::

    path/data/version=<v>/part-*.parquet   the rows of version v
    path/commits/part-*.parquet            one row per published version

A version's files are written completely (Spark's job commit) before its
commit record is appended, and readers resolve the newest committed version
before reading it. So readers see all old rows or all new rows, and a failed
or interrupted write leaves the previous version current. Version names start
with a nanosecond clock, so the newest commit sorts last. Old versions are
kept for readers still using them; pruning them is a retention task of the
table's owner.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygrid.operators.grid import append_rows, grid_dims, grid_rows, overlay
from tallygrid.schemas import CELLS

COMMITS = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)


# Stands for a write that does not depend on what the table held before.
ANY_VERSION = "any"


class MovedVersionError(RuntimeError):
    """Another writer published a version while this one was being made from the version before."""


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version of the table at ``path``, or None for a new table."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
        row = commits.agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0] if row else None


def publish(df: DataFrame, path: str, note: str = "", based_on: str | None = ANY_VERSION) -> str:
    """Write ``df`` as a new version of the table at ``path`` and make it current.

    Returns the version name. If computing or writing ``df`` fails, nothing is
    committed and the previous version stays current.

    A table that was made from an earlier version names it in ``based_on`` (None for a new
    table). If that version is no longer current once the files are written, the commit is
    refused with ``MovedVersionError``. No lock is held, so writers that commit within the
    same moment can still miss each other.
    """
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{path}/data/version={version}")
    _commit(df.sparkSession, path, version, note, based_on)
    return version


def new_version() -> str:
    """A name for the next version of a table; it sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, path: str, version: str, note: str = "", based_on: str | None = ANY_VERSION) -> None:
    if based_on != ANY_VERSION and current_version(spark, path) != based_on:
        raise MovedVersionError(f"{path} has a newer version than {based_on}; read it again and repeat the write")
    record = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)], COMMITS
    )
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the current version of the table at ``path`` (empty for a new table)."""
    return read_version(spark, path, current_version(spark, path), schema)


def read_version(spark: SparkSession, path: str, version: str | None, schema: T.StructType | str) -> DataFrame:
    """The rows of one version of the table at ``path`` (none if ``version`` is None)."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data/version={version}")


def replace_table(
    df: DataFrame, path: str, schema: T.StructType | None = None, based_on: str | None = ANY_VERSION
) -> DataFrame:
    """Replace every row of the table at ``path`` with ``df`` in one step.

    No filtering or deduplication; an empty ``df`` empties the table. Returns
    the rows of the version this call published. ``based_on`` is that of ``publish``.
    """
    version = publish(df, path, based_on=based_on)
    return df.sparkSession.read.schema(schema if schema is not None else df.schema).parquet(
        f"{path}/data/version={version}"
    )


def replace_grid(cells: DataFrame, path: str) -> DataFrame:
    """Clear the sheet at ``path`` and write the whole grid, as one atomic replace."""
    return replace_table(cells.select(*CELLS.fieldNames()), path, CELLS)


def overlay_grid(cells: DataFrame, path: str, dims: tuple[int, int] | None = None) -> DataFrame:
    """Write a grid over the sheet at ``path`` without clearing it first.

    New cells replace old ones by position, a NULL cell blanks the old value,
    and old cells outside the new grid stay. Fails with ``MovedVersionError`` if another
    writer changed the sheet meanwhile.
    """
    spark = cells.sparkSession
    base = current_version(spark, path)
    old = read_version(spark, path, base, CELLS)
    return replace_table(overlay(old, cells, dims), path, CELLS, base)


def append_grid(cells: DataFrame, path: str) -> DataFrame:
    """Append a grid's rows below the last row already on the sheet at ``path``.

    Fails with ``MovedVersionError`` if another writer changed the sheet meanwhile.
    """
    spark = cells.sparkSession
    base = current_version(spark, path)
    old = read_version(spark, path, base, CELLS)
    return replace_table(append_rows(old, cells), path, CELLS, base)


def write_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write grid rows ``(row_no, cells)`` to ``path`` in ascending ``row_no`` order.

    Rows are range-partitioned on ``row_no`` and sorted within each range, so
    the part files in name order hold the rows in order and no task holds the
    whole grid. Returns the rows as read back.
    """
    rows.repartitionByRange("row_no").sortWithinPartitions("row_no").write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def export_rows(cells: DataFrame, path: str, width: int | None = None) -> None:
    """Write a grid as CSV, one line per grid row, in ascending row order.

    Rows are range-partitioned on ``row_no`` and sorted within each range, so
    the part files read in name order give the rows in order without one task
    holding the whole grid. The header row is the grid's row 1.
    """
    if width is None:
        width = grid_dims(cells)[1]
    rows = grid_rows(cells, width)
    flat = rows.select("row_no", *[F.col("cells")[i].alias(f"c{i + 1}") for i in range(width)])
    (
        flat.repartitionByRange("row_no")
        .sortWithinPartitions("row_no")
        .drop("row_no")
        .write.mode("errorifexists")
        .option("header", False)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def replace_export(cells: DataFrame, path: str, width: int | None = None) -> None:
    """Replace the CSV export at ``path`` with a grid, one record per grid row, in row order.

    Readers see the earlier export until the new one is complete; if writing fails, it stays.
    """
    version = new_version()
    export_rows(cells, f"{path}/data/version={version}", width)
    _commit(cells.sparkSession, path, version)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The current CSV export at ``path`` as ``(row_no, cells)``, blanks as empty texts.

    Records are numbered in the order in which a plain reader meets them: file by file in name
    order, each from top to bottom. A record may span lines, so a file is read by one task; only
    the number of records per file is brought together.
    """
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], "row_no long, cells array<string>")
    reader = spark.read.option("multiLine", True).option("escape", '"').option("maxColumns", 1 << 20)
    records = reader.csv(f"{path}/data/version={version}")
    fields = F.array(*[F.coalesce(c, F.lit("")) for c in records.columns])
    placed = records.select(fields.alias("cells"), F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    files = placed.groupBy("file").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    starts = files.select("file", (before - F.col("first") + 1).alias("shift"))
    return placed.join(F.broadcast(starts), "file").select((F.col("at") + F.col("shift")).cast("long").alias("row_no"), "cells")
