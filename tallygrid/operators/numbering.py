"""A global order over rows that no single task has to hold: ranges, positions and numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.config import rows_per_range
from tallygrid.operators.lineage import written

# Names of the columns that ``in_ranges`` adds.
RANGE, PLACE = "_tg_range", "_tg_place"

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def in_ranges(df: DataFrame, order: Sequence[Column | str], rows: int | None = None) -> tuple[DataFrame, int]:
    """Cut the rows into ranges of the given order and tell each row its range and place.

    ``_tg_range`` ascends with the order, and ``_tg_place`` counts a range's rows from 0 in
    that order. A range holds about ``config.rows_per_range`` rows (more only if very many
    rows are tied on every key), so even one key with most of the rows spreads over tasks.
    Returns the rows and the number of ranges. Several ranges are written to the shared
    folder, so that their borders stay as they are for all later steps.
    """
    n = df.count() if rows is None else rows
    ranges = n // rows_per_range(df.sparkSession) + 1
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (
        df.repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(RANGE, F.spark_partition_id())
        .withColumn(PLACE, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    return (placed if ranges == 1 else written(placed, "ordered_ranges")), ranges


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "pos", rows: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``name``: 1 .. n without gaps in the order of ``order``.

    Returns the numbered frame and n. Rows tied on ``order`` take consecutive
    numbers in any order. Each range of rows is numbered on its own and moved up by the
    sizes of the ranges before it, if there are any; only those sizes, one row per range,
    are ever ordered in one task and broadcast.
    """
    n = df.count() if rows is None else rows
    local, ranges = in_ranges(df, order, n)
    before = F.lit(0)
    if ranges > 1:
        sizes = local.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_tg_n"))
        starts = sizes.select(RANGE, (F.sum("_tg_n").over(Window.orderBy(RANGE)) - F.col("_tg_n")).alias("_tg_before"))
        local, before = local.join(F.broadcast(starts), RANGE), F.col("_tg_before")
    return local.select(*df.columns, (before + F.col(PLACE) + 1).cast("long").alias(name)), n
