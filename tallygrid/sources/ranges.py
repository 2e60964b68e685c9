"""Cutting a table into ranges of one column, for reads that run in parallel.

The ranges are plain conditions. A database read sends one condition with each of its
queries, and a table that Spark reads itself labels its rows by the same conditions, so
both agree on which range reads which row.
"""

from __future__ import annotations

import datetime as dt
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SplitRange(NamedTuple):
    """One range: its number from 1, its first and last value, and the condition that reads it."""

    number: int
    first: Any
    last: Any
    condition: str


def _literal(value: Any) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value}'"
    return f"DATE '{value}'" if isinstance(value, dt.date) else str(value)


def split_ranges(column: str, low: Any, high: Any, count: int) -> list[SplitRange]:
    """``count`` ranges of equal width from the least to the greatest value of ``column``.

    Values may be whole or decimal numbers, dates or timestamps. The first range also reads
    rows whose value is NULL or below ``low``, and the last one reads those above ``high``, so
    rows that arrive after the bounds were measured are not lost. A range may be empty; its
    last value then lies before its first. Without bounds, which means that no row has a
    value, the first range reads everything.
    """
    if count < 1:
        raise ValueError("a table is read in one range at least")
    if low is None:
        return [SplitRange(k, None, None, "1 = 1" if k == 1 else "1 = 0") for k in range(1, count + 1)]
    step: Any = 1
    if isinstance(low, dt.date):
        step = dt.timedelta(microseconds=1) if isinstance(low, dt.datetime) else dt.timedelta(days=1)
    edges = [low + (high - low + step) * k // count for k in range(count + 1)]
    ranges = []
    for k in range(1, count + 1):
        parts = [f"{column} >= {_literal(edges[k - 1])}"] if k > 1 else []
        parts += [f"{column} < {_literal(edges[k])}"] if k < count else []
        condition = " AND ".join(parts) or "1 = 1"
        ranges.append(SplitRange(k, edges[k - 1], edges[k] - step, f"({condition} OR {column} IS NULL)" if k == 1 else condition))
    return ranges


def ranges_of(df: DataFrame, column: str, count: int) -> list[SplitRange]:
    """``split_ranges`` between the least and the greatest value that ``df`` holds."""
    return split_ranges(column, *df.agg(F.min(column), F.max(column)).first(), count)


def range_number(ranges: list[SplitRange]) -> Column:
    """The number of the range that reads a row."""
    return F.coalesce(*[F.when(F.expr(r.condition), r.number) for r in ranges])
