"""Sheet exports: every cell is text and columns are bound by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingHeaderError(ValueError):
    """A required header is absent from a sheet export."""


def read_sheet_export(spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv") -> DataFrame:
    """Read a worksheet export with the first row as headers and every cell as text.

    CSV exports are read without a schema, because a schema would bind columns
    by position; with ``inferSchema`` off every column stays a string. Quoted
    cells may hold commas and line breaks. Parquet exports are read as stored.
    Several exports are joined by header name, so their columns may differ in
    order; a header that one of them lacks raises.
    """
    if not isinstance(paths, str):
        return reduce(DataFrame.unionByName, [read_sheet_export(spark, path, fmt) for path in paths])
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(paths)
        )
        # An export saved with a UTF-8 byte order mark carries it on the first header.
        return df.toDF(*[name.lstrip("\ufeff") for name in df.columns])
    return spark.read.format(fmt).load(paths)


def _quoted(name: str) -> str:
    """A column name as a quoted identifier, safe with dots, blanks and backticks."""
    return "`" + name.replace("`", "``") + "`"


def map_headers(
    df: DataFrame,
    mapping: Mapping[str, str | Sequence[str]],
    blank_for_null: bool = True,
) -> DataFrame:
    """Select columns by header name and rename them.

    ``mapping`` maps each output column to the header that feeds it, or to a
    list of accepted headers of which exactly one must be present (so one job
    loads exports whose headers are written in different languages). Other
    headers are ignored and header order does not matter. A missing or
    ambiguous header raises before any data is read. Cells stay text; a null
    cell becomes the empty string, as a sheet shows a blank cell.
    """
    present = set(df.columns)
    columns = []
    for target, accepted in mapping.items():
        names = [accepted] if isinstance(accepted, str) else list(accepted)
        found = [name for name in names if name in present]
        if not found:
            raise MissingHeaderError(f"sheet export has no header for {target!r}: expected one of {names}")
        if len(found) > 1:
            raise MissingHeaderError(f"sheet export has several headers for {target!r}: {found}")
        cell = F.col(_quoted(found[0])).cast("string")
        if blank_for_null:
            cell = F.coalesce(cell, F.lit(""))
        columns.append(cell.alias(target))
    return df.select(*columns)
