"""Intermediate results as tables in the folder the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygrid.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs them nothing of
    what came before, and the work behind ``df`` is done once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
