"""Operational database tables read over JDBC in parallel ranges."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.ranges import split_ranges


def read_sql(
    spark: SparkSession,
    url: str | None,
    query: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Run ``query`` (a table name or a SELECT) on the database and return every row.

    With ``url`` set to None the query runs on Spark's own catalog instead
    (``spark.sql``), where Catalyst plans it like any other query.

    With ``partition_column`` (a numeric, date or timestamp column) the read is
    split into ``num_partitions`` ranges that run in parallel. The bounds come
    from one ``min``/``max`` query pushed to the database, and each range is one
    query with its own condition (``sources.ranges``): together they read every
    row once, rows with a NULL in that column included.
    Joins and counts written into ``query`` run in the database, which suits
    aggregations that shrink the data before it crosses the network.
    """
    query = query.strip().rstrip(";").rstrip()
    is_query = re.match(r"\(|(select|with)\b", query, re.IGNORECASE) is not None
    if url is None:
        return spark.sql(query if is_query else f"SELECT * FROM {query}")
    options = dict(properties or {})
    source = f"({query}) AS src" if is_query else query
    reader = spark.read.format("jdbc").options(url=url, fetchsize=str(fetch_size), **options)
    if partition_column is None:
        return reader.option("dbtable", source).load()
    bounds = (
        reader.option(
            "dbtable",
            f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {source}) AS b",
        )
        .load()
        .first()
    )
    ranges = split_ranges(partition_column, bounds["lo"], bounds["hi"], num_partitions)
    return spark.read.jdbc(url, source, predicates=[r.condition for r in ranges], properties={**options, "fetchsize": str(fetch_size)})
