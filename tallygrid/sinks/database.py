"""All-or-nothing replacement of a database table through a staging table.

Spark's JDBC writer commits per partition, so ``overwrite`` with
``truncate=true`` can leave a half-loaded table behind if a task fails.
Instead the rows are first written to a staging table (a plain Spark JDBC
write, batched, in parallel); the target is then truncated and refilled from
the staging table by one transaction that the database runs on its own, so
readers of the target see all old rows or all new rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def swap_statement(target: str, staging: str, columns: list[str]) -> str:
    """The transaction that replaces ``target``'s rows with ``staging``'s."""
    names = ", ".join(columns)
    return (
        f"BEGIN; TRUNCATE {target}; "
        f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging}; COMMIT"
    )


def replace_database_table(
    df: DataFrame,
    url: str,
    target: str,
    staging: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace every row of the database table ``target`` with ``df`` in one transaction.

    ``staging`` is a table with the same columns that this job may overwrite.
    The swap runs as the session statement of a one-partition JDBC read, which
    Spark executes on the task's connection before reading; a retried task runs
    it again, which loads the same staged rows again. If the staging write
    fails, the swap never runs and ``target`` keeps its rows.
    """
    options = dict(properties or {})
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=staging, batchsize=str(batch_size), truncate="true", **options)
        .mode("overwrite")
        .save()
    )
    swap = swap_statement(target, staging, df.columns)
    spark = df.sparkSession
    (
        spark.read.format("jdbc")
        .options(url=url, query="SELECT 1 AS done", sessionInitStatement=swap, **options)
        .load()
        .collect()
    )
