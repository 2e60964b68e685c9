"""Land arriving files into tables, exactly once across restarts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallygrid.streaming.runner import AVAILABLE_NOW, read_files, start


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every row of the files arriving in ``source`` to the Parquet table at ``target``.

    ``files_per_batch`` caps the files each micro-batch writes (a narrow
    ``coalesce``), which keeps frequent small triggers from filling the table
    with small files.

    The file sink records each micro-batch in its metadata log, and the
    checkpoint records which files were read, so a stop and restart at any
    point, also during a write, neither drops nor repeats a row. Rows that
    repeat in the input (real double submissions) stay repeated. Read the
    table back with ``spark.read.parquet(target)``, which lists only
    committed files.
    """
    stream = read_files(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    if files_per_batch is not None:
        stream = stream.coalesce(files_per_batch)
    writer = stream.writeStream.format("parquet").option("path", target).outputMode("append")
    return start(spark, writer, checkpoint, trigger, state_partitions)


def ingest_changes(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    key: Sequence[str] = ("change_id",),
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Land a change log keyed by ``key``, dropping redelivered copies, exactly once.

    ``files_per_batch`` caps the files each micro-batch writes; it narrows only
    the write after the deduplication, whose shuffle keeps its partitions.

    Rows sharing a key are identical copies, so the first one seen stands and
    a copy arriving in a later file or after a restart adds nothing. The seen
    keys live in the state store (one entry per key, partitioned by key
    hash; use the RocksDB provider for large logs). There is no watermark:
    late rows are kept whatever their time.
    """
    stream = read_files(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    deduplicated = stream.dropDuplicates(list(key))
    if files_per_batch is not None:
        deduplicated = deduplicated.coalesce(files_per_batch)
    writer = (
        deduplicated.writeStream.format("parquet")
        .option("path", target)
        .outputMode("append")
    )
    return start(spark, writer, checkpoint, trigger, state_partitions)
