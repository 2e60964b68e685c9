"""Materialising small intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallygrid.config import ensure_checkpoint_dir, run_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its checkpoint files.

    Used for reductions that several jobs read (grid axes, checks and body),
    so the large input behind them is scanned once. The frame is persisted
    while the checkpoint is written, so it is computed only once, and read
    from the reliable checkpoint afterwards, which survives executor loss.
    Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to remove the
    files once the frame is no longer referenced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and continue from its files.

    The work behind ``df`` runs once, in one job. Unlike ``cut_lineage`` this also serves
    frames that can't be persisted, such as the batches of a stateful stream.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
