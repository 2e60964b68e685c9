"""Size bounds and the shared work folder.

The broadcast bound is a checked limit: the code measures a table before it relies
on the bound and joins by a shuffle when the table is larger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Largest dimension, in bytes of its values, that is broadcast to every executor for
# a join. Beyond it the join shuffles both sides (and AQE handles skewed keys). Spark's driver
# holds several copies of each, and those of earlier joins until they are collected.
MAX_BROADCAST_BYTES = 8 << 20

# Rows that one task sorts when rows are put in a global order, or groups.
ROWS_PER_RANGE = 500_000

# Session settings that override the two numbers above, e.g. to see small tables
# joined by shuffles and ordered in many ranges.
BROADCAST_BYTES_KEY = "tallygrid.broadcast.maxBytes"
ROWS_PER_RANGE_KEY = "tallygrid.ordering.rowsPerRange"

# Corner marker of every report grid: the cross mark U+271D with the emoji
# variation selector U+FE0F, as the published sheets show it.
GRID_CORNER = "✝️"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """The broadcast bound in force: the session setting, else ``MAX_BROADCAST_BYTES``."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES)))


def rows_per_range(spark: SparkSession) -> int:
    """The size of an ordered range in force: the session setting, else ``ROWS_PER_RANGE``."""
    return int(spark.conf.get(ROWS_PER_RANGE_KEY, str(ROWS_PER_RANGE)))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Published tables, stream checkpoints and lineage cuts all live below it, so
    that every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/tallygrid/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` the shared folder when the context lacks one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/tallygrid/lineage")
