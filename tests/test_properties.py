"""Properties over random shapes: blocks tile a grid, overlays are idempotent,
results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F
from tallygrid.plans.enrolments import counts_of
from tallygrid.schemas import CELLS
from tallygrid.sources.tables import read_table

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def rect(spark, rows: int, cols: int, tag: str):
    return spark.createDataFrame(
        [(r, c, f"{tag}{r}.{c}") for r in range(1, rows + 1) for c in range(1, cols + 1)], CELLS
    )


def test_counts_do_not_depend_on_partitioning(spark, small):
    seminars = read_table(spark, small, "seminars")
    slots = read_table(spark, small, "seminar_numbers")
    enrolments = read_table(spark, small, "enrolments")
    base = sorted(tuple(r) for r in counts_of(seminars, slots, enrolments).collect())
    for parts in (1, 7, 23):
        shuffled = enrolments.repartition(parts, F.rand(seed=parts))
        assert sorted(tuple(r) for r in counts_of(seminars.repartition(3), slots, shuffled).collect()) == base
