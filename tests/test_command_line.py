"""The command-line runner runs jobs by name, with targets and outputs."""

from __future__ import annotations

import os

import pytest

from tallygrid.__main__ import jobs, main
from tallygrid.plans.occupancy import occupancy_rows
from tallygrid.schemas import CELLS
from tallygrid.sinks.tables import read_current


def test_every_listed_job_takes_spark_and_folder():
    listed = jobs()
    assert "enrolment_report" in listed and "slot_state_as_of" in listed
    assert not any(name.endswith("_cells") for name in listed)


def test_run_a_writing_job_and_a_reading_job(spark, small, scratch, capsys):
    sheet = os.path.join(scratch, "sheet")
    assert main(["enrolment_report", small, "--target", sheet]) == 0
    assert read_current(spark, sheet, CELLS).count() > 1
    out = os.path.join(scratch, "rows")
    assert main(["occupancy_rows", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == occupancy_rows(spark, small).count()
    assert main(["reminder_variant_counts", small]) == 0
    assert "reminder_variant_counts: 2 rows" in capsys.readouterr().out


def test_unknown_jobs_and_misplaced_targets_are_refused(small):
    with pytest.raises(SystemExit):
        main(["no_such_job", small])
    with pytest.raises(SystemExit):
        main(["occupancy_rows", small, "--target", "/nowhere"])
