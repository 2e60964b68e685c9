"""Physical plans: no Python in any job, facts pre-aggregated before they move,
and no single-task window once an axis is beyond its counted bound."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallygrid.config import ROWS_PER_RANGE_KEY
from tallygrid.operators.numbering import RANGE, in_ranges
from tallygrid.plans import bookings, enrolments, occupancy, reminders

JOBS = [
    enrolments.enrolment_counts,
    enrolments.enrolment_spine_rows,
    enrolments.enrolment_orphans,
    enrolments.enrolment_grid_summary,
    occupancy.occupancy_rows_ordered,
    occupancy.counselor_booking_counts,
    occupancy.occupancy_grid_as_of,
    bookings.slot_state_latest,
    reminders.reminder_payloads,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, small, job):
    text = plan_text(job(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_enrolments_are_counted_before_they_move(spark, small):
    text = plan_text(enrolments.enrolment_counts(spark, small))
    assert "partial_count(user_id" in text


def test_enrolment_rows_are_never_shuffled(spark, small):
    text = plan_text(enrolments.enrolment_spine_rows(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_ordering_leaves_no_task_with_most_rows(spark):
    spark.conf.set(ROWS_PER_RANGE_KEY, "100")
    try:
        busy = spark.range(3000).selectExpr("if(id % 3 > 0, 7, id) AS slot", "id AS change")
        ranges = in_ranges(busy, ["slot", "change"])[0].groupBy(RANGE).count().collect()
    finally:
        spark.conf.unset(ROWS_PER_RANGE_KEY)
    assert len(ranges) > 20
    assert max(r["count"] for r in ranges) < 400
