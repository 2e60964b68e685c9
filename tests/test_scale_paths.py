"""Whole jobs through their large-data paths, forced on the small tables.

No side is broadcast by the size checks, and rows are put in order in many small
ranges instead of one; the results must not change.
"""

from __future__ import annotations

import pytest

from tallygrid.config import BROADCAST_BYTES_KEY, ROWS_PER_RANGE_KEY
from tallygrid.plans import bookings, enrolments, occupancy
from tests.conftest import assert_same

CASES = [
    (enrolments.enrolment_counts, enrolments.ENROLMENT_COUNTS_SQL),
    (enrolments.seminar_slot_spine, enrolments.SEMINAR_SLOT_SPINE_SQL),
    (enrolments.enrolment_spine_rows, enrolments.ENROLMENT_SPINE_ROWS_SQL),
    (enrolments.enrolment_orphans, enrolments.ENROLMENT_ORPHANS_SQL),
    (enrolments.enrolment_counts_ordered, enrolments.ENROLMENT_COUNTS_ORDERED_SQL),
    (enrolments.enrolment_report, enrolments.ENROLMENT_REPORT_SQL),
    (occupancy.occupancy_rows_ordered, occupancy.OCCUPANCY_ROWS_ORDERED_SQL),
    (occupancy.counselor_axis_positions, occupancy.COUNSELOR_AXIS_POSITIONS_SQL),
    (occupancy.occupancy_report, occupancy.OCCUPANCY_REPORT_SQL),
    (occupancy.occupancy_overlay, occupancy.OCCUPANCY_OVERLAY_SQL),
    (bookings.slot_state_history, bookings.SLOT_STATE_HISTORY_SQL),
    (occupancy.counseling_orphans, occupancy.COUNSELING_ORPHANS_SQL),
]


@pytest.fixture()
def no_shortcuts(spark):
    spark.conf.set(BROADCAST_BYTES_KEY, "0")
    spark.conf.set(ROWS_PER_RANGE_KEY, "1000")
    yield spark
    spark.conf.unset(BROADCAST_BYTES_KEY)
    spark.conf.unset(ROWS_PER_RANGE_KEY)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_large_data_paths_give_the_same_result(no_shortcuts, small, job, sql):
    assert_same(job(no_shortcuts, small), small, sql)
