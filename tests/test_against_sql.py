"""Every batch job equals its reference SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from tallygrid.operators.crosstab import GridConflictError
from tallygrid.plans import attendees, bookings, enrolments, occupancy, reminders, schedule
from tests.conftest import assert_same

CASES = [
    (enrolments.enrolment_counts, enrolments.ENROLMENT_COUNTS_SQL),
    (enrolments.enrolment_pair_counts, enrolments.ENROLMENT_PAIR_COUNTS_SQL),
    (enrolments.seminar_slot_spine, enrolments.SEMINAR_SLOT_SPINE_SQL),
    (enrolments.enrolment_spine_rows, enrolments.ENROLMENT_SPINE_ROWS_SQL),
    (enrolments.seminar_title_conflicts, enrolments.SEMINAR_TITLE_CONFLICTS_SQL),
    (enrolments.enrolment_grid_summary, enrolments.ENROLMENT_GRID_SUMMARY_SQL),
    (enrolments.enrolment_orphans, enrolments.ENROLMENT_ORPHANS_SQL),
    (enrolments.enrolment_double_submissions, enrolments.ENROLMENT_DOUBLE_SUBMISSIONS_SQL),
    (enrolments.enrolment_counts_ordered, enrolments.ENROLMENT_COUNTS_ORDERED_SQL),
    (enrolments.enrolment_report, enrolments.ENROLMENT_REPORT_SQL),
    (enrolments.enrolment_extract, enrolments.ENROLMENT_EXTRACT_SQL),
    (occupancy.occupancy_rows, occupancy.OCCUPANCY_ROWS_SQL),
    (occupancy.occupancy_rows_ordered, occupancy.OCCUPANCY_ROWS_ORDERED_SQL),
    (occupancy.occupancy_cell_conflicts, occupancy.OCCUPANCY_CELL_CONFLICTS_SQL),
    (occupancy.counselor_axis_positions, occupancy.COUNSELOR_AXIS_POSITIONS_SQL),
    (occupancy.occupancy_time_axis, occupancy.OCCUPANCY_TIME_AXIS_SQL),
    (occupancy.occupancy_cell_states, occupancy.OCCUPANCY_CELL_STATES_SQL),
    (occupancy.counseling_orphans, occupancy.COUNSELING_ORPHANS_SQL),
    (occupancy.counselors_without_slots, occupancy.COUNSELORS_WITHOUT_SLOTS_SQL),
    (occupancy.counselor_booking_counts, occupancy.COUNSELOR_BOOKING_COUNTS_SQL),
    (occupancy.occupancy_report, occupancy.OCCUPANCY_REPORT_SQL),
    (occupancy.occupancy_grid_as_of, occupancy.OCCUPANCY_GRID_AS_OF_SQL),
    (occupancy.occupancy_overlay, occupancy.OCCUPANCY_OVERLAY_SQL),
    (occupancy.grid_append, occupancy.GRID_APPEND_SQL),
    (bookings.booking_change_dedup, bookings.BOOKING_CHANGE_DEDUP_SQL),
    (bookings.slot_state_latest, bookings.SLOT_STATE_LATEST_SQL),
    (bookings.slot_state_as_of, bookings.SLOT_STATE_AS_OF_SQL),
    (bookings.slot_state_history, bookings.SLOT_STATE_HISTORY_SQL),
    (bookings.slot_source_differences, bookings.SLOT_SOURCE_DIFFERENCES_SQL),
    (attendees.attendee_agenda, attendees.ATTENDEE_AGENDA_SQL),
    (attendees.attendee_clashes, attendees.ATTENDEE_CLASHES_SQL),
    (enrolments.enrolment_extract_ranges, enrolments.ENROLMENT_EXTRACT_RANGES_SQL),
    (occupancy.occupancy_report_rows_upload, occupancy.OCCUPANCY_REPORT_ROWS_UPLOAD_SQL),
    (occupancy.occupancy_sheet_updates, occupancy.OCCUPANCY_SHEET_UPDATES_SQL),
    (reminders.reminder_payloads, reminders.REMINDER_PAYLOADS_SQL),
    (reminders.reminder_variant_counts, reminders.REMINDER_VARIANT_COUNTS_SQL),
    (reminders.reminder_seminar_mismatches, reminders.REMINDER_SEMINAR_MISMATCHES_SQL),
    (schedule.schedule_load, schedule.SCHEDULE_LOAD_SQL),
    (schedule.schedule_programme, schedule.SCHEDULE_PROGRAMME_SQL),
    (reminders.user_seminar_refresh, reminders.USER_SEMINAR_REFRESH_SQL),
    (bookings.slot_holding_peaks, bookings.SLOT_HOLDING_PEAKS_SQL),
    (bookings.counseling_rebooking, bookings.COUNSELING_REBOOKING_SQL),
    (enrolments.enrolment_trend, enrolments.ENROLMENT_TREND_SQL),
    (attendees.seminar_suggestions, attendees.SEMINAR_SUGGESTIONS_SQL),
]

# Grids refuse to draw a NULL counsellor name; the odd tables have some.
FAILS_ON_NULL_NAMES = {
    "occupancy_report",
    "occupancy_grid_as_of",
    "occupancy_overlay",
    "occupancy_report_rows_upload",
    "occupancy_sheet_updates",
    "grid_append",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    if job.__name__ in FAILS_ON_NULL_NAMES:
        with pytest.raises(GridConflictError):
            job(spark, odd).collect()
        return
    assert_same(job(spark, odd), odd, sql)
