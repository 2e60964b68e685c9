"""Slot peaks, rebookings, the programme and refreshed seminars on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tallygrid import schemas
from tallygrid.plans.attendees import seminar_suggestions
from tallygrid.plans.bookings import counseling_rebooking, slot_holding_peaks
from tallygrid.plans.enrolments import enrolment_trend
from tallygrid.plans.reminders import seminar_reminders, user_seminar_refresh
from tallygrid.plans.schedule import schedule_programme
from tallygrid.sinks.tables import read_current
from tests.test_attendees import tables

NINE, TEN = dt.datetime(2026, 7, 17, 9), dt.datetime(2026, 7, 17, 10)
JULY = dt.datetime(2026, 7, 1)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def short_ranges(spark):
    spark.conf.set("tallygrid.ordering.rowsPerRange", "40")
    yield
    spark.conf.unset("tallygrid.ordering.rowsPerRange")


def test_one_user_holding_very_many_slots(spark, scratch, short_ranges):
    # User 1 takes a slot every minute and gives each back after 100 minutes.
    minute = dt.timedelta(minutes=1)
    taken = [(i, i, NINE, 1, JULY + i * minute) for i in range(300)]
    freed = [(1000 + i, i, NINE, None, JULY + (i + 100) * minute) for i in range(300)]
    # User 2 swaps slots within one moment, and user 3's second slot is replaced at once.
    others = [(2001, 901, NINE, 2, JULY), (2002, 901, NINE, None, TEN - 70 * minute), (2003, 902, NINE, 2, TEN - 70 * minute)]
    others += [(2004, 903, NINE, 3, JULY), (2005, 904, NINE, 3, JULY), (2006, 904, NINE, None, JULY)]
    folder = tables(spark, scratch, booking_changes=taken + freed + others + taken[:20])
    assert rows(slot_holding_peaks(spark, folder)) == [(1, 100, JULY + 99 * minute)]


def test_rebooking_fills_free_slots_and_loses_no_booking(spark, scratch, short_ranges):
    # Counsellors from 1000 up have left. At nine 150 bookings need one of 100 free slots.
    stranded = [(1000 + i, NINE, i) for i in range(150)] + [(1000, TEN, 500), (1001, TEN, None)]
    known = [(i, NINE, None) for i in range(100)] + [(100, NINE, 600), (0, TEN, None), (1, TEN, None)]
    folder = tables(spark, scratch, counselors=[(i, "x") for i in range(101)], counseling=stranded + known)
    moves = rows(counseling_rebooking(spark, folder, f"{scratch}/new"))
    assert len(moves) == 151
    given = [(m[3], m[1]) for m in moves if m[3] is not None]
    assert len(given) == len(set(given)) == 101
    assert set(given) <= {k[:2] for k in known if k[2] is None}
    after = {r[:2]: r[2] for r in rows(read_current(spark, f"{scratch}/new", schemas.COUNSELING))}
    expected = {r[:2]: r[2] for r in stranded + known}
    for old, time, user, new in moves:
        if new is not None:
            expected[old, time], expected[new, time] = None, user
    assert after == expected


def test_unreadable_schedule_rows_are_set_aside_as_they_were(spark, scratch):
    good = [("Talk", None, "1", "9:15"), (" Talk\n", "x", "17.07", "09:15:00"), ("a\nb", "", " 3\t", "23:59:59")]
    bad = [("Talk", "n", "4", "24:00"), (" \t", None, "1", "9:15"), (None, None, None, None), ("Talk", "n", "4", "24:00"), ("Talk", "", "2", "9:15 ")]
    folder = tables(spark, scratch, schedule_sheet=good + bad)
    programme = rows(schedule_programme(spark, folder, f"{scratch}/out"))
    assert programme == sorted([(dt.datetime(2026, 7, 17, 9, 15), "Talk"), (dt.datetime(2026, 7, 19, 23, 59, 59), "a\nb")], key=repr)
    schema = "event string, note string, day string, time string, unreadable array<string>"
    named = [["day", "time"], ["event"], ["day", "time", "event"], ["day", "time"], ["time"]]
    assert rows(read_current(spark, f"{scratch}/out/quarantine", schema)) == sorted([(*b, n) for b, n in zip(bad, named, strict=True)], key=repr)


def test_reminders_name_the_refreshed_seminar(spark, scratch):
    now = NINE - dt.timedelta(minutes=15)
    folder = tables(
        spark,
        scratch,
        users=[(1, "old"), (2, "old"), (3, None), (4, None)],
        seminars=[(10, "a"), (11, "b"), (12, None)],
        seminar_numbers=[(1, NINE - dt.timedelta(seconds=1)), (2, NINE), (3, now)],
        enrolments=[(1, 10, 1, JULY), (1, 11, 1, None), (2, 11, 2, JULY), (2, 10, 3, JULY), (3, 10, 1, None), (3, 11, 1, None), (4, 12, 1, JULY)],
    )
    assert rows(user_seminar_refresh(spark, folder, now, f"{scratch}/users")) == [(1, "a"), (2, None), (3, "b"), (4, None)]
    sent = seminar_reminders(spark, folder, target=f"{scratch}/campaign", users_table=f"{scratch}/users")
    assert rows(sent.select("recipient", sent["text"].contains('"b"'), "variant")) == [
        (1, False, "starts_soon"), (2, False, "sign_up"), (3, True, "starts_soon"), (4, False, "sign_up"),
    ]


def test_suggestions_and_trend_without_sign_ups(spark, scratch):
    folder = tables(spark, scratch, users=[(1, None)], seminars=[(10, "a")], seminar_numbers=[(1, NINE)])
    assert rows(seminar_suggestions(spark, folder)) == []
    assert rows(enrolment_trend(spark, folder)) == [(10, "a", None, 0, 0)]
