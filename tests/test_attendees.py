"""Attendee plans, clashes and source differences on made-up rows, one busy key among them."""

from __future__ import annotations

import datetime as dt
import os

from tallygrid import schemas
from tallygrid.plans.attendees import attendee_agenda, attendee_clashes
from tallygrid.plans.bookings import slot_source_differences, slot_state_history

NINE, TEN = dt.datetime(2026, 7, 17, 9), dt.datetime(2026, 7, 17, 10)


def tables(spark, folder: str, **rows) -> str:
    for name, schema in schemas.TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def event(spark, folder: str) -> str:
    # User 1 signed up 2,000 times for one seminar; 9 is in no users row.
    return tables(
        spark,
        folder,
        users=[(1, None), (2, "x"), (3, None)],
        seminars=[(10, "b"), (11, None), (12, "a")],
        seminar_numbers=[(1, NINE), (2, NINE), (3, None)],
        enrolments=[(1, 10, 1, None)] * 2000 + [(1, 10, 2, NINE), (1, 11, 1, None), (2, 12, 1, None), (2, 12, 3, None), (2, 99, 1, None), (None, 10, 1, None), (9, 10, 1, None), (9, 12, 2, None)],
        counselors=[(5, "c"), (6, None)],
        counseling=[(5, NINE, 1), (6, TEN, 2), (7, NINE, 2), (5, TEN, None)],
    )


def test_tasks_that_group_attendees_follow_the_number_of_rows(spark, scratch):
    folder = event(spark, scratch)
    spark.conf.set("tallygrid.ordering.rowsPerRange", "100")
    try:
        for plan in (attendee_agenda, attendee_clashes):
            assert plan(spark, folder).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.unset("tallygrid.ordering.rowsPerRange")


def test_agenda_lists_each_item_once_in_order(spark, scratch):
    got = {r["user_id"]: [tuple(i) for i in r["agenda"]] for r in attendee_agenda(spark, event(spark, scratch)).collect()}
    assert got == {
        1: [(NINE, "counseling", "c"), (NINE, "seminar", "b"), (NINE, "seminar", None)],
        2: [(NINE, "seminar", "a"), (TEN, "counseling", None), (None, "seminar", "a")],
        3: [],
    }


def test_repeated_sign_ups_are_no_clash(spark, scratch):
    got = sorted(tuple(r) for r in attendee_clashes(spark, event(spark, scratch)).collect())
    assert got == [(1, NINE, [10, 11], [5]), (9, NINE, [10, 12], [])]


def test_every_kind_of_difference_is_told(spark, scratch):
    day = dt.datetime(2026, 7, 1)
    folder = tables(
        spark,
        scratch,
        counseling=[(1, NINE, None), (1, TEN, 5), (2, NINE, 6), (2, TEN, None), (3, NINE, 7)],
        booking_changes=[(1, 1, NINE, None, day), (2, 1, TEN, 8, day), (3, 2, NINE, None, day), (4, 4, NINE, None, day), (6, 3, NINE, 7, day), (5, 3, NINE, 9, day)],
    )
    got = sorted(tuple(r) for r in slot_source_differences(spark, folder).collect())
    assert got == [
        (1, TEN, "other_user", 5, 8),
        (2, NINE, "other_user", 6, None),
        (2, TEN, "only_in_table", None, None),
        (4, NINE, "only_in_log", None, None),
    ]


def test_history_of_one_very_busy_slot(spark, scratch):
    start = dt.datetime(2026, 7, 1)
    moments = [start + dt.timedelta(seconds=i // 2) for i in range(900)]
    changes = [(i, 1, NINE, i % 3 or None, m) for i, m in enumerate(moments)]
    folder = tables(spark, scratch, booking_changes=[*changes[::-1], *changes[:50], (9999, 2, NINE, 1, start)])
    spark.conf.set("tallygrid.ordering.rowsPerRange", "40")
    try:
        got = {r["change_id"]: r for r in slot_state_history(spark, folder).collect()}
    finally:
        spark.conf.unset("tallygrid.ordering.rowsPerRange")
    assert len(got) == 901
    for i in range(900):
        assert got[i]["change_no"] == i + 1
        assert got[i]["held_until"] == (moments[i + 1] if i < 899 else None)
        assert got[i]["held_seconds"] == (float(i % 2) if i < 899 else None)
    assert (got[9999]["change_no"], got[9999]["held_until"]) == (1, None)
