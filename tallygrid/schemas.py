"""Declared schemas of the operational tables.

Jobs read with these schemas instead of inferring types, so a changed column
type fails the read rather than silently changing a report. Timestamps are
``TIMESTAMP_NTZ``: wall-clock times of the event, independent of any zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEMINARS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

SEMINAR_NUMBERS = T.StructType(
    [
        T.StructField("seminar_number", T.IntegerType()),
        T.StructField("starts_at", T.TimestampNTZType()),
    ]
)

ENROLMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("seminar_id", T.LongType()),
        T.StructField("seminar_number", T.IntegerType()),
        T.StructField("enrolled_at", T.TimestampNTZType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("seminar", T.StringType()),
    ]
)

COUNSELORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

COUNSELING = T.StructType(
    [
        T.StructField("counselor_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
    ]
)

BOOKING_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("counselor_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

BOOKING_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

CHANGE_LATENESS = T.StructType(
    [
        T.StructField("delay_hours", T.LongType()),
        T.StructField("changes", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)

SCHEDULE = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("event", T.StringType()),
    ]
)

SCHEDULE_SHEET = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
)

CELLS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

BUTTON = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("callback_data", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("recipient", T.LongType()),
        T.StructField("variant", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("buttons", T.ArrayType(T.ArrayType(BUTTON))),
    ]
)

TABLES = {
    "seminars": SEMINARS,
    "seminar_numbers": SEMINAR_NUMBERS,
    "enrolments": ENROLMENTS,
    "users": USERS,
    "counselors": COUNSELORS,
    "counseling": COUNSELING,
    "booking_changes": BOOKING_CHANGES,
    "booking_deliveries": BOOKING_DELIVERIES,
    "schedule_sheet": SCHEDULE_SHEET,
}

SLOT_STATE = T.StructType(
    [
        T.StructField("counselor_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("occupied", T.BooleanType()),
        T.StructField("last_change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

ENROLMENT_COUNTS = T.StructType(
    [
        T.StructField("seminar_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("starts_at", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)
