"""Counselling slot state from the booking change log.

The log arrives out of order and with redelivered copies. A slot's state is
its change with the greatest ``changed_at``, ties broken by the greater
``change_id``; copies share a ``change_id`` and are identical, so they never
change the winner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.operators.changelog import dedup_changes, latest_state, peak_overlap, seconds_between, state_history
from tallygrid.operators.lineage import written
from tallygrid.operators.numbering import number_rows
from tallygrid.operators.sizing import bounded_broadcast
from tallygrid.schemas import COUNSELING
from tallygrid.sinks.tables import replace_table
from tallygrid.sources.tables import read_table


# Default moment of the historical state drawn from the booking change log.
DEFAULT_CUTOFF = dt.datetime(2026, 7, 10, 0, 0, 0)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_changes")


def booking_change_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The change log with each change exactly once."""
    return dedup_changes(_changes(spark, folder)).select(
        "change_id", "counselor_id", "time", "user_id", "changed_at"
    )


def slot_state_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every slot in the log, unknown counsellors included."""
    return latest_state(_changes(spark, folder))


def slot_state_as_of(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """State of every slot as it stood at ``cutoff``; slots first changed later are absent."""
    return latest_state(_changes(spark, folder), cutoff=cutoff)


def slot_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of every slot's state in time order, with how long the state held.

    ``held_until`` and ``held_seconds`` are NULL for the state that still holds.
    """
    history = state_history(_changes(spark, folder))
    return history.select(
        "counselor_id",
        "time",
        "change_no",
        "change_id",
        "user_id",
        F.col("user_id").isNotNull().alias("occupied"),
        "changed_at",
        "held_until",
        seconds_between("changed_at", "held_until").cast("double").alias("held_seconds"),
    )


def slot_source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Slots on which the counselling table and the booking change log disagree, and how.

    An empty result means that both draw the same occupancy grid. The log is reduced to one
    state per slot before the join, and a slot is one row on either side, so a busy counsellor
    spreads over tasks by slot time.
    """
    keys = ["counselor_id", "time"]
    table = read_table(spark, folder, "counseling").dropDuplicates(keys)
    table = table.select(*keys, F.col("user_id").alias("table_user_id"), F.lit(True).alias("in_table"))
    log = latest_state(_changes(spark, folder))
    log = log.select(*keys, F.col("user_id").alias("log_user_id"), F.lit(True).alias("in_log"))
    difference = (
        F.when(F.col("in_log").isNull(), "only_in_table")
        .when(F.col("in_table").isNull(), "only_in_log")
        .when(~F.col("table_user_id").eqNullSafe(F.col("log_user_id")), "other_user")
    )
    both = table.join(log, keys, "full_outer").withColumn("difference", difference)
    return both.where("difference is not null").select(*keys, "difference", "table_user_id", "log_user_id")


def slot_holding_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Users who held two or more counselling slots at once: how many at most, and since when.

    A user holds a slot from the change that gave it to them until the slot's next change or its
    start. Handing one slot back at the moment of taking another is no overlap.
    """
    held = state_history(_changes(spark, folder)).where("user_id is not null")
    spans = held.select("user_id", "changed_at", F.least("held_until", "time").alias("ends"))
    peaks = peak_overlap(spans, "user_id", "changed_at", "ends").where("peak >= 2")
    return peaks.select("user_id", F.col("peak").alias("peak_slots"), "first_at")


def _placed(slots: DataFrame) -> DataFrame:
    """Add ``place``: the number of each slot among those with its time, without one task per time."""
    numbered, _ = number_rows(slots, ["time", "counselor_id"])
    numbered = written(numbered, "numbered_slots")
    first = numbered.groupBy("time").agg(F.min("pos").alias("first"))
    return numbered.join(bounded_broadcast(first), "time", "left").withColumn("place", F.col("pos") - F.col("first")).drop("pos", "first")


def counseling_rebooking(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Move appointments with counsellors who have left to free slots at the same time.

    At each time the n-th such appointment gets the n-th free slot of a known counsellor, in the
    order of counsellor ids. ``target`` becomes the counselling table with the moves made: the new
    slot holds the user and the old one is free. Returns every such appointment;
    ``new_counselor_id`` is NULL where no slot is left, and these stay as they were.
    """
    keys = ["counselor_id", "time"]
    known = read_table(spark, folder, "counselors").select(F.col("id").alias("counselor_id"), F.lit(True).alias("known")).distinct()
    table = read_table(spark, folder, "counseling").dropDuplicates(keys)
    slots = written(table.join(bounded_broadcast(known), "counselor_id", "left"), "counselling_slots")
    stranded = _placed(slots.where("known is null and user_id is not null").drop("known"))
    free = _placed(slots.where("known and user_id is null").select(*keys)).withColumnRenamed("counselor_id", "new_counselor_id")
    moves = stranded.join(free, ["time", "place"], "left").select(F.col("counselor_id").alias("old_counselor_id"), "time", "user_id", "new_counselor_id")
    moves = written(moves, "rebookings")

    made = moves.where("new_counselor_id is not null")
    taken = made.select(F.col("new_counselor_id").alias("id"), F.col("time").alias("at"), F.col("user_id").alias("holder"), F.lit(True).alias("moved"))
    left = made.select("old_counselor_id", "time", F.lit(None).cast("long"), F.lit(True))
    updated = slots.join(taken.union(left), F.col("counselor_id").eqNullSafe(F.col("id")) & (F.col("time") == F.col("at")), "left")
    updated = updated.select(*keys, F.when(F.col("moved"), F.col("holder")).otherwise(F.col("user_id")).alias("user_id"))
    replace_table(updated, target or f"{run_folder(spark, 'counseling_rebooking')}/counseling", COUNSELING)
    return moves


# Reference SQL (DuckDB, over views named like the tables) stating what the
# jobs above return; the tests compare each job with its text.

BOOKING_CHANGE_DEDUP_SQL = """
SELECT DISTINCT change_id, counselor_id, time, user_id, changed_at FROM booking_changes
"""

SLOT_STATE_LATEST_SQL = """
SELECT counselor_id, time, user_id, user_id IS NOT NULL AS occupied,
       change_id AS last_change_id, changed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY counselor_id, time
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM booking_changes
) WHERE rn = 1
"""

SLOT_STATE_AS_OF_SQL = """
SELECT counselor_id, time, user_id, user_id IS NOT NULL AS occupied,
       change_id AS last_change_id, changed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY counselor_id, time
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM booking_changes WHERE changed_at <= TIMESTAMP '2026-07-10 00:00:00'
) WHERE rn = 1
"""

SLOT_STATE_HISTORY_SQL = """
WITH changes AS (SELECT DISTINCT change_id, counselor_id, time, user_id, changed_at FROM booking_changes),
linked AS (
    SELECT *, row_number() OVER slot AS change_no, lead(changed_at) OVER slot AS held_until
    FROM changes WINDOW slot AS (PARTITION BY counselor_id, time ORDER BY changed_at, change_id)
)
SELECT counselor_id, time, change_no, change_id, user_id, user_id IS NOT NULL AS occupied, changed_at, held_until,
       date_diff('microsecond', changed_at, held_until) / 1e6 AS held_seconds
FROM linked
"""

SLOT_SOURCE_DIFFERENCES_SQL = """
WITH slots AS (SELECT DISTINCT counselor_id, time, user_id FROM counseling),
log AS (
    SELECT counselor_id, time, user_id
    FROM (SELECT *, row_number() OVER (PARTITION BY counselor_id, time ORDER BY changed_at DESC, change_id DESC) AS rn
          FROM booking_changes) WHERE rn = 1
)
SELECT counselor_id, time, 'only_in_table' AS difference, user_id AS table_user_id, NULL AS log_user_id
FROM slots ANTI JOIN log USING (counselor_id, time)
UNION ALL
SELECT counselor_id, time, 'only_in_log', NULL, user_id FROM log ANTI JOIN slots USING (counselor_id, time)
UNION ALL
SELECT s.counselor_id, s.time, 'other_user', s.user_id, l.user_id
FROM slots s JOIN log l USING (counselor_id, time) WHERE s.user_id IS DISTINCT FROM l.user_id
"""

SLOT_HOLDING_PEAKS_SQL = """
WITH changes AS (SELECT DISTINCT change_id, counselor_id, time, user_id, changed_at FROM booking_changes),
spans AS (
    SELECT user_id, changed_at AS begins, least(time, coalesce(lead(changed_at) OVER slot, time)) AS ends
    FROM changes WINDOW slot AS (PARTITION BY counselor_id, time ORDER BY changed_at, change_id)
),
held AS (SELECT * FROM spans WHERE user_id IS NOT NULL AND begins < ends),
levels AS (
    SELECT a.user_id, a.begins, count(*) AS slots
    FROM (SELECT DISTINCT user_id, begins FROM held) a
    JOIN held b ON a.user_id = b.user_id AND b.begins <= a.begins AND a.begins < b.ends GROUP BY ALL
)
SELECT user_id, max(slots) AS peak_slots, arg_min(begins, (-slots, begins)) AS first_at
FROM levels GROUP BY user_id HAVING max(slots) >= 2
"""

COUNSELING_REBOOKING_SQL = """
WITH slots AS (SELECT DISTINCT counselor_id, time, user_id FROM counseling),
stranded AS (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY counselor_id) AS place
    FROM slots WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counselors c WHERE c.id = counselor_id)
),
free AS (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY counselor_id) AS place
    FROM slots WHERE user_id IS NULL AND EXISTS (SELECT 1 FROM counselors c WHERE c.id = counselor_id)
)
SELECT s.counselor_id AS old_counselor_id, s.time, s.user_id, f.counselor_id AS new_counselor_id
FROM stranded s LEFT JOIN free f ON s.time = f.time AND s.place = f.place
"""
