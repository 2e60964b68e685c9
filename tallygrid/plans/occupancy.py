"""The counselling occupancy report: counsellor names by slot times, booked or free.

``counseling`` holds one row per offered slot and grows with the data;
``counselors`` is a dimension that also grows. Slots join counsellors by id
(inner: unknown counsellors and counsellors without slots drop out). The
counsellor side is broadcast after a size check and shuffled beyond it, where
adaptive execution splits the partitions of busy counsellors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.functions.labels import temporal_label
from tallygrid.operators.changelog import latest_state
from tallygrid.operators.crosstab import strict_pivot
from tallygrid.operators.grid import append_rows, blocks, grid_rows, label_axis, overlay, to_grid
from tallygrid.operators.numbering import number_rows
from tallygrid.operators.sizing import bounded_broadcast
from tallygrid.plans.bookings import DEFAULT_CUTOFF, SLOT_STATE_AS_OF_SQL
from tallygrid.plans.enrolments import ENROLMENT_REPORT_SQL, enrolment_report_cells
from tallygrid.sinks.sheets import update_sheet
from tallygrid.sinks.tables import overlay_grid, read_export, replace_export, write_rows
from tallygrid.sources.tables import read_table

# Block size of a block-wise upload of the large grid.
BLOCK_ROWS = 1000
BLOCK_COLS = 26


def _counselors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counselors")


def _counseling(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counseling")


def slot_rows_of(slots: DataFrame, counselors: DataFrame) -> DataFrame:
    """Slots joined to their counsellor: counselor_id, name, slot (timestamp), time (label), occupied."""
    dim = bounded_broadcast(counselors.select(F.col("id").alias("_tg_cid"), "name"))
    joined = slots.join(dim, F.col("counselor_id") == F.col("_tg_cid"))
    return joined.select(
        "counselor_id",
        "name",
        F.col("time").alias("slot"),
        temporal_label("time").alias("time"),
        F.col("user_id").isNotNull().alias("occupied"),
    )


def grid_of(rows: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The occupancy grid: names down column 1, time labels across row 1, true/false/NULL."""
    return to_grid(rows, row_label="name", col_label="time", value="occupied")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return slot_rows_of(_counseling(spark, folder), _counselors(spark, folder))


def occupancy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each known counsellor's slots: name, slot time as text, booked or not."""
    return _rows(spark, folder).select("name", "time", "occupied")


def occupancy_rows_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The slot list numbered by counsellor id, then slot time (the value, not its text)."""
    numbered, _ = number_rows(
        _rows(spark, folder),
        [F.col("counselor_id").asc_nulls_last(), F.col("slot").asc_nulls_last()],
    )
    return numbered.select("pos", "name", "time", "occupied")


def occupancy_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Typed wide report: one row per name, one BOOLEAN column per slot time, NULL if absent."""
    return strict_pivot(occupancy_rows(spark, folder), index="name", column="time", value="occupied")


def occupancy_cell_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(name, time) cells holding several slots, and every cell with a NULL name."""
    return (
        _rows(spark, folder)
        .groupBy("name", "time")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter((F.col("n_rows") > 1) | F.col("name").isNull())
    )


def counselor_axis_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Grid order of the counsellor names that have slots: position 1 .. n by code point."""
    names = _rows(spark, folder).filter(F.col("name").isNotNull())
    axis, _ = label_axis(names, "name", "position")
    return axis.select("name", F.col("position").cast("long"))


def occupancy_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Grid order of the slot time labels: position 1 .. n by code point."""
    axis, _ = label_axis(_rows(spark, folder), "time", "position")
    return axis.select("time", F.col("position").cast("int"))


def occupancy_cell_states(spark: SparkSession, folder: str) -> DataFrame:
    """Booked, free and absent cells of the grid, with its size.

    counselors and times are the distinct non-NULL names and the distinct
    labels; absent = counselors x times minus the (name, label) pairs that
    hold a slot. One aggregation over the per-cell counts.
    """
    rows = _rows(spark, folder)
    per_cell = rows.groupBy("name", "time").agg(
        F.count_if(F.col("occupied")).alias("b"), F.count_if(~F.col("occupied")).alias("f")
    )
    stats = per_cell.agg(
        F.count_distinct("name").alias("counselors"),
        F.count_distinct("time").alias("times"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("booked"),
        F.coalesce(F.sum("f"), F.lit(0)).alias("free"),
        F.count_if(F.col("name").isNotNull()).alias("pairs"),
    )
    return stats.select(
        F.col("counselors").cast("long"),
        F.col("times").cast("long"),
        F.col("booked").cast("long"),
        F.col("free").cast("long"),
        (F.col("counselors") * F.col("times") - F.col("pairs")).cast("long").alias("absent"),
    )


def counseling_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Slots whose counsellor id is NULL or unknown, which the grid silently drops."""
    known = bounded_broadcast(_counselors(spark, folder).select("id").distinct())
    slots = _counseling(spark, folder)
    return slots.join(known, slots["counselor_id"] == known["id"], "left_anti")


def counselors_without_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Counsellors offering no slot, so without a grid row."""
    offered = _counseling(spark, folder).select("counselor_id").distinct()
    counselors = _counselors(spark, folder)
    return counselors.join(offered, counselors["id"] == offered["counselor_id"], "left_anti").select("id", "name")


def counselor_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per counsellor with slots: slots, booked and free.

    Slots are counted per counsellor id before the join (partial aggregation),
    so a busy counsellor adds one row per task and the join is dimension-sized.
    """
    per_id = _counseling(spark, folder).groupBy("counselor_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count("user_id").alias("booked")
    )
    counselors = _counselors(spark, folder)
    return per_id.join(counselors, per_id["counselor_id"] == counselors["id"]).select(
        "id",
        "name",
        F.col("slots").cast("long"),
        F.col("booked").cast("long"),
        (F.col("slots") - F.col("booked")).cast("long").alias("free"),
    )


def occupancy_report_cells(spark: SparkSession, folder: str) -> tuple[DataFrame, tuple[int, int]]:
    """The occupancy grid as text cells, with its size."""
    return grid_of(_rows(spark, folder))


def occupancy_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refresh the counselling sheet: overlay the grid on the sheet at ``target``.

    Fails before writing on a NULL name or a repeated (name, label) cell.
    Returns the sheet's cells as readers now see them.
    """
    cells, dims = occupancy_report_cells(spark, folder)
    return overlay_grid(cells, target or f"{run_folder(spark, 'occupancy_report')}/sheet", dims)


def occupancy_grid_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The grid as rows of text, header first, written in row order: the payload of a row-wise upload."""
    cells, (_, width) = occupancy_report_cells(spark, folder)
    return write_rows(grid_rows(cells, width), target or f"{run_folder(spark, 'occupancy_grid_rows')}/rows")


def occupancy_report_rows_upload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Send the grid row by row: a CSV export at ``target``, one record per grid row, header first.

    The export replaces the earlier one in one step; on a NULL name or a repeated (name, label)
    pair the job fails and the earlier one stays. Returns the records as readers find them,
    numbered in file and line order, with blank cells as empty texts.
    """
    path = target or f"{run_folder(spark, 'occupancy_rows_upload')}/export"
    cells, (_, width) = occupancy_report_cells(spark, folder)
    replace_export(cells, path, width)
    return read_export(spark, path)


def occupancy_grid_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The grid cut into blocks of at most 1,000 rows by 26 columns, each with its A1 range."""
    cells, dims = occupancy_report_cells(spark, folder)
    return blocks(cells, BLOCK_ROWS, BLOCK_COLS, dims)


def grid_as_of_of(changes: DataFrame, counselors: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, tuple[int, int]]:
    """The occupancy grid as it stood at ``cutoff``, from the booking change log."""
    states = latest_state(changes, cutoff=cutoff)
    rows = slot_rows_of(states.select("counselor_id", "time", "user_id"), counselors)
    return grid_of(rows)


def occupancy_grid_as_of(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The occupancy grid drawn from the change log as it stood at ``cutoff``."""
    cells, _ = grid_as_of_of(read_table(spark, folder, "booking_changes"), _counselors(spark, folder), cutoff)
    return cells


def occupancy_sheet_updates(
    spark: SparkSession,
    folder: str,
    last: dt.datetime = DEFAULT_CUTOFF - dt.timedelta(days=1),
    now: dt.datetime = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Bring a sheet drawn at ``last`` up to ``now`` and return only the cells that changed.

    All other cells of the sheet at ``target`` stay as they are.
    """
    path = target or f"{run_folder(spark, 'occupancy_sheet_updates')}/sheet"
    changes, counselors = read_table(spark, folder, "booking_changes"), _counselors(spark, folder)
    for moment in (last, now):
        cells, dims = grid_as_of_of(changes, counselors, moment)
        changed = update_sheet(cells, path, dims)
    return changed


def occupancy_overlay(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Today's grid written over the grid of ``cutoff``: new cells win, old cells outside survive."""
    old, _ = grid_as_of_of(read_table(spark, folder, "booking_changes"), _counselors(spark, folder), cutoff)
    new, dims = occupancy_report_cells(spark, folder)
    return overlay(old, new, dims)


def grid_append(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy grid appended below the sign-up grid, keeping row order."""
    target, _ = enrolment_report_cells(spark, folder)
    appended, _ = occupancy_report_cells(spark, folder)
    return append_rows(target, appended)


# Reference SQL (DuckDB, over views named like the tables) stating what the
# jobs above return; the tests compare each job with its text.

OCCUPANCY_ROWS_SQL = """
SELECT c.name, CAST(s.time AS VARCHAR) AS time, s.user_id IS NOT NULL AS occupied
FROM counseling s JOIN counselors c ON s.counselor_id = c.id
"""

OCCUPANCY_ROWS_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY s.counselor_id, s.time) AS pos,
       c.name, CAST(s.time AS VARCHAR) AS time, s.user_id IS NOT NULL AS occupied
FROM counseling s JOIN counselors c ON s.counselor_id = c.id
"""

OCCUPANCY_CELL_CONFLICTS_SQL = f"""
SELECT name, time, count(*) AS n_rows FROM ({OCCUPANCY_ROWS_SQL})
GROUP BY name, time HAVING count(*) > 1 OR name IS NULL
"""

COUNSELOR_AXIS_POSITIONS_SQL = f"""
SELECT name, row_number() OVER (ORDER BY name) AS position
FROM (SELECT DISTINCT name FROM ({OCCUPANCY_ROWS_SQL}) WHERE name IS NOT NULL)
"""

OCCUPANCY_TIME_AXIS_SQL = f"""
SELECT time, CAST(row_number() OVER (ORDER BY time) AS INTEGER) AS position
FROM (SELECT DISTINCT time FROM ({OCCUPANCY_ROWS_SQL}))
"""

OCCUPANCY_CELL_STATES_SQL = f"""
WITH occ AS ({OCCUPANCY_ROWS_SQL})
SELECT count(DISTINCT name) AS counselors,
       count(DISTINCT time) AS times,
       count(*) FILTER (WHERE occupied) AS booked,
       count(*) FILTER (WHERE NOT occupied) AS free,
       count(DISTINCT name) * count(DISTINCT time)
         - (SELECT count(*) FROM (SELECT DISTINCT name, time FROM occ WHERE name IS NOT NULL)) AS absent
FROM occ
"""

COUNSELING_ORPHANS_SQL = """
SELECT counselor_id, time, user_id FROM counseling
WHERE counselor_id IS NULL OR counselor_id NOT IN (SELECT id FROM counselors)
"""

COUNSELORS_WITHOUT_SLOTS_SQL = """
SELECT id, name FROM counselors
WHERE id NOT IN (SELECT counselor_id FROM counseling WHERE counselor_id IS NOT NULL)
"""

COUNSELOR_BOOKING_COUNTS_SQL = """
SELECT c.id, c.name, count(*) AS slots, count(s.user_id) AS booked, count(*) - count(s.user_id) AS free
FROM counseling s JOIN counselors c ON s.counselor_id = c.id
GROUP BY c.id, c.name
"""


def occupancy_grid_sql(slot_rows_sql: str) -> str:
    """Reference SQL of the occupancy grid over a query giving (name, time, occupied)."""
    return f"""
WITH occ AS ({slot_rows_sql}),
cols AS (SELECT time, row_number() OVER (ORDER BY time) AS j FROM (SELECT DISTINCT time FROM occ)),
grid_rows AS (SELECT name, row_number() OVER (ORDER BY name) AS i FROM (SELECT DISTINCT name FROM occ))
SELECT CAST(1 AS BIGINT) AS row_no, 1 AS col_no, '✝️' AS value
UNION ALL SELECT 1, CAST(j + 1 AS INTEGER), time FROM cols
UNION ALL SELECT i + 1, 1, name FROM grid_rows
UNION ALL
SELECT r.i + 1, CAST(c.j + 1 AS INTEGER), CAST(o.occupied AS VARCHAR)
FROM grid_rows r CROSS JOIN cols c LEFT JOIN occ o ON o.name = r.name AND o.time = c.time
"""


OCCUPANCY_REPORT_SQL = occupancy_grid_sql(OCCUPANCY_ROWS_SQL)

OCCUPANCY_GRID_AS_OF_SQL = occupancy_grid_sql(
    f"""
SELECT c.name, CAST(s.time AS VARCHAR) AS time, s.occupied
FROM ({SLOT_STATE_AS_OF_SQL}) s JOIN counselors c ON s.counselor_id = c.id
"""
)

OCCUPANCY_OVERLAY_SQL = f"""
WITH new_grid AS ({OCCUPANCY_REPORT_SQL}),
old_grid AS ({OCCUPANCY_GRID_AS_OF_SQL}),
dims AS (SELECT max(row_no) AS r, max(col_no) AS c FROM new_grid)
SELECT * FROM new_grid
UNION ALL
SELECT o.* FROM old_grid o, dims WHERE o.row_no > dims.r OR o.col_no > dims.c
"""

GRID_APPEND_SQL = f"""
WITH target AS ({ENROLMENT_REPORT_SQL}),
appended AS ({OCCUPANCY_REPORT_SQL}),
last_row AS (SELECT coalesce(max(row_no), 0) AS m FROM target)
SELECT * FROM target
UNION ALL
SELECT a.row_no + last_row.m, a.col_no, a.value FROM appended a, last_row
"""


def _grid_at_sql(moment: str) -> str:
    states = SLOT_STATE_AS_OF_SQL.replace("2026-07-10 00:00:00", moment)
    return occupancy_grid_sql(
        f"SELECT c.name, CAST(s.time AS VARCHAR) AS time, s.occupied FROM ({states}) s JOIN counselors c ON s.counselor_id = c.id"
    )


OCCUPANCY_SHEET_UPDATES_SQL = f"""
WITH now_grid AS ({_grid_at_sql("2026-07-10 00:00:00")}), last_grid AS ({_grid_at_sql("2026-07-09 00:00:00")})
SELECT n.* FROM now_grid n LEFT JOIN last_grid l ON n.row_no = l.row_no AND n.col_no = l.col_no
WHERE n.value IS DISTINCT FROM l.value
"""

OCCUPANCY_REPORT_ROWS_UPLOAD_SQL = f"""
SELECT row_no, list(coalesce(value, '') ORDER BY col_no) AS cells FROM ({OCCUPANCY_REPORT_SQL}) GROUP BY row_no
"""
