"""Schedule load: the exported schedule sheet replaces the schedule table.

Sheet columns bind by header name: day, time and event; other columns are
ignored and header order is free. Headers may be written in English or as on
the Russian sheet (День, Время, Ивент). Cells are copied as text with no
filtering, trimming or deduplication; a blank cell loads as the empty string.
A missing header fails the job before anything is written, and the
replacement is atomic, so readers see all old rows or all new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.schemas import SCHEDULE
from tallygrid.sinks.tables import replace_table
from tallygrid.sources.sheets import map_headers, read_sheet_export
from tallygrid.sources.tables import read_table

# Accepted headers per schedule column: the English export and the Russian
# sheet (День = day, Время = time, Ивент = event).
SCHEDULE_HEADERS = {
    "day": ("day", "День"),
    "time": ("time", "Время"),
    "event": ("event", "Ивент"),
}

# Spellings of the event's days on the sheet, and the dates they mean.
EVENT_DAYS = {
    "1": "2026-07-17",
    "2": "2026-07-18",
    "3": "2026-07-19",
    "17.07": "2026-07-17",
    "18.07": "2026-07-18",
    "19.07": "2026-07-19",
}

# A time of day on a 24-hour clock, with or without seconds.
CLOCK_TIME = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# What may surround a cell's text: spaces, tabs and line breaks.
BLANKS = " \t\r\n"


def load_schedule(
    spark: SparkSession, export: str | Sequence[str], target: str, fmt: str = "csv"
) -> DataFrame:
    """Replace the schedule table at ``target`` with the rows of a sheet export."""
    rows = map_headers(read_sheet_export(spark, export, fmt), SCHEDULE_HEADERS)
    return replace_table(rows, target, SCHEDULE)


def schedule_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load ``folder/schedule_sheet.parquet`` into the schedule table and return its new rows."""
    return load_schedule(
        spark,
        f"{folder.rstrip('/')}/schedule_sheet.parquet",
        target or f"{run_folder(spark, 'schedule_load')}/schedule",
        fmt="parquet",
    )


def schedule_programme(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The schedule sheet as a dated programme: each event once per start.

    Sheet rows whose day, time or event can't be read go to the table ``target/quarantine``, cells
    as they were, with the names of those columns in ``unreadable``. The programme itself
    replaces the table ``target/programme``.
    """
    base = target or run_folder(spark, "schedule_programme")
    sheet = read_table(spark, folder, "schedule_sheet")
    day, time, event = (F.btrim(c, F.lit(BLANKS)) for c in ("day", "time", "event"))
    date = F.coalesce(*[F.when(day == spelling, date) for spelling, date in EVENT_DAYS.items()])
    readable = {"day": date.isNotNull(), "time": F.coalesce(time.rlike(CLOCK_TIME), F.lit(False)), "event": F.coalesce(event != "", F.lit(False))}
    unreadable = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in readable.items()]))
    judged = sheet.withColumn("unreadable", unreadable)
    replace_table(judged.where(F.size("unreadable") > 0), f"{base}/quarantine")
    starts_at = F.concat_ws(" ", date, time).try_cast("timestamp_ntz")
    programme = judged.where(F.size("unreadable") == 0).select(starts_at.alias("starts_at"), event.alias("event"))
    return replace_table(programme.distinct(), f"{base}/programme")


# Reference SQL (DuckDB, over views named like the tables) stating the new
# content of the schedule table; the tests compare the job with it.
SCHEDULE_LOAD_SQL = """
SELECT coalesce(day, '') AS day, coalesce(time, '') AS time, coalesce(event, '') AS event
FROM schedule_sheet
"""

SCHEDULE_PROGRAMME_SQL = r"""
WITH cells AS (
    SELECT trim(day, e' \t\r\n') AS day, trim(time, e' \t\r\n') AS time, trim(event, e' \t\r\n') AS event FROM schedule_sheet
),
dated AS (
    SELECT CASE WHEN day IN ('1', '17.07') THEN DATE '2026-07-17'
                WHEN day IN ('2', '18.07') THEN DATE '2026-07-18'
                WHEN day IN ('3', '19.07') THEN DATE '2026-07-19' END AS day,
           string_split(time, ':') AS clock, event
    FROM cells WHERE regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') AND event <> ''
)
SELECT DISTINCT day + to_hours(CAST(clock[1] AS INT)) + to_minutes(CAST(clock[2] AS INT))
                    + to_seconds(CAST(coalesce(clock[3], '0') AS INT)) AS starts_at, event
FROM dated WHERE day IS NOT NULL
"""
