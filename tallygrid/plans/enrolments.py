"""The seminar sign-up report: enrolments counted per seminar and slot start time.

Seminars and slots are small dimension tables; enrolments grow with the data
and one seminar may hold a large share of them. Every job here counts
enrolments per (seminar id, slot number) first, with partial aggregation, so
the hot seminar never forms a hot partition; only the small pair counts meet
the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.functions.labels import temporal_label
from tallygrid.operators.crosstab import count_pairs, dense_counts, dense_counts_from_pairs, product, strict_pivot
from tallygrid.operators.grid import blocks, to_grid
from tallygrid.operators.lineage import written
from tallygrid.operators.numbering import number_rows
from tallygrid.operators.sizing import bounded_broadcast, measure
from tallygrid.sinks.tables import replace_grid, replace_table
from tallygrid.sources.database import read_sql
from tallygrid.sources.ranges import range_number, ranges_of
from tallygrid.sources.tables import read_table

# The extract reads enrolments in this many ranges of this column.
EXTRACT_COLUMN, EXTRACT_RANGES = "user_id", 8


def _seminars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seminars")


def _slots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seminar_numbers")


def _enrolments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enrolments")


def _entities(seminars: DataFrame) -> DataFrame:
    return seminars.select(F.col("id").alias("seminar_id"), "title").distinct()


def _members(slots: DataFrame) -> DataFrame:
    return slots.select(F.col("seminar_number").alias("slot_no"), temporal_label("starts_at").alias("starts_at"))


def counts_of(seminars: DataFrame, slots: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Enrolments per seminar (id, title) and slot label, zeros kept.

    Slots sharing a start time merge into one label; seminars rows equal in
    id and title merge. Columns: seminar_id, title, starts_at, total.
    """
    return dense_counts(
        enrolments,
        _entities(seminars),
        _members(slots),
        fact_entity="seminar_id",
        fact_member="seminar_number",
        entity_key="seminar_id",
        member_key="slot_no",
        group="starts_at",
        counted="user_id",
    )


def counts_from_pairs(seminars: DataFrame, slots: DataFrame, pairs: DataFrame) -> DataFrame:
    """``counts_of`` from enrolments already counted per (seminar_id, seminar_number) in ``total``."""
    return dense_counts_from_pairs(
        pairs,
        _entities(seminars),
        _members(slots),
        fact_entity="seminar_id",
        fact_member="seminar_number",
        entity_key="seminar_id",
        member_key="slot_no",
        group="starts_at",
        count="total",
    )


def report_grid_of(counts: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The sign-up grid: slot labels down column 1, titles across row 1, counts as text."""
    return to_grid(counts, row_label="starts_at", col_label="title", value="total", fill="0")


def enrolment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the sign-up report: one count per seminar and slot label."""
    return counts_of(_seminars(spark, folder), _slots(spark, folder), _enrolments(spark, folder))


def enrolment_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-up users and rows per (seminar_id, seminar_number) as stored, before any lookup."""
    return count_pairs(_enrolments(spark, folder), ["seminar_id", "seminar_number"], "user_id")


def _spine(spark: SparkSession, folder: str) -> DataFrame:
    seminars = _seminars(spark, folder).select(F.col("id").alias("seminar_id"), "title")
    slots = _slots(spark, folder).select("seminar_number", temporal_label("starts_at").alias("starts_at"))
    return product(seminars, slots)


def seminar_slot_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every seminars row paired with every slot row: the frame that keeps zero counts."""
    return _spine(spark, folder).select("seminar_id", "title", "seminar_number", "starts_at")


def enrolment_spine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The seminar x slot frame left-joined to enrolment rows.

    Planned as an inner join of enrolments to the broadcast frame, plus the
    frame rows whose key pair never occurs. The pairs that do occur are
    counted down with partial aggregation and kept only where they are frame
    keys, so they are never more than the counted frame and can be broadcast
    too. The large, skewed enrolments side is never shuffled.
    """
    keys = ["seminar_id", "seminar_number"]
    spine = _spine(spark, folder)
    size = measure(spine)[1]
    spine = bounded_broadcast(spine, size)
    enrolments = _enrolments(spark, folder)
    matched = enrolments.join(
        spine,
        (enrolments["seminar_id"] == spine["seminar_id"])
        & (enrolments["seminar_number"] == spine["seminar_number"]),
    ).select(
        spine["seminar_id"],
        spine["title"],
        spine["seminar_number"],
        spine["starts_at"],
        F.lit(True).alias("matched"),
        enrolments["user_id"],
        enrolments["enrolled_at"],
    )
    spine_keys = bounded_broadcast(spine.select(*keys).distinct(), size)
    # The pairs that occur are among the frame's own, so they are never more than those.
    present = bounded_broadcast(enrolments.select(*keys).distinct().join(spine_keys, keys, "left_semi"), size)
    unmatched = spine.join(present, keys, "left_anti").select(
        "seminar_id",
        "title",
        "seminar_number",
        "starts_at",
        F.lit(False).alias("matched"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("timestamp_ntz").alias("enrolled_at"),
    )
    return matched.unionByName(unmatched)


def enrolment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Typed wide report: one row per slot label, one BIGINT count column per title."""
    return strict_pivot(enrolment_counts(spark, folder), index="starts_at", column="title", value="total")


def seminar_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that cannot head one grid column: shared by several ids, or NULL."""
    seminars = _seminars(spark, folder)
    shared = (
        seminars.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("id").alias("n_ids"))
        .filter(F.col("n_ids") >= 2)
    )
    missing = (
        seminars.filter(F.col("title").isNull())
        .agg(F.count_distinct("id").alias("n_ids"))
        .filter(F.col("n_ids") >= 1)
        .select(F.lit(None).cast("string").alias("title"), "n_ids")
    )
    return shared.unionByName(missing)


def enrolment_grid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the sign-up report, its zero cells and the enrolments it counts."""
    seminars, slots = _seminars(spark, folder), _slots(spark, folder)
    # Distinct seminars and distinct slot labels (a NULL label counting as one)
    # in one job: both axes as JSON keys, tagged, counted per tag.
    sizes = {
        row["axis"]: row["n"]
        for row in seminars.select(F.lit("seminars").alias("axis"), F.to_json(F.struct("id", "title")).alias("key"))
        .unionByName(slots.select(F.lit("slots").alias("axis"), F.to_json(F.struct(temporal_label("starts_at").alias("s"))).alias("key")))
        .groupBy("axis")
        .agg(F.count_distinct("key").alias("n"))
        .collect()
    }
    n_seminars, n_slots = sizes.get("seminars", 0), sizes.get("slots", 0)
    counts = counts_of(seminars, slots, _enrolments(spark, folder))
    return counts.agg(
        F.lit(n_seminars).cast("long").alias("seminars"),
        F.lit(n_slots).cast("long").alias("slots"),
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.count_if(F.col("total") == 0).cast("long").alias("zero_cells"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("enrolments"),
    )


def enrolment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments the report cannot count, each with the first reason that applies.

    Reasons in order: null_user, unknown_seminar (NULL or not a seminar id),
    unknown_slot (NULL or not a slot number). The key sets are broadcast after
    a size check, so the enrolments are scanned once and never shuffled.
    """
    enrolments = _enrolments(spark, folder)
    known_seminars = bounded_broadcast(
        _seminars(spark, folder).select(F.col("id").alias("_tg_sid")).distinct()
    )
    known_slots = bounded_broadcast(
        _slots(spark, folder).select(F.col("seminar_number").alias("_tg_sno")).distinct()
    )
    flagged = enrolments.join(
        known_seminars, enrolments["seminar_id"] == known_seminars["_tg_sid"], "left"
    ).join(known_slots, enrolments["seminar_number"] == known_slots["_tg_sno"], "left")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("_tg_sid").isNull(), "unknown_seminar")
        .when(F.col("_tg_sno").isNull(), "unknown_slot")
    )
    return flagged.select(
        "user_id", "seminar_id", "seminar_number", "enrolled_at", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def enrolment_double_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows submitted more than once, with how many copies exist.

    The report counts every copy, as a sign-up form that was sent twice counts
    twice; this list shows them for follow-up. Rows compare on all four
    columns, NULLs equal. Grouping on the whole row is a partial
    aggregation, so a row repeated very often costs one row per task.
    """
    columns = ["user_id", "seminar_id", "seminar_number", "enrolled_at"]
    return (
        _enrolments(spark, folder)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def enrolment_counts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The long report in ascending seminar id, as ``pos`` 1 .. n (the id is not returned)."""
    counts = enrolment_counts(spark, folder)
    numbered, _ = number_rows(counts, [F.col("seminar_id").asc_nulls_last(), F.col("starts_at").asc_nulls_last()])
    return numbered.select("pos", "title", "starts_at", "total")


def enrolment_report_cells(spark: SparkSession, folder: str) -> tuple[DataFrame, tuple[int, int]]:
    """The sign-up grid as text cells, with its size."""
    return report_grid_of(enrolment_counts(spark, folder))


def enrolment_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refresh the sign-up sheet: build the grid and replace the sheet at ``target`` atomically.

    Fails before writing when a title or slot label is NULL or a title belongs
    to two ids; the previous grid then stays current. Returns the grid as
    readers of the sheet now see it.
    """
    cells, _ = enrolment_report_cells(spark, folder)
    return replace_grid(cells, target or f"{run_folder(spark, 'enrolment_report')}/sheet")


def enrolment_grid_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The sign-up grid cut into four blocks at its middle row and column."""
    cells, dims = enrolment_report_cells(spark, folder)
    return blocks(cells, dims=dims)


def extract_from_database(
    spark: SparkSession,
    url: str,
    query: str,
    target: str,
    split_column: str | None = None,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy a database table (or query) into a file snapshot at ``target``.

    The read runs in ``num_partitions`` parallel ranges of ``split_column``
    (NULL split values included, see ``sources.read_sql``), and the rows are
    published as a new snapshot version, visible only once complete.
    """
    rows = read_sql(spark, url, query, split_column, num_partitions, properties)
    return replace_table(rows, target, rows.schema)


def enrolment_extract(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy the enrolments table into a file snapshot, visible only once complete.

    Rows are taken by the ranges of ``user_id`` in which ``extract_from_database`` reads the
    table from a database; files are scanned once, each row meeting the condition of one range.
    """
    enrolments = _enrolments(spark, folder)
    ranges = ranges_of(enrolments, EXTRACT_COLUMN, EXTRACT_RANGES)
    taken = enrolments.where(range_number(ranges).isNotNull())
    return replace_table(taken, target or f"{run_folder(spark, 'enrolment_extract')}/snapshot", enrolments.schema)


def enrolment_extract_ranges(
    spark: SparkSession, folder: str, column: str = EXTRACT_COLUMN, count: int = EXTRACT_RANGES
) -> DataFrame:
    """The ranges in which the extract reads enrolments, with their row counts.

    The counts add up to the rows of the table. Rows without a value are read by the first range.
    """
    enrolments = _enrolments(spark, folder)
    ranges = ranges_of(enrolments, column, count)
    counts = enrolments.groupBy(range_number(ranges).alias("range_no")).agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame([r[:3] for r in ranges], "range_no int, from_id long, to_id long")
    return listed.join(counts, "range_no", "left").select("range_no", "from_id", "to_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))


def enrolment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups for each seminar day by day, with their running total.

    Counts what the sign-up report counts. Every day from the first to the last sign-up is
    listed for every seminar, then sign-ups without a time under a NULL day, so the last total
    is the seminar's sum on the report. Late rows count on the day of their own time.
    """
    counted = _enrolments(spark, folder).where("user_id is not null")
    daily = counted.groupBy("seminar_id", "seminar_number", F.to_date("enrolled_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    slots = bounded_broadcast(_slots(spark, folder).select("seminar_number").distinct())
    seminars = _seminars(spark, folder).select(F.col("id").alias("seminar_id"), "title").distinct()
    known = bounded_broadcast(seminars.select("seminar_id").distinct())
    daily = daily.join(slots, "seminar_number", "left_semi").join(known, "seminar_id", "left_semi")
    daily = written(daily.groupBy("seminar_id", "day").agg(F.sum("n").alias("n")), "daily_sign_ups")

    first, last = daily.agg(F.min("day"), F.max("day")).first()
    undated = F.array(F.lit(None).cast("date"))
    days = undated if first is None else F.concat(F.sequence(F.lit(first), F.lit(last)), undated)
    frame = seminars.select("seminar_id", "title", F.explode(days).alias("day"))
    same = frame["seminar_id"].eqNullSafe(daily["seminar_id"]) & frame["day"].eqNullSafe(daily["day"])
    new = frame.join(daily, same, "left").select(frame["seminar_id"], "title", frame["day"], F.coalesce("n", F.lit(0)).alias("new_signups"))
    so_far = Window.partitionBy("seminar_id", "title").orderBy(F.col("day").asc_nulls_last())
    return new.withColumn("total_signups", F.sum("new_signups").over(so_far))


# Reference SQL (DuckDB, over views named like the tables) stating what the
# jobs above return; the tests compare each job with its text.

ENROLMENT_COUNTS_SQL = """
WITH seminar_rows AS (SELECT DISTINCT id, title FROM seminars),
labels AS (SELECT DISTINCT CAST(starts_at AS VARCHAR) AS starts_at FROM seminar_numbers),
pair_counts AS (
    SELECT e.seminar_id, CAST(n.starts_at AS VARCHAR) AS starts_at, count(e.user_id) AS n
    FROM enrolments e JOIN seminar_numbers n ON e.seminar_number = n.seminar_number
    GROUP BY 1, 2
)
SELECT s.id AS seminar_id, s.title, l.starts_at, CAST(coalesce(c.n, 0) AS BIGINT) AS total
FROM seminar_rows s CROSS JOIN labels l
LEFT JOIN pair_counts c ON c.seminar_id = s.id AND c.starts_at IS NOT DISTINCT FROM l.starts_at
"""

ENROLMENT_PAIR_COUNTS_SQL = """
SELECT seminar_id, seminar_number, count(user_id) AS total, count(*) AS n_rows
FROM enrolments GROUP BY 1, 2
"""

SEMINAR_SLOT_SPINE_SQL = """
SELECT s.id AS seminar_id, s.title, n.seminar_number, CAST(n.starts_at AS VARCHAR) AS starts_at
FROM seminars s CROSS JOIN seminar_numbers n
"""

ENROLMENT_SPINE_ROWS_SQL = """
SELECT s.id AS seminar_id, s.title, n.seminar_number, CAST(n.starts_at AS VARCHAR) AS starts_at,
       e.seminar_id IS NOT NULL AS matched, e.user_id, e.enrolled_at
FROM seminars s CROSS JOIN seminar_numbers n
LEFT JOIN enrolments e ON e.seminar_id = s.id AND e.seminar_number = n.seminar_number
"""

SEMINAR_TITLE_CONFLICTS_SQL = """
SELECT title, count(DISTINCT id) AS n_ids FROM seminars
WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT NULL AS title, count(DISTINCT id) AS n_ids FROM seminars
WHERE title IS NULL HAVING count(*) > 0
"""

ENROLMENT_GRID_SUMMARY_SQL = f"""
WITH counts AS ({ENROLMENT_COUNTS_SQL})
SELECT (SELECT count(*) FROM (SELECT DISTINCT id, title FROM seminars)) AS seminars,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(starts_at AS VARCHAR) FROM seminar_numbers)) AS slots,
       count(*) AS cells,
       count(*) FILTER (WHERE total = 0) AS zero_cells,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS enrolments
FROM counts
"""

ENROLMENT_ORPHANS_SQL = """
SELECT * FROM (
    SELECT e.user_id, e.seminar_id, e.seminar_number, e.enrolled_at,
           CASE WHEN e.user_id IS NULL THEN 'null_user'
                WHEN e.seminar_id IS NULL OR e.seminar_id NOT IN (SELECT id FROM seminars)
                    THEN 'unknown_seminar'
                WHEN e.seminar_number IS NULL
                     OR e.seminar_number NOT IN (SELECT seminar_number FROM seminar_numbers)
                    THEN 'unknown_slot'
           END AS reason
    FROM enrolments e
) WHERE reason IS NOT NULL
"""

ENROLMENT_DOUBLE_SUBMISSIONS_SQL = """
SELECT user_id, seminar_id, seminar_number, enrolled_at, count(*) AS copies
FROM enrolments GROUP BY ALL HAVING count(*) > 1
"""

ENROLMENT_COUNTS_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY seminar_id, starts_at NULLS LAST) AS pos, title, starts_at, total
FROM ({ENROLMENT_COUNTS_SQL})
"""

ENROLMENT_REPORT_SQL = f"""
WITH counts AS ({ENROLMENT_COUNTS_SQL}),
cols AS (SELECT title, row_number() OVER (ORDER BY title) AS j FROM (SELECT DISTINCT title FROM counts)),
grid_rows AS (SELECT starts_at, row_number() OVER (ORDER BY starts_at) AS i
              FROM (SELECT DISTINCT starts_at FROM counts))
SELECT CAST(1 AS BIGINT) AS row_no, 1 AS col_no, '✝️' AS value
UNION ALL SELECT 1, CAST(j + 1 AS INTEGER), title FROM cols
UNION ALL SELECT i + 1, 1, starts_at FROM grid_rows
UNION ALL
SELECT r.i + 1, CAST(c.j + 1 AS INTEGER), CAST(t.total AS VARCHAR)
FROM counts t JOIN cols c ON c.title = t.title JOIN grid_rows r ON r.starts_at = t.starts_at
"""

ENROLMENT_EXTRACT_SQL = "SELECT user_id, seminar_id, seminar_number, enrolled_at FROM enrolments"

ENROLMENT_EXTRACT_RANGES_SQL = """
WITH ends AS (SELECT min(user_id)::HUGEINT AS lo, max(user_id)::HUGEINT AS hi FROM enrolments),
ranges AS (
    SELECT k AS range_no, lo + ((k - 1) * (hi - lo + 1)) // 8 AS from_id, lo + (k * (hi - lo + 1)) // 8 - 1 AS to_id
    FROM ends, range(1, 9) AS r(k)
)
SELECT range_no::INT AS range_no, from_id::BIGINT AS from_id, to_id::BIGINT AS to_id,
       (SELECT count(*) FROM enrolments
        WHERE user_id BETWEEN from_id AND to_id OR (range_no = 1 AND user_id IS NULL)) AS n_rows
FROM ranges
"""

ENROLMENT_TREND_SQL = """
WITH counted AS (
    SELECT seminar_id, CAST(enrolled_at AS DATE) AS day FROM enrolments
    WHERE user_id IS NOT NULL AND seminar_id IN (SELECT id FROM seminars)
      AND seminar_number IN (SELECT seminar_number FROM seminar_numbers)
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counted
    UNION ALL SELECT NULL
),
daily AS (
    SELECT s.id AS seminar_id, s.title, d.day,
           (SELECT count(*) FROM counted c WHERE c.seminar_id = s.id AND c.day IS NOT DISTINCT FROM d.day) AS new_signups
    FROM (SELECT DISTINCT id, title FROM seminars) s CROSS JOIN days d
)
SELECT *, CAST(sum(new_signups) OVER (PARTITION BY seminar_id, title ORDER BY day NULLS LAST) AS BIGINT) AS total_signups
FROM daily
"""
