"""What each attendee takes part in: personal plans, and commitments that clash.

Attendees commit to seminars (``enrolments``) and to counselling appointments
(``counseling``). Sign-ups repeat, and a few attendees have very many of them, so both
kinds are reduced to distinct commitments before they are grouped by attendee. A group
then holds at most one entry per seminar slot and counselling slot, however often someone
signed up. Both steps run where one exchange has brought an attendee's rows together, in
tasks whose number follows that of the rows, so a task's memory stays the same as tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.operators.lineage import written
from tallygrid.operators.sizing import bounded_broadcast, spread
from tallygrid.sources.tables import read_table

# Seminars suggested to a user at most.
SUGGESTIONS = 3


def _seminar_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, starts_at, seminar_id, title) of sign-ups for known seminars and slots, repeats included."""
    signups = read_table(spark, folder, "enrolments").where("user_id is not null")
    seminars = bounded_broadcast(read_table(spark, folder, "seminars").select(F.col("id").alias("seminar_id"), "title"))
    slots = bounded_broadcast(read_table(spark, folder, "seminar_numbers"))
    return signups.join(slots, "seminar_number").join(seminars, "seminar_id").select("user_id", "starts_at", "seminar_id", "title")


def _appointments(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, starts_at, counselor_id, name) of booked slots with known counsellors."""
    booked = read_table(spark, folder, "counseling").where("user_id is not null")
    counselors = bounded_broadcast(read_table(spark, folder, "counselors").select(F.col("id").alias("counselor_id"), "name"))
    return booked.join(counselors, "counselor_id").select("user_id", F.col("time").alias("starts_at"), "counselor_id", "name")


def _commitments(spark: SparkSession, folder: str) -> int:
    """Number of sign-ups and counselling slots."""
    return sum(read_table(spark, folder, name).count() for name in ("enrolments", "counseling"))


def attendee_agenda(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat user's plan: seminars and appointments as one list in time order.

    Items ascend by start, kind and title (by code point), nulls last; equal items appear
    once. A user who takes part in nothing has an empty list.
    """
    seminars = _seminar_commitments(spark, folder).select("user_id", "starts_at", F.lit("seminar").alias("kind"), "title")
    appointments = _appointments(spark, folder).select("user_id", "starts_at", F.lit("counseling").alias("kind"), F.col("name").alias("title"))
    # Spark sorts nulls first, so each field that may be null follows a flag that says so.
    item = F.struct(F.col("starts_at").isNull().alias("undated"), "starts_at", "kind", F.col("title").isNull().alias("untitled"), "title")
    items = spread(seminars.union(appointments), _commitments(spark, folder), "user_id").distinct()
    plans = items.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    agenda = F.transform("items", lambda i: F.struct(i["starts_at"].alias("starts_at"), i["kind"].alias("kind"), i["title"].alias("title")))
    empty = F.array().cast("array<struct<starts_at: timestamp_ntz, kind: string, title: string>>")
    users = read_table(spark, folder, "users").select("user_id")
    return users.join(plans, "user_id", "left").select("user_id", F.coalesce(agenda, empty).alias("agenda"))


def attendee_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Attendees committed to two or more things that start at the same moment.

    A seminar signed up for repeatedly, or under two slot numbers with one start, is one
    commitment. Durations play no part.
    """
    nothing = F.lit(None).cast("long")
    seminars = _seminar_commitments(spark, folder).select("user_id", "starts_at", "seminar_id", nothing.alias("counselor_id"))
    appointments = _appointments(spark, folder).select("user_id", "starts_at", nothing, "counselor_id")
    dated = seminars.union(appointments).where("starts_at is not null")
    return (
        spread(dated, _commitments(spark, folder), "user_id", "starts_at")
        .distinct()
        .groupBy("user_id", "starts_at")
        .agg(F.sort_array(F.collect_list("seminar_id")).alias("seminar_ids"), F.sort_array(F.collect_list("counselor_id")).alias("counselor_ids"))
        .where(F.size("seminar_ids") + F.size("counselor_ids") >= 2)
    )


def seminar_suggestions(spark: SparkSession, folder: str, most: int = SUGGESTIONS) -> DataFrame:
    """Up to ``most`` further seminars for each user, by what others with the same choices chose.

    A seminar scores, for each seminar of the user's, the number of users who chose both. For
    users who chose none it scores the number of users who chose it. Ties go to the smaller id.
    Users with equal choices get equal suggestions, so these are worked out once per set of
    choices; a set holds each seminar at most once, however often someone signed up.
    """
    seminars = read_table(spark, folder, "seminars").select(F.col("id").alias("seminar_id"), "title").distinct()
    known = bounded_broadcast(seminars.select("seminar_id").distinct())
    signups = read_table(spark, folder, "enrolments").where("user_id is not null").select("user_id", "seminar_id").distinct()
    chosen = signups.join(known, "seminar_id", "left_semi").groupBy("user_id").agg(F.sort_array(F.collect_list("seminar_id")).alias("chosen"))
    chosen = written(chosen, "chosen_seminars")
    sets = written(chosen.groupBy("chosen").agg(F.count(F.lit(1)).alias("n")), "sets_of_choices")

    pairs = sets.select("chosen", "n", F.explode("chosen").alias("seminar_id")).select("seminar_id", F.explode("chosen").alias("other"), "n")
    both = written(pairs.groupBy("seminar_id", "other").agg(F.sum("n").alias("both")), "seminar_pairs")
    scores = sets.select("chosen", F.explode("chosen").alias("other")).join(bounded_broadcast(both), "other")
    scores = scores.where(~F.array_contains("chosen", F.col("seminar_id"))).groupBy("chosen", "seminar_id").agg(F.sum("both").alias("score"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("rank"), "seminar_id")))
    best = scores.groupBy("chosen").agg(F.slice(ranked, 1, most).alias("best"))
    top = both.where("seminar_id = other").orderBy(F.desc("both"), "seminar_id").limit(most).collect()
    popular = F.array(*[F.struct(F.lit(-r["both"]), F.lit(r["seminar_id"])) for r in top]).cast("array<struct<rank: long, seminar_id: long>>")

    own = chosen.join(best, "chosen", "left").select("user_id", F.lit(True).alias("chose"), "best")
    users = read_table(spark, folder, "users").select("user_id").join(own, "user_id", "left")
    listed = users.select("user_id", F.posexplode(F.when(F.col("chose"), F.col("best")).otherwise(popular)).alias("at", "item"))
    listed = listed.select("user_id", (F.col("at") + 1).alias("place"), F.col("item.seminar_id").alias("seminar_id"), (-F.col("item.rank")).alias("score"))
    return listed.join(bounded_broadcast(seminars), "seminar_id").select("user_id", "place", "seminar_id", "title", "score")


# Reference SQL (DuckDB, over views named like the tables) stating what the
# jobs above return; the tests compare each job with its text.

ATTENDEE_AGENDA_SQL = """
WITH items AS (
    SELECT e.user_id, n.starts_at, 'seminar' AS kind, s.title
    FROM enrolments e JOIN seminars s ON e.seminar_id = s.id JOIN seminar_numbers n USING (seminar_number)
    UNION
    SELECT c.user_id, c.time, 'counseling', k.name FROM counseling c JOIN counselors k ON c.counselor_id = k.id
),
plans AS (
    SELECT user_id, list({'starts_at': starts_at, 'kind': kind, 'title': title}
                         ORDER BY starts_at NULLS LAST, kind, title COLLATE "binary" NULLS LAST) AS agenda
    FROM items GROUP BY user_id
)
SELECT u.user_id, coalesce(p.agenda, []) AS agenda FROM users u LEFT JOIN plans p ON u.user_id = p.user_id
"""

ATTENDEE_CLASHES_SQL = """
WITH seminar AS (
    SELECT e.user_id, n.starts_at, list(DISTINCT s.id ORDER BY s.id) AS ids
    FROM enrolments e JOIN seminars s ON e.seminar_id = s.id JOIN seminar_numbers n USING (seminar_number)
    WHERE e.user_id IS NOT NULL AND n.starts_at IS NOT NULL GROUP BY ALL
),
appointment AS (
    SELECT c.user_id, c.time AS starts_at, list(DISTINCT k.id ORDER BY k.id) AS ids
    FROM counseling c JOIN counselors k ON c.counselor_id = k.id WHERE c.user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, starts_at, coalesce(s.ids, []) AS seminar_ids, coalesce(a.ids, []) AS counselor_ids
FROM seminar s FULL JOIN appointment a USING (user_id, starts_at)
WHERE len(coalesce(s.ids, [])) + len(coalesce(a.ids, [])) >= 2
"""

SEMINAR_SUGGESTIONS_SQL = """
WITH chosen AS (
    SELECT DISTINCT user_id, seminar_id FROM enrolments
    WHERE user_id IS NOT NULL AND seminar_id IN (SELECT id FROM seminars)
),
pairs AS (
    SELECT a.seminar_id, b.seminar_id AS other, count(*) AS n FROM chosen a JOIN chosen b USING (user_id) GROUP BY ALL
),
scores AS (
    SELECT c.user_id, p.seminar_id, CAST(sum(p.n) AS BIGINT) AS score
    FROM chosen c JOIN pairs p ON p.other = c.seminar_id ANTI JOIN chosen o ON o.user_id = c.user_id AND o.seminar_id = p.seminar_id
    GROUP BY ALL
    UNION ALL
    SELECT u.user_id, p.seminar_id, p.n
    FROM (SELECT DISTINCT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM chosen)) u JOIN pairs p ON p.seminar_id = p.other
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, seminar_id) AS place FROM scores)
SELECT u.user_id, CAST(r.place AS INTEGER) AS place, s.id AS seminar_id, s.title, r.score
FROM users u JOIN ranked r ON u.user_id = r.user_id AND r.place <= 3
JOIN (SELECT DISTINCT id, title FROM seminars) s ON s.id = r.seminar_id
"""
