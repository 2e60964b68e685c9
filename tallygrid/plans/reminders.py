"""Seminar reminders: one message per chat user through an idempotent outbox.

Users without a seminar get a sign-up nudge; users with one (an empty or blank
string counts as a seminar) get a starts-soon note naming it verbatim. No user
is skipped. Messages are rendered with column expressions, written to the
outbox first and delivered from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallygrid.config import run_folder
from tallygrid.functions.messages import MessageRule, build_messages
from tallygrid.operators.sizing import bounded_broadcast
from tallygrid.schemas import USERS
from tallygrid.sinks.outbox import deliver_outbox, log_messages, message_ids, read_outbox, write_outbox
from tallygrid.sinks.tables import read_current, replace_table
from tallygrid.sources.tables import read_table

# Message texts and button labels the chat users receive, in Russian as sent:
# the sign-up nudge, the starts-soon note (the room is the literal word None),
# and the labels of the "seminars" and "back to menu" buttons.
SIGN_UP_TEXT = "До семинаров осталось меньше 15 минут. Самое время записаться!"
STARTS_SOON_TEMPLATE = 'Семинар "{seminar}" начнётся в аудитории None уже менее чем через 15 минут!'
SEMINARS_BUTTON = ("Семинары", "seminar_registration")
MENU_BUTTON = ("В меню", "menu")

SIGN_UP_BUTTONS = [[MENU_BUTTON]]
STARTS_SOON_BUTTONS = [[SEMINARS_BUTTON], [MENU_BUTTON]]

DEFAULT_CAMPAIGN = "seminar_reminders"

# Reminders name the seminars that begin within this time, as their texts say.
NOTICE = dt.timedelta(minutes=15)

# Default moment at which users' seminars are refreshed, ten minutes before a slot begins.
DEFAULT_NOW = dt.datetime(2026, 7, 18, 13, 50)


def reminder_rules() -> list[MessageRule]:
    """The campaign's rules, in order.

    A starts-soon note goes to users with a seminar (an empty or blank string
    counts), otherwise a sign-up nudge. The seminar is tested for NULL first
    because ``concat`` would turn a NULL into a NULL text.
    """
    return [
        MessageRule("starts_soon", F.col("seminar").isNotNull(), STARTS_SOON_TEMPLATE, STARTS_SOON_BUTTONS),
        MessageRule("sign_up", None, SIGN_UP_TEXT, SIGN_UP_BUTTONS),
    ]


def render_reminders(users: DataFrame) -> DataFrame:
    """One message per users row: recipient, variant, text, buttons."""
    return build_messages(users, "user_id", reminder_rules())


def campaign_messages(users: DataFrame, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """The campaign's messages with their stable ids, ready for the outbox."""
    return message_ids(render_reminders(users), campaign)


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def reminder_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each reminder as the chat API receives it: chat_id, text, reply_markup JSON."""
    messages = render_reminders(_users(spark, folder))
    markup = F.to_json(F.struct(F.col("buttons").alias("inline_keyboard")))
    return messages.select(F.col("recipient").alias("chat_id"), "text", markup.alias("reply_markup"))


def reminder_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many reminders of each variant a campaign sends; both variants always listed."""
    users = _users(spark, folder)
    counts = users.agg(
        F.count_if(F.col("seminar").isNull()).alias("sign_up"),
        F.count_if(F.col("seminar").isNotNull()).alias("starts_soon"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("sign_up").alias("variant"), F.col("sign_up").cast("long").alias("messages")),
                F.struct(F.lit("starts_soon").alias("variant"), F.col("starts_soon").cast("long").alias("messages")),
            )
        ).alias("v")
    ).select("v.variant", "v.messages")


def reminder_seminar_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose seminar text names no seminar title exactly.

    Their starts-soon note names a seminar that the sign-up sheet does not
    show. ``near_title`` is the title that equals the text after trimming
    blanks and folding case (the smallest by code point when several do), or
    NULL when none does; Unicode forms are not normalised, so a title typed
    with a decomposed letter has no near title. Users without a seminar are
    not listed. Titles are a small dimension, broadcast after a count.
    """
    users = _users(spark, folder).filter(F.col("seminar").isNotNull())
    seminars = read_table(spark, folder, "seminars").filter(F.col("title").isNotNull())
    titles = bounded_broadcast(seminars.select(F.col("title").alias("_tg_title")).distinct())
    folded = seminars.groupBy(F.lower(F.trim("title")).alias("_tg_key")).agg(F.min("title").alias("near_title"))
    folded = bounded_broadcast(folded)
    unknown = users.join(titles, users["seminar"] == titles["_tg_title"], "left_anti")
    return unknown.join(folded, F.lower(F.trim("seminar")) == F.col("_tg_key"), "left").select(
        "user_id", "seminar", "near_title"
    )


def send_campaign(users: DataFrame, outbox: str, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """Write the campaign to the outbox at ``outbox``, adding only missing messages.

    Returns the rows added by this call; a rerun over the same users adds none.
    Deliver them with ``sinks.deliver_outbox``.
    """
    return write_outbox(campaign_messages(users, campaign), outbox, campaign)


def seminar_reminders(
    spark: SparkSession,
    folder: str,
    campaign: str = DEFAULT_CAMPAIGN,
    target: str | None = None,
    send: Callable[[Iterable[Row]], Iterable[str] | None] = log_messages,
    users_table: str | None = None,
) -> DataFrame:
    """Run the reminder campaign: write its messages to the outbox, then deliver them from there.

    ``target`` holds the outbox and the delivery log. ``send`` is the messaging client, called on
    executors (see ``sinks.deliver_outbox``); by default messages only go to the executors' logs.
    A rerun adds no message and tries again only those that were not accepted. ``users_table`` names
    a users table that ``user_seminar_refresh`` keeps; by default users come from ``folder``.
    Returns the campaign's outbox rows.
    """
    base = target or run_folder(spark, "seminar_reminders")
    outbox, log = f"{base}/outbox", f"{base}/deliveries"
    users = read_current(spark, users_table, USERS) if users_table else _users(spark, folder)
    send_campaign(users, outbox, campaign)
    deliver_outbox(spark, outbox, log, send, campaign)
    return read_outbox(spark, outbox, campaign).drop("batch_id")


def user_seminar_refresh(
    spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW, target: str | None = None
) -> DataFrame:
    """Set every user's seminar to the one they are signed up for in a slot that begins soon.

    A slot counts if it begins after ``now`` by less than ``NOTICE``. Of several sign-ups the latest
    wins, those without a time losing to all others, and then the greater seminar id. Users
    without one get NULL. The users table at ``target`` is replaced in one step;
    ``seminar_reminders`` reads it from there.
    """
    now_, until = (F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m in (now, now + NOTICE))
    slots = read_table(spark, folder, "seminar_numbers").where((F.col("starts_at") > now_) & (F.col("starts_at") < until))
    titles = read_table(spark, folder, "seminars").where("title is not null").groupBy(F.col("id").alias("seminar_id")).agg(F.min("title").alias("seminar"))
    titles = bounded_broadcast(titles)
    due = read_table(spark, folder, "enrolments").where("user_id is not null")
    due = due.join(bounded_broadcast(slots.select("seminar_number").distinct()), "seminar_number", "left_semi")
    # Structs compare field by field, nulls first, so the greatest one is the latest sign-up.
    latest = due.join(titles, "seminar_id").groupBy("user_id").agg(F.max(F.struct("enrolled_at", "seminar_id", "seminar")).alias("latest"))
    users = _users(spark, folder).select("user_id").join(latest, "user_id", "left").select("user_id", F.col("latest.seminar").alias("seminar"))
    return replace_table(users, target or f"{run_folder(spark, 'user_seminar_refresh')}/users", USERS)


# Reference SQL (DuckDB, over views named like the tables) stating what the
# jobs above return; the tests compare each job with its text.

REMINDER_PAYLOADS_SQL = """
SELECT user_id AS chat_id,
       CASE WHEN seminar IS NULL
            THEN 'До семинаров осталось меньше 15 минут. Самое время записаться!'
            ELSE 'Семинар "' || seminar || '" начнётся в аудитории None уже менее чем через 15 минут!'
       END AS text,
       CASE WHEN seminar IS NULL
            THEN '{"inline_keyboard":[[{"text":"В меню","callback_data":"menu"}]]}'
            ELSE '{"inline_keyboard":[[{"text":"Семинары","callback_data":"seminar_registration"}],'
                 || '[{"text":"В меню","callback_data":"menu"}]]}'
       END AS reply_markup
FROM users
"""

REMINDER_VARIANT_COUNTS_SQL = """
SELECT 'sign_up' AS variant, count(*) FILTER (WHERE seminar IS NULL) AS messages FROM users
UNION ALL
SELECT 'starts_soon', count(*) FILTER (WHERE seminar IS NOT NULL) FROM users
"""

REMINDER_SEMINAR_MISMATCHES_SQL = """
WITH folded AS (
    SELECT lower(trim(title)) AS k, min(title) AS near_title FROM seminars
    WHERE title IS NOT NULL GROUP BY 1
)
SELECT u.user_id, u.seminar, f.near_title
FROM users u LEFT JOIN folded f ON lower(trim(u.seminar)) = f.k
WHERE u.seminar IS NOT NULL
  AND u.seminar NOT IN (SELECT title FROM seminars WHERE title IS NOT NULL)
"""

USER_SEMINAR_REFRESH_SQL = """
WITH due AS (
    SELECT e.user_id, s.title,
           row_number() OVER (PARTITION BY e.user_id ORDER BY e.enrolled_at DESC NULLS LAST, s.id DESC) AS rn
    FROM enrolments e JOIN seminars s ON e.seminar_id = s.id AND s.title IS NOT NULL
    JOIN seminar_numbers n ON e.seminar_number = n.seminar_number
    WHERE n.starts_at > TIMESTAMP '2026-07-18 13:50:00' AND n.starts_at < TIMESTAMP '2026-07-18 14:05:00'
)
SELECT u.user_id, d.title AS seminar FROM users u LEFT JOIN due d ON u.user_id = d.user_id AND d.rn = 1
"""
