"""Atomic replaces, sheet loads, ordered exports and the outbox, by round trips."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallygrid.functions.messages import MessageRule, build_messages
from tallygrid.operators.crosstab import GridConflictError
from tallygrid.operators.sizing import bounded_broadcast
from tallygrid.plans.enrolments import enrolment_report
from tallygrid.plans.reminders import SIGN_UP_TEXT, campaign_messages, seminar_reminders, send_campaign
from tallygrid.plans.schedule import load_schedule
from tallygrid.schemas import CELLS, ENROLMENTS, MESSAGES, SCHEDULE, SEMINAR_NUMBERS, SEMINARS, USERS
from tallygrid.sinks import outbox, tables
from tallygrid.sinks.database import swap_statement
from tallygrid.sinks.outbox import deliver_outbox, message_ids, read_outbox, write_outbox
from tallygrid.sinks.tables import (
    MovedVersionError,
    append_grid,
    current_version,
    export_rows,
    overlay_grid,
    read_current,
    replace_grid,
    replace_table,
)
from tallygrid.sources.database import read_sql
from tallygrid.sources.ranges import ranges_of, split_ranges
from tallygrid.sources.sheets import MissingHeaderError, map_headers, read_sheet_export

# A made-up schedule sheet export: headers in another order, an extra column,
# a quoted cell with a comma and a line break, a repeated row and a blank event.
SHEET_CSV = (
    "Ивент,Заметка,День,Время\n"
    '"Opening, hall A",x,1,09:00\n'
    "Lunch,,1,13:00\n"
    "Lunch,,1,13:00\n"
    ',,2,10:00\n'
    '"Two\nlines",,3,007\n'
)


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_schedule_load_binds_by_header_and_copies_text(spark, scratch):
    export = write_text(os.path.join(scratch, "sheet.csv"), SHEET_CSV)
    target = os.path.join(scratch, "schedule")
    replace_table(spark.createDataFrame([("9", "9", "old")], SCHEDULE), target)
    rows = sorted(tuple(r) for r in load_schedule(spark, export, target).collect())
    assert rows == sorted(
        [
            ("1", "09:00", "Opening, hall A"),
            ("1", "13:00", "Lunch"),
            ("1", "13:00", "Lunch"),
            ("2", "10:00", ""),
            ("3", "007", "Two\nlines"),
        ]
    )


def test_schedule_load_without_a_header_keeps_the_table(spark, scratch):
    export = write_text(os.path.join(scratch, "sheet.csv"), "Ивент,День\nLunch,1\n")
    target = os.path.join(scratch, "schedule")
    replace_table(spark.createDataFrame([("9", "9", "old")], SCHEDULE), target)
    with pytest.raises(MissingHeaderError):
        load_schedule(spark, export, target)
    assert [tuple(r) for r in read_current(spark, target, SCHEDULE).collect()] == [("9", "9", "old")]


def test_header_only_export_empties_the_table(spark, scratch):
    export = write_text(os.path.join(scratch, "sheet.csv"), "day,time,event\n")
    target = os.path.join(scratch, "schedule")
    replace_table(spark.createDataFrame([("9", "9", "old")], SCHEDULE), target)
    assert load_schedule(spark, export, target).count() == 0


def test_failed_write_keeps_the_previous_version(spark, scratch):
    target = os.path.join(scratch, "table")
    replace_table(spark.createDataFrame([("1", "2", "kept")], SCHEDULE), target)
    before = current_version(spark, target)
    failing = spark.createDataFrame([("1", "2", "x")], SCHEDULE).withColumn(
        "event", F.raise_error(F.lit("made-up failure during the write"))
    )
    with pytest.raises(Exception):
        replace_table(failing, target, SCHEDULE)
    assert current_version(spark, target) == before
    assert [r["event"] for r in read_current(spark, target, SCHEDULE).collect()] == ["kept"]


# Made-up chat users: NULL, empty, blank and odd seminar texts, and one
# repeated row, which must still give two messages.
USERS_ROWS = [
    (101, None),
    (102, "Art"),
    (103, ""),
    (104, "   "),
    (5_000_000_000, "100% {x}"),
    (106, 'Film "Q"\n'),
    (106, 'Film "Q"\n'),
]


def test_outbox_writes_once_per_message(spark, scratch):
    users = spark.createDataFrame(USERS_ROWS, USERS)
    outbox = os.path.join(scratch, "outbox")
    first = send_campaign(users, outbox, "c1")
    assert first.count() == len(USERS_ROWS)
    assert first.select("message_id").distinct().count() == len(USERS_ROWS)
    texts = {r["recipient"]: r["text"] for r in first.collect()}
    assert texts[101] == SIGN_UP_TEXT
    assert texts[103] == 'Семинар "" начнётся в аудитории None уже менее чем через 15 минут!'
    assert texts[5_000_000_000] == 'Семинар "100% {x}" начнётся в аудитории None уже менее чем через 15 минут!'
    assert send_campaign(users, outbox, "c1").count() == 0
    assert send_campaign(users, outbox, "c2").count() == len(USERS_ROWS)
    assert read_outbox(spark, outbox, "c1").count() == len(USERS_ROWS)


def test_partial_outbox_gets_only_the_missing_messages(spark, scratch):
    users = spark.createDataFrame(USERS_ROWS, USERS)
    outbox = os.path.join(scratch, "outbox")
    write_outbox(campaign_messages(users.filter(F.col("user_id") % 2 == 0), "c"), outbox, "c")
    added = send_campaign(users, outbox, "c")
    assert sorted(r["recipient"] for r in added.collect()) == [101, 103]
    full = {r["message_id"] for r in campaign_messages(users, "c").collect()}
    assert {r["message_id"] for r in read_outbox(spark, outbox, "c").collect()} == full


def test_delivery_sends_each_message_once(spark, scratch):
    users = spark.createDataFrame(USERS_ROWS, USERS)
    outbox, log, sent_dir = (os.path.join(scratch, x) for x in ("outbox", "log", "sent"))
    os.makedirs(sent_dir)
    send_campaign(users, outbox, "c")

    def send(rows):
        for row in rows:
            with open(os.path.join(sent_dir, row["message_id"]), "a", encoding="utf-8") as handle:
                handle.write("x")

    assert deliver_outbox(spark, outbox, log, send, "c") == len(USERS_ROWS)
    assert deliver_outbox(spark, outbox, log, send, "c") == 0
    sent = os.listdir(sent_dir)
    assert len(sent) == len(USERS_ROWS)
    assert all(open(os.path.join(sent_dir, f), encoding="utf-8").read() == "x" for f in sent)


def test_a_refused_recipient_stops_no_other_message(spark, scratch):
    box, log = os.path.join(scratch, "outbox"), os.path.join(scratch, "log")
    buttons = MESSAGES["buttons"].dataType.simpleString()
    rows = spark.range(40).selectExpr("id AS recipient", "'v' AS variant", "'text' AS text", f"CAST(NULL AS {buttons}) AS buttons")
    write_outbox(message_ids(rows, "c"), box, "c")

    def send(messages):
        return [m["message_id"] for m in messages if m["recipient"] != 3]

    assert [deliver_outbox(spark, box, log, send, "c") for _ in range(3)] == [39, 0, 0]
    assert [r["recipient"] for r in outbox.pending_messages(spark, box, log, "c").collect()] == [3]
    tries = outbox.read_delivery_log(spark, log, "c").groupBy("message_id").count()
    assert sorted(r["count"] for r in tries.collect()) == [1] * 39 + [3]


def test_sheet_export_with_byte_order_mark_and_odd_headers(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8-sig") as handle:
        handle.write("День,`odd`.name,Время,Ивент\n2,x,9:15,Talk\n")
    target = os.path.join(scratch, "schedule")
    assert [tuple(r) for r in load_schedule(spark, path, target).collect()] == [("2", "9:15", "Talk")]
    odd = map_headers(read_sheet_export(spark, path), {"x": "`odd`.name"})
    assert [r["x"] for r in odd.collect()] == ["x"]


def test_database_swap_is_one_transaction():
    text = swap_statement("event.schedule", "event.schedule_staging", ["day", "time", "event"])
    assert text == (
        "BEGIN; TRUNCATE event.schedule; INSERT INTO event.schedule (day, time, event) "
        "SELECT day, time, event FROM event.schedule_staging; COMMIT"
    )


def test_sheet_writes_replace_overlay_and_append(spark, scratch):
    sheet = os.path.join(scratch, "sheet")

    def cells(rows):
        return spark.createDataFrame(rows, CELLS)

    def content():
        return {(r["row_no"], r["col_no"]): r["value"] for r in read_current(spark, sheet, CELLS).collect()}

    replace_grid(cells([(r, c, f"a{r}{c}") for r in (1, 2, 3) for c in (1, 2, 3)]), sheet)
    first = current_version(spark, sheet)
    overlay_grid(cells([(1, 1, "x"), (1, 2, None), (2, 1, "y"), (2, 2, "z")]), sheet)
    after_overlay = content()
    assert after_overlay[(1, 2)] is None and after_overlay[(2, 2)] == "z"
    assert after_overlay[(3, 3)] == "a33" and len(after_overlay) == 9
    append_grid(cells([(1, 1, "h"), (2, 1, "i")]), sheet)
    after_append = content()
    assert after_append[(4, 1)] == "h" and after_append[(5, 1)] == "i" and len(after_append) == 11
    replace_grid(cells([(1, 1, "only")]), sheet)
    assert content() == {(1, 1): "only"}
    old = spark.read.schema(CELLS).parquet(os.path.join(sheet, "data", f"version={first}"))
    assert old.count() == 9


def test_many_copies_of_one_message_keep_distinct_stable_ids(spark, monkeypatch):
    monkeypatch.setattr(outbox, "COPIES_PER_SLICE", 7)
    # Made-up recipients: one message repeated 50 times (a hot group) and one single one.
    users = spark.createDataFrame([(1, "Art")] * 50 + [(2, None)], USERS)
    ids = campaign_messages(users, "hot")
    rows = ids.collect()
    assert len(rows) == 51 and len({r["message_id"] for r in rows}) == 51
    assert {r["message_id"] for r in campaign_messages(users.repartition(5), "hot").collect()} == {
        r["message_id"] for r in rows
    }


def test_message_rules_apply_in_order(spark):
    # Made-up recipients and texts for the rule order.
    df = spark.createDataFrame([(1, 5), (2, 50), (3, None)], "who long, n int")
    rules = [
        MessageRule("big", F.col("n") > 10, "Big {n}!", [[("ok", "ok")]]),
        MessageRule("small", F.col("n").isNotNull(), "Small {n}", [[("a", "a")], [("b", "b")]]),
    ]
    got = {r["recipient"]: (r["variant"], r["text"], len(r["buttons"] or [])) for r in build_messages(df, "who", rules).collect()}
    assert got == {1: ("small", "Small 5", 2), 2: ("big", "Big 50!", 1), 3: (None, None, 0)}


def test_read_sql_on_the_catalog(spark, small):
    spark.read.parquet(os.path.join(small, "seminars.parquet")).createOrReplaceTempView("seminars_view")
    assert read_sql(spark, None, "seminars_view").count() == 40
    assert read_sql(spark, None, "SELECT count(*) AS n FROM seminars_view").first()["n"] == 40


def test_failed_refresh_keeps_the_previous_grid(spark, scratch):
    def tables(folder, seminars):
        # Made-up seminars, one slot and two sign-ups.
        spark.createDataFrame(seminars, SEMINARS).write.parquet(os.path.join(folder, "seminars.parquet"))
        spark.createDataFrame([(1, dt.datetime(2026, 7, 17, 10))], SEMINAR_NUMBERS).write.parquet(
            os.path.join(folder, "seminar_numbers.parquet")
        )
        spark.createDataFrame([(7, 1, 1, None), (8, 2, 1, None)], ENROLMENTS).write.parquet(
            os.path.join(folder, "enrolments.parquet")
        )
        return folder

    good = tables(os.path.join(scratch, "good"), [(1, "Art"), (2, "Yoga")])
    bad = tables(os.path.join(scratch, "bad"), [(1, "Art"), (2, "Art")])
    sheet = os.path.join(scratch, "sheet")
    before = sorted(tuple(r) for r in enrolment_report(spark, good, target=sheet).collect())
    with pytest.raises(GridConflictError):
        enrolment_report(spark, bad, target=sheet)
    assert sorted(tuple(r) for r in read_current(spark, sheet, CELLS).collect()) == before
    assert ("2026-07-17 10:00:00" in {r[2] for r in before}) and len(before) == 6


def test_exported_labels_survive_a_csv_reader(spark, scratch):
    labels = ["Art ", " Art", 'a "quoted", one', "plain"]
    cells = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(labels)], "row_no long, col_no int, value string")
    export_rows(cells, f"{scratch}/grid")
    lines = [row for part in sorted(Path(scratch, "grid").glob("*.csv")) for row in csv.reader(part.open(newline="", encoding="utf-8"))]
    assert lines == [labels]


def test_exports_with_other_column_orders_load_by_name(spark, scratch):
    Path(scratch, "a.csv").write_text("day,time,event\n1,10:00,Tea\n", encoding="utf-8")
    Path(scratch, "b.csv").write_text("event,day,time\nLunch,2,13:00\n", encoding="utf-8")
    rows = read_sheet_export(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"]).collect()
    assert {(r.day, r.time, r.event) for r in rows} == {("1", "10:00", "Tea"), ("2", "13:00", "Lunch")}


def test_messages_with_other_buttons_have_other_ids(spark):
    rows = [(1, "v", "text", "a"), (1, "v", "text", "b")]
    messages = spark.createDataFrame(rows, "recipient long, variant string, text string, buttons string")
    assert message_ids(messages, "c").select("message_id").distinct().count() == 2
    with pytest.raises(ValueError):
        message_ids(messages, "")


def test_queries_may_end_in_a_semicolon_or_begin_with_a_common_table(spark):
    assert read_sql(spark, None, "SELECT 1 AS x;").first().x == 1
    assert read_sql(spark, None, "WITH t AS (SELECT 2 AS x) SELECT x FROM t").first().x == 2


def test_an_update_of_a_sheet_that_moved_is_refused(spark, scratch, monkeypatch):
    sheet = os.path.join(scratch, "sheet")

    def cells(rows):
        return spark.createDataFrame(rows, CELLS)

    replace_grid(cells([(1, 1, "a"), (1, 2, "b")]), sheet)
    plain = tables.overlay

    def while_another_writes(old, new, dims):
        monkeypatch.setattr(tables, "overlay", plain)
        overlay_grid(cells([(1, 1, "other")]), sheet)
        return plain(old, new, dims)

    monkeypatch.setattr(tables, "overlay", while_another_writes)
    with pytest.raises(MovedVersionError):
        overlay_grid(cells([(1, 1, "mine")]), sheet)
    assert {(r.col_no, r.value) for r in read_current(spark, sheet, CELLS).collect()} == {(1, "other"), (2, "b")}
    overlay_grid(cells([(1, 1, "mine")]), sheet)
    assert {(r.col_no, r.value) for r in read_current(spark, sheet, CELLS).collect()} == {(1, "mine"), (2, "b")}


def test_a_sender_that_fails_halfway_repeats_no_accepted_message(spark, scratch):
    box, log, sent_dir = (os.path.join(scratch, x) for x in ("outbox", "log", "sent"))
    os.makedirs(sent_dir)
    buttons = MESSAGES["buttons"].dataType.simpleString()
    rows = spark.range(40).selectExpr("id AS recipient", "'v' AS variant", "'text' AS text", f"CAST(NULL AS {buttons}) AS buttons")
    write_outbox(message_ids(rows.coalesce(1), "c"), box, "c")

    def send(messages):
        for n, message in enumerate(messages):
            if n == 5:
                raise ConnectionError("made-up failure of the messaging service")
            with open(os.path.join(sent_dir, message["message_id"]), "a", encoding="utf-8") as handle:
                handle.write("x")
            yield message["message_id"]

    delivered = 0
    while delivered < 40:
        now = deliver_outbox(spark, box, log, send, "c")
        assert now > 0
        delivered += now
        assert outbox.pending_messages(spark, box, log, "c").count() == 40 - delivered
    assert [open(os.path.join(sent_dir, f), encoding="utf-8").read() for f in os.listdir(sent_dir)] == ["x"] * 40


def test_reminders_are_delivered_once(spark, small, scratch):
    first = seminar_reminders(spark, small, target=scratch).count()
    assert outbox.pending_messages(spark, f"{scratch}/outbox", f"{scratch}/deliveries").count() == 0
    assert seminar_reminders(spark, small, target=scratch).count() == first
    assert outbox.read_delivery_log(spark, f"{scratch}/deliveries").count() == first


def test_ranges_read_every_row_once(spark):
    day = dt.datetime(2026, 7, 17)
    cases = [
        ("v long", [(5,), (5,), (None,), (9,), (-4,), (2**62,)]),
        ("v long", [(7,), (None,)]),
        ("v long", [(None,), (None,)]),
        ("v timestamp_ntz", [(day,), (None,), (day + dt.timedelta(microseconds=3),), (day + dt.timedelta(days=3),)]),
        ("v date", [(day.date(),), (None,), (dt.date(2026, 8, 1),)]),
    ]
    for schema, rows in cases:
        df = spark.createDataFrame(rows, schema)
        ranges = ranges_of(df, "v", 8)
        read = [[r[0] for r in df.where(part.condition).collect()] for part in ranges]
        assert sorted(map(str, sum(read, []))) == sorted(str(r[0]) for r in rows)
        assert read[0].count(None) == sum(r[0] is None for r in rows)
        for part, values in zip(ranges, read, strict=True):
            assert all(part.first <= v <= part.last for v in values if v is not None)
    assert [r.condition for r in split_ranges("id", 0, 9, 2)] == ["(id < 5 OR id IS NULL)", "id >= 5"]


def test_a_table_whose_name_begins_like_a_query_is_a_table(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("withdrawals")
    assert read_sql(spark, None, "withdrawals").count() == 1


def test_new_campaigns_are_delivered_without_comparing_messages(spark, scratch, capsys):
    box, log = os.path.join(scratch, "box"), os.path.join(scratch, "log")
    send_campaign(spark.createDataFrame([(1, None)], USERS), box, "c")
    outbox.pending_messages(spark, box, log, "c").explain()
    assert "Join" not in capsys.readouterr().out
    assert deliver_outbox(spark, box, log, lambda rows: None, "c") == 1
    assert outbox.pending_messages(spark, box, log, "c").isEmpty()


def test_tables_of_many_megabytes_are_not_broadcast(spark):
    names = spark.range(1)
    assert bounded_broadcast(names, 16 << 20) is names
    assert bounded_broadcast(names, 1 << 20) is not names
