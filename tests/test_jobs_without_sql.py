"""Jobs whose output has no SQL of its own, checked by rebuilding them from SQL results."""

from __future__ import annotations

import json
import re

from tallygrid.plans import enrolments, occupancy, reminders
from tests.conftest import duck


def letters_to_number(text: str) -> int:
    n = 0
    for ch in text:
        n = n * 26 + (ord(ch) - 64)
    return n


def sql_grid(folder: str, sql: str) -> dict[tuple[int, int], str | None]:
    return {(r, c): v for r, c, v in duck(folder).execute(sql).fetchall()}


def cells_from_blocks(blocks_df) -> dict[tuple[int, int], str | None]:
    cells = {}
    for block in blocks_df.collect():
        m = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d+)", block["a1_range"])
        c0, r0, c1, r1 = letters_to_number(m[1]), int(m[2]), letters_to_number(m[3]), int(m[4])
        assert len(block["cells"]) == r1 - r0 + 1
        for i, row in enumerate(block["cells"]):
            assert len(row) == c1 - c0 + 1
            for j, value in enumerate(row):
                assert (r0 + i, c0 + j) not in cells, "a cell lies in two blocks"
                cells[(r0 + i, c0 + j)] = value
    return cells


def test_enrolment_crosstab_holds_the_long_counts(spark, small, scratch):
    enrolments.enrolment_crosstab(spark, small).write.parquet(f"{scratch}/wide")
    wide = spark.read.parquet(f"{scratch}/wide")
    titles = [f.metadata["label"] for f in wide.schema.fields[1:]]
    assert titles == sorted(titles, key=lambda t: t.encode("utf-8"))
    got = {(r[0], t): r[i + 1] for r in wide.collect() for i, t in enumerate(titles)}
    want = {(s, t): n for _, t, s, n in duck(small).execute(enrolments.ENROLMENT_COUNTS_SQL).fetchall()}
    assert got == want
    assert wide.dtypes[1][1] == "bigint"


def test_occupancy_crosstab_holds_booked_free_and_absent(spark, small):
    wide = occupancy.occupancy_crosstab(spark, small)
    times = wide.columns[1:]
    got = {(r[0], t): r[i + 1] for r in wide.collect() for i, t in enumerate(times)}
    want = {(n, t): o for n, t, o in duck(small).execute(occupancy.OCCUPANCY_ROWS_SQL).fetchall()}
    assert {k: v for k, v in got.items() if v is not None} == want
    assert len(got) == len({n for n, _ in got}) * len(times)


def test_enrolment_blocks_cover_the_grid_exactly_once(spark, small):
    blocks_df = enrolments.enrolment_grid_blocks(spark, small)
    grid = sql_grid(small, enrolments.ENROLMENT_REPORT_SQL)
    assert cells_from_blocks(blocks_df) == grid
    rows, cols = max(r for r, _ in grid), max(c for _, c in grid)
    first = {(b["block_row"], b["block_col"]): b["a1_range"] for b in blocks_df.collect()}[(1, 1)]
    assert first.endswith(f"{rows // 2}") and first.startswith("A1:")
    assert letters_to_number(re.match(r"A1:([A-Z]+)", first)[1]) == cols // 2


def test_occupancy_blocks_are_bounded_and_cover_the_grid(spark, small):
    blocks_df = occupancy.occupancy_grid_blocks(spark, small)
    assert cells_from_blocks(blocks_df) == sql_grid(small, occupancy.OCCUPANCY_REPORT_SQL)
    for block in blocks_df.collect():
        assert len(block["cells"]) <= 1000 and all(len(row) <= 26 for row in block["cells"])


def test_occupancy_grid_rows_follow_the_grid(spark, small):
    grid = sql_grid(small, occupancy.OCCUPANCY_REPORT_SQL)
    width = max(c for _, c in grid)
    got = {r["row_no"]: r["cells"] for r in occupancy.occupancy_grid_rows(spark, small).collect()}
    want = {}
    for (r, c), v in grid.items():
        want.setdefault(r, [None] * width)[c - 1] = v
    assert got == want


def test_seminar_reminders_match_the_payloads(spark, small):
    outbox = reminders.seminar_reminders(spark, small, campaign="test")
    rows = outbox.collect()
    payloads = {
        chat: (text, json.loads(markup))
        for chat, text, markup in duck(small).execute(reminders.REMINDER_PAYLOADS_SQL).fetchall()
    }
    assert len(rows) == len(payloads) == len({r["message_id"] for r in rows})
    for r in rows:
        text, markup = payloads[r["recipient"]]
        assert r["text"] == text and r["campaign"] == "test"
        keyboard = [[{"text": b["text"], "callback_data": b["callback_data"]} for b in row] for row in r["buttons"]]
        assert keyboard == markup["inline_keyboard"]
        assert r["variant"] == ("sign_up" if len(keyboard) == 1 else "starts_soon")
