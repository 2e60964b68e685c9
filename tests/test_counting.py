"""Counting, numbering and change-log operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.operators.changelog import dedup_changes, latest_state
from tallygrid.operators.crosstab import count_pairs, product
from tallygrid.config import ROWS_PER_RANGE_KEY
from tallygrid.operators.numbering import number_rows
from tallygrid.plans.enrolments import counts_of
from tallygrid.schemas import BOOKING_CHANGES, ENROLMENTS, SEMINAR_NUMBERS, SEMINARS


def test_rows_are_numbered_across_ranges(spark):
    rng = random.Random(7)
    data = [(rng.choice(["b", "a", "c", None]), rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(data, "k string, v int").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("v")]
    expected = sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    for size in ("1000000", "70"):
        spark.conf.set(ROWS_PER_RANGE_KEY, size)
        numbered, n = number_rows(df, order)
        spark.conf.unset(ROWS_PER_RANGE_KEY)
        got = sorted(((r["pos"], r["k"], r["v"]) for r in numbered.collect()))
        assert n == len(data)
        assert [p for p, _, _ in got] == list(range(1, len(data) + 1))
        assert [(k, v) for _, k, v in got] == expected


def test_product_pairs_every_row(spark):
    left = spark.createDataFrame([(i,) for i in range(7)], "a int")
    right = spark.createDataFrame([("x",), ("y",), ("x",)], "b string")
    got = Counter(tuple(r) for r in product(left, right).collect())
    assert got == Counter((a, b) for a in range(7) for b in ["x", "y", "x"])
    empty = spark.createDataFrame([], "b string")
    assert product(left, empty).count() == 0


def test_count_pairs_keeps_null_keys(spark):
    fact = spark.createDataFrame(
        [(1, 1, 10), (1, 1, None), (None, 1, 11), (None, 1, None), (2, None, 12)], "a long, b int, u long"
    )
    got = {(r["a"], r["b"]): (r["total"], r["n_rows"]) for r in count_pairs(fact, ["a", "b"], "u").collect()}
    assert got == {(1, 1): (1, 2), (None, 1): (1, 2), (2, None): (1, 1)}


def _brute_counts(seminars, slots, enrolments):
    label = {n: (None if t is None else t.strftime("%Y-%m-%d %H:%M:%S")) for n, t in slots}
    labels = set(label.values())
    out = Counter()
    for sid, title in set(seminars):
        for lab in labels:
            out[(sid, title, lab)] += 0
    for user, sid, num, _ in enrolments:
        if user is None or num not in label:
            continue
        for s, title in set(seminars):
            if s == sid:
                out[(s, title, label[num])] += 1
    return dict(out)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.integers(1, 5), st.one_of(st.none(), st.integers(1, 4))), max_size=40),
    st.lists(st.sampled_from(["A", "B", "C", "D", "E"]), min_size=5, max_size=5),
)
def test_dense_counts_equal_join_then_count(spark, rows, titles):
    seminars = [(i + 1, titles[i]) for i in range(4)]
    base = dt.datetime(2026, 7, 17, 10)
    slots = [(1, base), (2, base + dt.timedelta(hours=2)), (3, base + dt.timedelta(hours=2)), (4, None)]
    enrolments = [(u, s, n, None) for u, s, n in rows]
    sem = spark.createDataFrame(seminars, SEMINARS)
    slt = spark.createDataFrame(slots, SEMINAR_NUMBERS)
    enr = spark.createDataFrame(enrolments, ENROLMENTS)
    got = {(r[0], r[1], r[2]): r[3] for r in counts_of(sem, slt, enr).collect()}
    assert got == _brute_counts(seminars, slots, enrolments)


def test_latest_state_orders_by_time_then_change_id(spark):
    t = dt.datetime(2026, 7, 17, 9)
    early, late = dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 7, 2, 8)
    changes = spark.createDataFrame(
        [
            (1, 7, t, 100, early),
            (3, 7, t, None, late),
            (2, 7, t, 200, late),
            (3, 7, t, None, late),
            (4, 8, t, 300, late),
        ],
        BOOKING_CHANGES,
    )
    state = {(r["counselor_id"]): tuple(r)[2:] for r in latest_state(changes).collect()}
    assert state == {7: (None, False, 3, late), 8: (300, True, 4, late)}
    as_of = {r["counselor_id"]: tuple(r)[2:] for r in latest_state(changes, cutoff=dt.datetime(2026, 7, 1, 12)).collect()}
    assert as_of == {7: (100, True, 1, early)}
    assert dedup_changes(changes).count() == 4


def test_cutoff_does_not_depend_on_the_session_zone(spark):
    t = dt.datetime(2026, 7, 17, 9)
    changes = spark.createDataFrame(
        [(1, 7, t, 100, dt.datetime(2026, 7, 9, 23, 30)), (2, 7, t, None, dt.datetime(2026, 7, 10, 0, 30))],
        BOOKING_CHANGES,
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            (row,) = latest_state(changes, cutoff=dt.datetime(2026, 7, 10)).collect()
            assert row["last_change_id"] == 1, session_zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
