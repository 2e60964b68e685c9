"""Grid operators on small frames built in the tests, against hand-worked and brute-force results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallygrid.functions.addresses import column_letters, range_address
from tallygrid.operators.crosstab import GridConflictError, strict_pivot
from tallygrid.plans.enrolments import counts_of, report_grid_of
from tallygrid.plans.occupancy import grid_of
from tallygrid.schemas import CELLS, COUNSELORS, ENROLMENTS, SEMINARS

CORNER = "✝️"


def letters(n: int) -> str:
    out = ""
    while n > 0:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def grid_dict(cells) -> dict[tuple[int, int], str | None]:
    return {(r["row_no"], r["col_no"]): r["value"] for r in cells.collect()}


def as_table(cells) -> list[list[str | None]]:
    d = grid_dict(cells)
    rows = max(r for r, _ in d)
    cols = max(c for _, c in d)
    assert len(d) == rows * cols, "grid is not a dense rectangle"
    return [[d[(r, c)] for c in range(1, cols + 1)] for r in range(1, rows + 1)]


def rect(spark, rows: int, cols: int, tag: str = "v"):
    data = [(r, c, f"{tag}{r}.{c}") for r in range(1, rows + 1) for c in range(1, cols + 1)]
    return spark.createDataFrame(data, CELLS)


def test_column_letters_match_bijective_base_26(spark):
    numbers = list(range(1, 1500)) + [18277, 18278, 18279, 475254, 475255, 12356630, 12356631]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    got = {r["n"]: r["l"] for r in df.select("n", column_letters("n").alias("l")).collect()}
    assert got == {n: letters(n) for n in numbers}
    assert got[26] == "Z" and got[27] == "AA" and got[703] == "AAA"


def test_range_address(spark):
    row = spark.range(1).select(range_address(F.lit(1), F.lit(14), F.lit(2), F.lit(27)).alias("a")).first()
    assert row["a"] == "N1:AA2"


# Made-up seminars, slots and sign-ups for the sign-up grid: a repeated
# enrolment, a NULL user, unknown and NULL keys, an empty seminar, two slots
# sharing a start time and a dot in a title.
SEMINAR_ROWS = [(1, "Yoga"), (2, "Art"), (3, "St. Paul")]
SLOT_ROWS = [(1, "2026-07-17 10:00:00"), (2, "2026-07-17 14:00:00"), (3, "2026-07-17 14:00:00")]
ENROLMENT_ROWS = [
    (101, 1, 1),
    (101, 1, 1),
    (102, 1, 2),
    (103, 1, 3),
    (104, 2, 1),
    (None, 2, 2),
    (105, 99, 1),
    (106, 2, None),
]


def enrolment_frames(spark, seminars=SEMINAR_ROWS, enrolments=ENROLMENT_ROWS):
    sem = spark.createDataFrame(seminars, SEMINARS)
    slots = spark.createDataFrame(SLOT_ROWS, "seminar_number int, starts_at string").select(
        "seminar_number", F.col("starts_at").cast("timestamp_ntz").alias("starts_at")
    )
    enr = spark.createDataFrame(
        [(u, s, n, None) for u, s, n in enrolments], ENROLMENTS
    )
    return sem, slots, enr


def test_enrolment_grid_small_case(spark):
    sem, slots, enr = enrolment_frames(spark)
    cells, dims = report_grid_of(counts_of(sem, slots, enr))
    assert dims == (3, 4)
    assert as_table(cells) == [
        [CORNER, "Art", "St. Paul", "Yoga"],
        ["2026-07-17 10:00:00", "1", "0", "2"],
        ["2026-07-17 14:00:00", "0", "0", "2"],
    ]


def test_enrolment_grid_without_enrolments_is_all_zero(spark):
    sem, slots, enr = enrolment_frames(spark, enrolments=[])
    cells, _ = report_grid_of(counts_of(sem, slots, enr))
    body = [row[1:] for row in as_table(cells)[1:]]
    assert body == [["0", "0", "0"], ["0", "0", "0"]]


def test_enrolment_grid_without_seminars_is_the_corner(spark):
    sem, slots, enr = enrolment_frames(spark, seminars=[])
    cells, dims = report_grid_of(counts_of(sem, slots, enr))
    assert dims == (1, 1) and as_table(cells) == [[CORNER]]


def test_shared_title_refuses_the_grid(spark):
    sem, slots, enr = enrolment_frames(spark, seminars=SEMINAR_ROWS + [(4, "Art")])
    with pytest.raises(GridConflictError):
        report_grid_of(counts_of(sem, slots, enr))


def test_null_title_refuses_the_grid(spark):
    sem, slots, enr = enrolment_frames(spark, seminars=SEMINAR_ROWS + [(4, None)])
    with pytest.raises(GridConflictError):
        report_grid_of(counts_of(sem, slots, enr))


def occupancy_rows(spark, extra=()):
    # Made-up counsellors and slots: one counsellor without slots and one slot
    # of an unknown counsellor, both of which the inner join drops.
    counselors = spark.createDataFrame([(1, "Vera"), (2, "Alex"), (3, "Noor")], COUNSELORS)
    slots = spark.createDataFrame(
        [(1, "09:00:00", 101), (1, "09:30:00", None), (2, "09:30:00", 102), (99, "11:00:00", 103), *extra],
        "counselor_id long, time string, user_id long",
    )
    joined = slots.join(counselors, slots["counselor_id"] == counselors["id"])
    return joined.select("name", "time", F.col("user_id").isNotNull().alias("occupied"))


def test_occupancy_grid_small_case(spark):
    cells, dims = grid_of(occupancy_rows(spark))
    assert dims == (3, 3)
    assert as_table(cells) == [
        [CORNER, "09:00:00", "09:30:00"],
        ["Alex", None, "true"],
        ["Vera", "true", "false"],
    ]


def test_two_slots_in_one_cell_refuse_the_grid(spark):
    with pytest.raises(GridConflictError):
        grid_of(occupancy_rows(spark, extra=[(1, "09:00:00", 104)]))


def test_strict_pivot_keeps_types_and_odd_labels(spark):
    long = spark.createDataFrame(
        [("a", "x.y", 1), ("a", "X.y", 2), ("b", "x.y", 3)], "k string, c string, v long"
    )
    wide = strict_pivot(long, "k", "c", "v")
    assert wide.columns == ["k", "X.y", "x.y (2)"]
    assert [f.metadata.get("label") for f in wide.schema][1:] == ["X.y", "x.y"]
    assert dict(wide.dtypes)["k"] == "string"
    rows = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert rows == {"a": (2, 1), "b": (None, 3)}


def test_strict_pivot_of_nothing_is_the_empty_index(spark):
    long = spark.createDataFrame([], "k string, c string, v long")
    wide = strict_pivot(long, "k", "c", "v")
    assert wide.columns == ["k"] and wide.count() == 0


def test_strict_pivot_refuses_repeated_pairs(spark):
    long = spark.createDataFrame([("a", "x", 1), ("a", "x", 2)], "k string, c string, v long")
    with pytest.raises(GridConflictError):
        strict_pivot(long, "k", "c", "v")


def test_strict_pivot_with_given_labels(spark):
    long = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("b", "z", 3)], "k string, c string, v long"
    )
    with pytest.raises(GridConflictError):
        strict_pivot(long, "k", "c", "v", labels=["y", "x", "w"])
    wide = strict_pivot(long, "k", "c", "v", labels=["z", "y", "x", "w"])
    assert wide.columns == ["k", "z", "y", "x", "w"]
    rows = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert rows == {"a": (None, 2, 1, None), "b": (3, None, None, None)}
