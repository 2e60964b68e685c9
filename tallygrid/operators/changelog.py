"""Change logs: redelivered copies and the state of each key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.lineage import written
from tallygrid.operators.numbering import PLACE, RANGE, in_ranges


def dedup_changes(changes: DataFrame, key: str = "change_id") -> DataFrame:
    """One row per ``key``; rows sharing a key are identical copies, so any one stands.

    Planned as an aggregation on the key with partial aggregation, so copies
    collapse before the shuffle.
    """
    return changes.dropDuplicates([key])


def latest_state(
    changes: DataFrame,
    keys: Sequence[str] = ("counselor_id", "time"),
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """State of every slot after its last change: greatest ``changed_at``, then ``change_id``.

    With ``cutoff`` only changes at or before it count (the filter reaches the
    Parquet scan), which gives the state as it stood then. Arrival order plays
    no part and copies of a change are harmless. A busy slot costs one row per
    task thanks to partial aggregation of ``max(struct(...))``.

    Output: the keys, ``user_id`` (NULL = free), ``occupied``,
    ``last_change_id`` and ``changed_at`` of the winning change.
    """
    if cutoff is not None:
        # The cutoff travels as text, so no time zone of the Python process or
        # the session shifts it on the way to a zone-less timestamp.
        moment = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        changes = changes.filter(F.col("changed_at") <= moment)
    latest = changes.groupBy(*keys).agg(
        F.max(F.struct("changed_at", "change_id", "user_id")).alias("_tg_s")
    )
    return latest.select(
        *keys,
        F.col("_tg_s.user_id").alias("user_id"),
        F.col("_tg_s.user_id").isNotNull().alias("occupied"),
        F.col("_tg_s.change_id").alias("last_change_id"),
        F.col("_tg_s.changed_at").alias("changed_at"),
    )


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one zone-less timestamp to another, fraction included, whatever the session's zone."""
    return F.expr(f"cast(cast({end} - {start} as interval second) as decimal(20, 6))")


def state_history(changes: DataFrame, keys: Sequence[str] = ("counselor_id", "time")) -> DataFrame:
    """Every change of every slot, numbered from 1, with the moment at which the next one replaced it.

    Changes of a slot follow each other by ``changed_at``, then ``change_id``. All changes are
    put in one global order that is cut into ranges of bounded size, so a slot with very many
    changes is numbered and linked by many tasks. A range begins or ends within one slot at
    most; what such slots carry over from range to range is two rows a range, which are broadcast.

    Adds ``change_no`` and ``held_until`` (NULL for a slot's last change) to the changes.
    """
    ordered, _ = in_ranges(dedup_changes(changes), [*keys, "changed_at", "change_id"])
    part = [*keys, RANGE]
    here = Window.partitionBy(*part).orderBy(PLACE)
    slots = Window.partitionBy(*keys).orderBy(RANGE)
    carried = (
        ordered.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("_tg_n"), F.min("changed_at").alias("_tg_first"))
        .select(*part, (F.sum("_tg_n").over(slots) - F.col("_tg_n")).alias("_tg_before"), F.lead("_tg_first").over(slots).alias("_tg_then"))
        .where("_tg_before > 0 or _tg_then is not null")
    )
    linked = ordered.withColumn("_tg_no", F.row_number().over(here)).withColumn("_tg_next", F.lead("changed_at").over(here))
    return linked.join(F.broadcast(carried), part, "left").select(
        *changes.columns,
        (F.col("_tg_no") + F.coalesce("_tg_before", F.lit(0))).cast("long").alias("change_no"),
        F.coalesce("_tg_next", "_tg_then").alias("held_until"),
    )


def peak_overlap(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """How many spans of each ``key`` overlap at most, and the earliest moment at which they do.

    A span holds from ``start`` up to but not including ``end``; empty spans are ignored. Starts
    and ends that fall together are added up first. A key's moments are then counted hour by
    hour, each hour going on from the total of those before it, so one key with very many spans
    is counted by many tasks.

    Output: the key, ``peak`` and ``first_at``.
    """
    turns = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step"))))
    steps = (
        spans.where(F.col(start) < F.col(end))
        .select(key, turns.alias("_tg_turn"))
        .groupBy(key, F.col("_tg_turn.at").alias("_tg_at"))
        .agg(F.sum("_tg_turn.step").alias("_tg_step"))
        .select("*", F.to_date("_tg_at").alias("_tg_day"), F.hour("_tg_at").alias("_tg_hour"))
    )
    steps = written(steps, "overlap_steps")
    hour = [key, "_tg_day", "_tg_hour"]
    earlier = F.sum("_tg_sum").over(Window.partitionBy(key).orderBy("_tg_day", "_tg_hour")) - F.col("_tg_sum")
    before = steps.groupBy(*hour).agg(F.sum("_tg_step").alias("_tg_sum")).select(*hour, earlier.alias("_tg_before"))
    within = F.sum("_tg_step").over(Window.partitionBy(*hour).orderBy("_tg_at"))
    levels = steps.select(*hour, "_tg_at", within.alias("_tg_within")).join(before, hour)
    first = levels.groupBy(key, (F.col("_tg_before") + F.col("_tg_within")).alias("peak")).agg(F.min("_tg_at").alias("first_at"))
    best = first.groupBy(key).agg(F.max(F.struct("peak", "first_at")).alias("_tg_best"))
    return best.select(key, "_tg_best.peak", "_tg_best.first_at")
