"""Dense count reports and strict (one value per cell) pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.operators.lineage import cut_lineage
from tallygrid.operators.numbering import number_rows
from tallygrid.operators.sizing import bounded_broadcast, measure


class GridConflictError(ValueError):
    """Two values land in one cell of a report, or a label is NULL."""


def count_pairs(fact: DataFrame, keys: Sequence[str], counted: str) -> DataFrame:
    """Per distinct key tuple: ``total`` = non-NULL ``counted`` values, ``n_rows`` = rows.

    NULL is a key value of its own. Repeated rows count each time. The
    aggregation is partial before the shuffle, so a hot key costs one row per
    task, not a hot partition.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.col(counted)).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` paired with every row of ``right``.

    The right side is numbered 1 .. m; each left row is repeated m times with
    ``explode(sequence(1, m))`` and matched to the right rows by number with an
    equi-join. The right side is broadcast when its counted size allows,
    otherwise the join shuffles on the number, which spreads the product evenly.
    Column names of the two sides must differ.
    """
    m, size = measure(right)
    numbered, _ = number_rows(right, list(right.columns), name="_tg_k", rows=m)
    numbered = bounded_broadcast(numbered, size)
    if m == 0:
        number = F.lit(None).cast("long")
    else:
        number = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(m).cast("long")))
    return left.withColumn("_tg_k", number).join(numbered, "_tg_k").drop("_tg_k")


def dense_counts(
    fact: DataFrame,
    entities: DataFrame,
    members: DataFrame,
    fact_entity: str,
    fact_member: str,
    entity_key: str,
    member_key: str,
    group: str,
    counted: str,
) -> DataFrame:
    """Count facts for every entity and every member group, zeros kept.

    ``entities`` holds the first dimension (its key plus attributes, one row
    per output row). ``members`` maps ``member_key`` to a ``group`` label;
    members sharing a label merge into one group, and a NULL label is a group
    of its own. A fact counts when ``counted`` is not NULL and both its keys
    match; facts with NULL or unknown keys count nowhere.

    Facts are counted per key pair first (partial aggregation, so a hot
    entity holding a large share of facts does not skew the shuffle); the
    small pair counts then meet the dimensions in ``dense_counts_from_pairs``.
    """
    pairs = fact.groupBy(fact_entity, fact_member).agg(F.count(F.col(counted)).alias("_tg_n"))
    return dense_counts_from_pairs(pairs, entities, members, fact_entity, fact_member, entity_key, member_key, group, "_tg_n")


def dense_counts_from_pairs(
    pairs: DataFrame,
    entities: DataFrame,
    members: DataFrame,
    fact_entity: str,
    fact_member: str,
    entity_key: str,
    member_key: str,
    group: str,
    count: str,
) -> DataFrame:
    """Dense counts from counts per (entity key, member key) pair.

    The pair counts are mapped to member groups
    through the size-checked, broadcast member table and summed again, because several members fall
    into one group; the sums are left-joined onto the entity x group frame
    with ``total`` 0 where nothing matched. Streams keep the pair counts in
    their state store and call this for each trigger.
    """
    groups = members.select(group).distinct()
    member_groups = bounded_broadcast(members.select(member_key, group))
    per_group = (
        pairs.join(member_groups, pairs[fact_member] == member_groups[member_key])
        .groupBy(pairs[fact_entity].alias("_tg_e"), member_groups[group].alias("_tg_g"))
        .agg(F.sum(count).alias("_tg_total"))
    )
    spine = product(entities, groups)
    joined = spine.join(
        per_group,
        (spine[entity_key] == per_group["_tg_e"]) & spine[group].eqNullSafe(per_group["_tg_g"]),
        "left",
    )
    return joined.select(
        *[spine[c] for c in entities.columns],
        spine[group],
        F.coalesce(F.col("_tg_total"), F.lit(0)).cast("long").alias("total"),
    )


def column_names(labels: Sequence[str], index: str) -> list[str]:
    """A column name for each label, unique even where case is ignored, as tables need it.

    A label whose name is taken gets the suffix `` (2)``, `` (3)`` and so on.
    """
    taken, names = {index.lower()}, []
    for label in labels:
        name, n = label, 1
        while name.lower() in taken:
            n += 1
            name = f"{label} ({n})"
        taken.add(name.lower())
        names.append(name)
    return names


def strict_pivot(
    long: DataFrame,
    index: str,
    column: str,
    value: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide with no aggregation: one row per ``index``, one column per label.

    With ``labels`` the columns are exactly those labels in that order, and a
    pair with any other label raises; otherwise the labels are discovered from
    the data.

    Columns follow the labels in code point order and keep the value type; an
    absent pair is NULL. A repeated (index, column) pair or a NULL label raises
    ``GridConflictError`` instead of silently picking one value. The input is
    reduced to one row per pair (partial aggregation) and checkpointed, so the
    checks, the label discovery and the pivot read it once. The pivot runs on
    label positions and the labels become column names last, so labels with
    dots or blanks are safe. Labels that differ only in case get distinct names
    (see ``column_names``); the exact label is in the column's metadata under
    ``label``. The labels reach the driver, as Spark's own pivot needs them.
    """
    per_cell = cut_lineage(
        long.groupBy(index, column).agg(F.count(F.lit(1)).alias("_tg_n"), F.first(F.col(value)).alias("_tg_v"))
    )
    stats = per_cell.agg(
        F.count_distinct(column).alias("labels"),
        F.count_if(F.col(index).isNull() | F.col(column).isNull()).alias("nulls"),
        F.max("_tg_n").alias("max_n"),
    ).first()
    if stats["nulls"]:
        raise GridConflictError(f"a NULL {index} or {column} cannot head a line of the pivot")
    if stats["max_n"] is not None and stats["max_n"] > 1:
        example = per_cell.filter(F.col("_tg_n") > 1).select(index, column).first()
        raise GridConflictError(f"several values land in one cell: {index}={example[0]!r}, {column}={example[1]!r}")
    if labels is not None:
        names = list(labels)
        n = len(names)
        if len(set(names)) != n:
            raise GridConflictError("labels must be distinct")
        axis = per_cell.sparkSession.createDataFrame(
            [(label, i + 1) for i, label in enumerate(names)], f"`{column}` string, _tg_pos int"
        )
        other = per_cell.join(F.broadcast(axis), column, "left_anti").select(column).first()
        if other is not None:
            raise GridConflictError(f"{column}={other[0]!r} is not among the labels")
    else:
        n = stats["labels"]
        axis, _ = number_rows(per_cell.select(column).distinct(), [column], name="_tg_pos", rows=n)
        names = [r[column] for r in axis.orderBy("_tg_pos").collect()] if n else []
    if n == 0:
        return per_cell.select(index).distinct()
    # The axis has a row per output column, each of which the driver already names.
    wide = (
        per_cell.join(F.broadcast(axis), column, "left")
        .groupBy(index)
        .pivot("_tg_pos", list(range(1, n + 1)))
        .agg(F.first(F.col("_tg_v")))
    )
    named = wide.toDF(index, *column_names(names, index))
    return named.select(
        F.col(f"`{index}`"),
        *[F.col("`" + c.replace("`", "``") + "`").alias(c, metadata={"label": label}) for c, label in zip(named.columns[1:], names, strict=True)],
    )
