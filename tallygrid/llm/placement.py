"""Placement of documents on storage shards by a tree of weighted hash draws.

Shards sit in racks, racks in regions. A document descends the tree: at each level
every branch draws a number from the document's id and the branch's name, scaled by
the branch's weight, and the lowest draw wins. A branch of weight two so wins twice as
often as one of weight one. As each draw depends on nothing but the id and the
branch, a change of weights moves documents only into branches that grew or out of
those that shrank; the rest stay where they are.

Everything runs as SQL functions inside Spark's generated code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Documents of a shard are numbered in this many slices, each by a task of its own.
SLICES = 256


class Tree(NamedTuple):
    """Regions of racks of shard weights, for example ``(((1, 1), (1, 1)), ((2, 1),))``."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> Tree:
        """A tree whose regions hold equally many racks and whose racks hold equally many shards."""
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self) -> Tree:
        """The tree with one more shard, in a region of its own.

        No other subtree changes its weight, so documents move only to the new shard.
        """
        return Tree((*self.regions, ((1.0,),)))

    def size(self) -> int:
        return sum(len(rack) for region in self.regions for rack in region)


def _draw(key: Column, branches: list[tuple[str, float, Column]]) -> Column:
    """The value of the branch with the lowest weighted draw."""
    if len(branches) == 1:
        return branches[0][2]
    draws = []
    for place, (name, weight, value) in enumerate(branches):
        # 52 bits of the hash as a number between 0 and 1, both excluded.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12).cast("double") + 0.5) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("cost"), F.lit(place).alias("place"), value.alias("value")))
    return F.least(*draws)["value"]


def place(key: Column, tree: Tree) -> Column:
    """The shard number, counted through the tree from 0, that ``key`` belongs to."""
    number, regions = 0, []
    for r, racks in enumerate(tree.regions):
        branches = []
        for k, weights in enumerate(racks):
            shards = [(f"{r}/{k}/{s}", w, F.lit(number + s)) for s, w in enumerate(weights)]
            branches.append((f"{r}/{k}", sum(weights), _draw(key, shards)))
            number += len(weights)
        regions.append((str(r), sum(map(sum, racks)), _draw(key, branches)))
    return _draw(key, regions)


def assign_shards(docs: DataFrame, tree: Tree) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its shard and its slot there.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is the
    text's UTF-8 length plus 8, ``slot`` numbers the documents of a shard from 0 without
    gaps, and ``grown_shard`` is the shard after ``tree.grown()``. The id alone decides
    the shard, so rows with one id, or without any, share a shard and have slots of their
    own. A null text has no bytes. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, tree).alias("shard"),
        place(key, tree.grown()).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(SLICES)).cast("int").alias("slice"),
    )
    counts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = rows.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32")))
    return numbered.join(F.broadcast(firsts), ["shard", "slice"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("first") + F.col("rank") - 1).cast("long").alias("slot"),
        "grown_shard",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table on 24 shards: two regions of three racks with four shards each."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), Tree.even(2, 3, 4))
