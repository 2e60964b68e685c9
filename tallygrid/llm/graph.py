"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node it sees. The rounds grow with the logarithm of the number
    of nodes. A node with very many links costs one partly aggregated row per task;
    its links spread over tasks again in the join, which adaptive execution
    splits. The rounds end when the links no longer change. Links that hold a
    null or join a node to itself say nothing and are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_nearest(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        smaller = larger.join(_nearest(larger), "u")
        edges = stored(
            smaller.select("u", F.col("m").alias("v"))
            .union(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(),
            "components",
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
