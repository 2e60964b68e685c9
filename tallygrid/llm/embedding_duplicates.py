"""Near-duplicate vectors by an exact range join in metric space.

Vectors of one label are linked when their cosine is at least 0.98. On vectors of unit
length that is a distance of at most 0.2, so links are the pairs within a fixed radius:

1. Equal vectors are folded into one, which stands for all its copies.
2. A large label gets pivots, and each vector's home is the cell of its nearest one. A
   vector may have a partner in another cell only if it lies within the radius of the
   border between the two. The triangle inequality bounds that distance from below by
   half the difference of the distances to both pivots; the plane halfway between the
   pivots gives the exact value. Vectors this close to a border are copied across it.
3. So every vector meets all its partners in its own cell, and each cell is joined on its
   own, in blocks of bounded size. A block returns link counts and one link per vector
   that keeps its groups together, never all pairs.

No pair is lost. How many copies the borders need depends on the data: with vectors that
have no clusters at all, each lies near many borders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.graph import components
from tallygrid.llm.storage import stored

MIN_COSINE = 0.98

# Vectors of a cell that meet in one task.
BLOCK_VECTORS = 8192

# At most about twice this many pivots exist over all labels, so tasks can hold them all.
MAX_CELLS = 8192

_CELL_SCHEMA = "label string, cell int, home boolean, rep long, copies long, vector binary"


def _unit(vectors: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    flat = np.asarray(vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten(), np.float64)
    rows = flat.reshape(n, -1)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _cells(pivots: dict[tuple[str, int], np.ndarray], radius: float) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.asarray(batch["width"])
            labels = np.asarray(batch["label"], object)
            for label, size in {*zip(labels.tolist(), width.tolist(), strict=True)}:
                own = batch.filter(pa.array((labels == label) & (width == size)))
                unit = _unit(own["embedding"], len(own))
                centres = pivots.get((label, size))
                if centres is None:
                    row, cell, home = np.arange(len(own)), np.zeros(len(own), np.int64), np.ones(len(own), bool)
                else:
                    # Squared distances are 2 - 2 * cosine, so the border is (cosine difference) / (pivot distance) away.
                    cosine = unit @ centres.T
                    nearest = cosine.argmax(1)
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[nearest]
                    border = cosine[np.arange(len(own)), nearest][:, None] - cosine
                    row, cell = np.nonzero(border <= (radius + 1e-9) * apart + 1e-12)
                    home = nearest[row] == cell
                blobs = [unit[i].tobytes() for i in row]
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [own["label"].take(at), pa.array((cell * 65536 + size % 65536).astype(np.int32)), pa.array(home), own["rep"].take(at), own["copies"].take(at), pa.array(blobs, pa.binary())],
                    ["label", "cell", "home", "rep", "copies", "vector"],
                )

    return assign


def _merge(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` names a group by its first member."""
    while len(one):
        a, b = root[one], root[other]
        differ = a != b
        one, other, a, b = one[differ], other[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(cosine: float) -> Callable:
    def join(block: pa.Table) -> pa.Table:
        """Partners of the block's home vectors among its members."""
        block = block.sort_by("rep")
        left = np.asarray(block["asks"], bool)
        reps, copies = np.asarray(block["rep"]), np.asarray(block["copies"])
        vectors = np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(len(block), -1)
        asking, members = np.flatnonzero(left), np.flatnonzero(~left)
        nodes, place = np.unique(reps, return_inverse=True)
        root, count = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        for first in range(0, len(asking), 1024):
            rows = asking[first : first + 1024]
            near = vectors[rows] @ vectors[members].T >= cosine
            near &= reps[rows][:, None] != reps[members]
            count[place[rows]] += near @ copies[members]
            one, other = np.nonzero(near)
            _merge(root, place[rows[one]], place[members[other]])
        linked = np.flatnonzero((count > 0) | (root != np.arange(len(nodes))))
        return pa.table({"rep": nodes[linked], "n": count[linked], "root": nodes[root[linked]]})

    return join


def embedding_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    ``n_links`` counts the other rows of the same label with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id that links lead to.

    Rows link with nothing if the label, the id or the vector is null, or if the vector is
    empty, zero or holds a null, NaN or infinite component. Vectors of different lengths
    never link. Repeated rows are vectors of their own. Other columns are ignored.
    """
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    rows = given.withColumn("key", F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b"))))
    classes = stored(
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")),
        "vector_classes",
    )
    per_cell = max(block, classes.count() // MAX_CELLS)
    large = classes.groupBy("label", "width").count().where(F.col("count") > per_cell).select("label", "width")
    chosen = classes.where(F.pmod(F.xxhash64("rep", F.lit("pivot")), F.lit(per_cell)) == 0).join(large, ["label", "width"], "left_semi")
    pivots: dict[tuple[str, int], list] = {}
    for label, width, vector in chosen.select("label", "width", "embedding").collect():
        pivots.setdefault((label, width), []).append(vector)
    centres = {k: (m := np.array(v)) / np.sqrt((m * m).sum(1, keepdims=True)) for k, v in pivots.items()}
    radius = math.sqrt(2 - 2 * min_cosine)
    cells = stored(classes.drop("key").mapInArrow(_cells(centres, radius), _CELL_SCHEMA), "vector_cells")
    blocks = cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    sized = cells.join(blocks, ["label", "cell"])
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = sized.where("home").select("label", "cell", own.alias("i"), every.alias("j"), F.lit(True).alias("asks"), "rep", "copies", "vector")
    members = sized.select("label", "cell", every.alias("i"), own.alias("j"), F.lit(False).alias("asks"), "rep", "copies", "vector")
    found = stored(
        asking.union(members).groupBy("label", "cell", "i", "j").applyInArrow(_links(min_cosine), "rep long, n long, root long"),
        "vector_links",
    )
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    named = classes.select("key", "rep", "copies").join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    return (
        rows.select("vec_id", "key")
        .join(named, "key", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
