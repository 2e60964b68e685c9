"""Near-duplicate documents by word shingles, MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles (the whole text if it has
fewer words). Two documents are linked when the Jaccard similarity of their sets is
at least 0.75. Links are found in four steps:

1. Equal sets are folded into one class, so exact copies never meet as pairs.
2. Each class gets 128 MinHash values. Bands of four values put similar classes
   into common buckets; a pair at the threshold shares none of the 32 buckets
   with a probability of 5 in a million, a closer pair less.
3. An odd sketch, the parity of the MinHash values hashed into 512 bits, gives a
   close estimate of a high similarity from the bits in which two sketches differ.
   It turns away candidates that are nowhere near the threshold.
4. The remaining candidates are compared on their full shingle sets.

In each bucket every member first meets the member with the smallest id only, which
brings most groups together at one candidate per member. Members that this leaves in
different groups then meet in full, in blocks that carry their shingle sets and return
nothing but links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text
from tallygrid.llm.graph import components
from tallygrid.llm.storage import stored

# Two documents are near copies when 100 * |A and B| >= MIN_PERCENT * |A or B|.
MIN_PERCENT = 75

BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512

# The estimate's standard deviation at the threshold is about 0.04. Candidates
# estimated below this value are five deviations away from being a link.
MIN_ESTIMATE = 0.55

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

# Members of a bucket that meet in one task, from each of two parts of the bucket.
BLOCK_MEMBERS = 1024

SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"


def max_differing_bits(estimate: float = MIN_ESTIMATE) -> int:
    """Most bits in which two odd sketches may differ at a similarity of ``estimate``."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - estimate) / SKETCH_BITS)))


def _lists(values: np.ndarray, empty: np.ndarray) -> pa.Array:
    width = np.where(empty, 0, values.shape[1])
    offsets = np.r_[0, np.cumsum(width)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[~empty].ravel().view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text.text_slices(batch):
            owner, keys = text.distinct_pairs(*text.shingles(text.words(*text.byte_view(rows["text"]))))
            n = len(rows)
            sizes = np.bincount(owner, minlength=n)
            some = np.flatnonzero(sizes)
            starts = np.r_[0, np.cumsum(sizes[some])[:-1]].astype(np.int64)
            identity = np.zeros((n, 2), np.uint64)
            least = np.zeros((n, SAMPLES), np.uint32)
            if len(some):
                identity[some, 0] = np.add.reduceat(keys, starts)
                identity[some, 1] = np.add.reduceat(text.mix(keys ^ np.uint64(0x5851F42D4C957F2D)), starts)
                short = (keys >> np.uint64(32)).astype(np.uint32) ^ keys.astype(np.uint32)
                for j, factor in enumerate(_FACTORS):
                    least[some, j] = np.minimum.reduceat((short ^ _FACTORS[j - 1]) * factor, starts)
            sample = text.mix(least.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
            bits = np.zeros((n, SKETCH_BITS // 64), np.uint64)
            every = np.arange(n)
            for j in range(SAMPLES):
                bit = sample[:, j] % np.uint64(SKETCH_BITS)
                bits[every, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
            mixed = sample.reshape(n, BANDS, BAND_ROWS)
            bands = text.mix(mixed[:, :, 0] + text.mix(mixed[:, :, 1] + text.mix(mixed[:, :, 2] + text.mix(mixed[:, :, 3]))))
            empty = sizes == 0
            key = text.binaries(identity, np.arange(n + 1) * 2)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["text_hash"], pa.array(sizes.astype(np.int64)), key, _lists(bits, empty), _lists(bands, empty)],
                ["doc_id", "text_hash", "n_shingles", "set_key", "sketch", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text.text_slices(batch):
            owner, keys = text.distinct_pairs(*text.shingles(text.words(*text.byte_view(rows["text"]))))
            bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(rows)))]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], text.binaries(keys, bounds)], ["doc_id", "shingles"])


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets reach the similarity."""
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= MIN_PERCENT * (len(both) - shared)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True)
        linked = [_linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidates ``(a, b)`` that pass the sketch and then the comparison of full sets."""
    left = sketches.select(F.col("rep").alias("a"), F.col("sketch").alias("s"))
    right = sketches.select(F.col("rep").alias("b"), F.col("sketch").alias("t"))
    near = pairs.join(left, "a").join(right, "b").where(_close("s", "t")).select("a", "b").distinct()
    return (
        near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .mapInArrow(_similar, "a long, b long")
    )


def _links_apart(key: tuple, block: pa.Table) -> pa.Table:
    """Links between members of one bucket that belong to different groups so far."""
    band, first, second = (k.as_py() for k in key)
    part, reps, groups = (np.asarray(block[c]) for c in ("part", "rep", "group"))
    sketches = np.array(block["sketch"].to_pylist(), np.int64).view(np.uint64)
    bands = np.array(block["bands"].to_pylist(), np.int64)
    sets = [np.frombuffer(b, np.uint64) for b in block["shingles"].to_pylist()]
    others, links = np.flatnonzero(part == second), []
    for i in np.flatnonzero(part == first):
        at = others[groups[others] != groups[i]]
        at = at[reps[at] > reps[i]] if first == second else at
        at = at[np.bitwise_count(sketches[at] ^ sketches[i]).sum(1) <= max_differing_bits()]
        # Members that meet in several buckets are compared in the first one only.
        at = at[bands[i][(bands[at] == bands[i]).argmax(1)] == band]
        links += [(reps[i], reps[j]) for j in at if _linked(sets[i], sets[j])]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _close(one: str, other: str):
    differing = sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH_BITS // 64))
    return differing <= max_differing_bits()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept, text_hash``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the one document of each group that bears it.

    A text that is null, empty or without words has no shingles and links with
    nothing. Repeated rows are each returned. Rows with one id are one document to
    the links. A row without an id can only join the group of an equal shingle set,
    and is kept if that set occurs without any id. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    rows = stored(hashed.mapInArrow(_signatures, SIGNATURE_SCHEMA), "signatures")
    classes = stored(
        rows.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")),
        "shingle_classes",
    )
    banded = classes.select("rep", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(buckets.drop("n"), "band"), "buckets")
    sets = stored(
        texts.join(members.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
            _shingle_sets, "doc_id long, shingles binary"
        ),
        "shingle_sets",
    )
    sketches = classes.select("rep", "sketch")
    first_pairs = members.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
    links = stored(_confirmed(first_pairs, sketches, sets), "links")
    groups = components(links)
    apart = (
        members.where("rep <> centre")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("band", "rep", F.coalesce("component", "rep").alias("group"))
    )
    split = (
        apart.groupBy("band")
        .agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("parts"))
        .where("lo < hi")
        .select("band", "parts")
    )
    part, other = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = (
        apart.join(split, "band")
        .select("band", "rep", "group", part.alias("part"), other.alias("other"))
        .join(classes.select("rep", "sketch", "bands"), "rep")
        .join(sets.withColumnRenamed("doc_id", "rep"), "rep")
        .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    )
    more = stored(left.groupBy("band", "i", "j").applyInArrow(_links_apart, "a long, b long"), "links")
    if not more.isEmpty():
        groups = components(links.union(more))
    named = classes.select("set_key", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "doc_id")
    return (
        rows.select("doc_id", "text_hash", "n_shingles", "set_key")
        .join(named.select(F.col("set_key").alias("key"), "rep", "component"), (F.col("set_key") == F.col("key")) & (F.col("n_shingles") > 0), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies, with all their columns.

    Of rows that agree in ``doc_id`` and ``text`` one stays.
    """
    rows = stored(near_duplicates(docs), "near_duplicates")
    copies = rows.where("not kept").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["copy_hash"])
    left = docs.join(copies, same, "left_anti")
    repeated = rows.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
