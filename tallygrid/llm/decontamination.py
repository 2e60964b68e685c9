"""Benchmark items that occur in documents.

An item is compared with every window of as many words as it has. Both are multisets of
five-word shingles (of all words, if the item has fewer), and an item is found where the
weighted Jaccard similarity, the sum of the smaller counts over the sum of the larger
ones, is at least 0.75.

1. A window that reaches the threshold consists mostly of shingles that some item has.
   All others are passed over; running sums tell them apart in one pass over the text.
2. The rest get a 64-bit SimHash, as the items do. Fingerprints are cut into one block
   more than the search radius has bits, so two fingerprints within the radius agree in
   at least one block, and looking up each block finds every one of them.
3. What the index finds is compared exactly.

A text with fewer words than an item is compared with it as a whole. To reach the
threshold it may lack only a few of the item's shingles, so one of its rarest shingles
leads to the item.

Items are a query set: they are sent to the tasks in groups of bounded size, and every
group meets all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm import text

MIN_SIMILARITY = 0.75

# At the threshold two fingerprints differ in 11 bits on average, with a standard
# deviation of 3. Passages closer to the item differ in fewer.
RADIUS = 20
BLOCKS = RADIUS + 1

# Bytes of item text that are sent to the tasks at a time.
GROUP_BYTES = 8 << 20

# Words of text that are fingerprinted at a time.
_CHUNK_WORDS = 1 << 16

_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
_FOUND = "doc_id long, item_id long, similarity double, start long, end long"


def _blocks(prints: np.ndarray) -> np.ndarray:
    """The value of each block of each fingerprint."""
    return np.stack(
        [(prints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(_EDGES[:-1], _EDGES[1:], strict=True)]
    )


def _sums(shingles: np.ndarray) -> np.ndarray:
    """Running count of the ones in each of the 64 bits."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _simhash(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    ones = sums[start + size] - sums[start]
    return np.packbits(ones * 2 > size, axis=1, bitorder="little").view(np.uint64).ravel()


def _similarity(window: np.ndarray, item: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets."""
    keys, side = np.unique(np.concatenate([window, item]), return_inverse=True)
    one = np.bincount(side[: len(window)], minlength=len(keys))
    other = np.bincount(side[len(window) :], minlength=len(keys))
    return float(np.minimum(one, other).sum() / np.maximum(one, other).sum())


class ItemIndex:
    """Items by their number of words, with their shingles and fingerprint blocks."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = text.words(*text.byte_view(pa.array(texts, pa.string())))
        ends = np.searchsorted(found.text, np.arange(len(ids) + 1))
        self.groups: dict[int, tuple[list[int], list[np.ndarray]]] = defaultdict(lambda: ([], []))
        for i, item in enumerate(ids):
            size = int(ends[i + 1] - ends[i])
            if size:
                own = text.Words(*(column[ends[i] : ends[i + 1]] for column in found))
                self.groups[size][0].append(item)
                self.groups[size][1].append(text.word_runs(own, min(size, text.SHINGLE_WORDS))[1])
        self.known: dict[int, np.ndarray] = {}
        self.prints, self.order, self.sorted = {}, {}, {}
        for size, (_, shingles) in self.groups.items():
            width = min(size, text.SHINGLE_WORDS)
            self.known[width] = np.unique(np.concatenate([self.known.get(width, np.empty(0, np.uint64)), *shingles]))
            self.prints[size] = np.concatenate([_simhash(_sums(s), np.zeros(1, np.int64), len(s)) for s in shingles])
            blocks = _blocks(self.prints[size])
            self.order[size] = np.argsort(blocks, axis=1, kind="stable")
            self.sorted[size] = np.take_along_axis(blocks, self.order[size], 1)
        # Items of at least five words by each of their shingles.
        self.full = [pair for size, group in self.groups.items() if size >= text.SHINGLE_WORDS for pair in zip(*group, strict=True)]
        self.longest = max((len(own) for _, own in self.full), default=0)
        distinct = [np.unique(own) for _, own in self.full]
        posted = np.concatenate([np.empty(0, np.uint64), *distinct])
        sizes = np.array([len(own) for own in distinct], np.int64)
        order = np.argsort(posted, kind="stable")
        self.posted, self.posting = posted[order], np.repeat(np.arange(len(distinct)), sizes)[order]

    def within_radius(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every pair of a window's and an item's number whose fingerprints lie within the radius."""
        pairs = []
        for values, own, order in zip(_blocks(prints), self.sorted[size], self.order[size], strict=True):
            low, high = np.searchsorted(own, values), np.searchsorted(own, values, "right")
            count = high - low
            window = np.repeat(np.arange(len(prints)), count)
            item = order[np.arange(len(window)) - np.repeat(np.cumsum(count) - count - low, count)]
            near = np.bitwise_count(prints[window] ^ self.prints[size][item]) <= RADIUS
            pairs.append(window[near] * len(order) + item[near])
        for pair in np.unique(np.concatenate(pairs)).tolist():
            yield divmod(pair, len(self.order[size][0]))


def _least_common(sizes: int | np.ndarray) -> np.ndarray:
    """Fewest shingles that two multisets of together ``sizes`` share at the threshold."""
    return np.ceil(sizes * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9).astype(np.int64)


def _whole_texts(index: ItemIndex, owner: np.ndarray, shingles: np.ndarray, total: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """First and end shingle, item id and similarity of each text that matches an item longer than itself."""
    bounds = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
    size = np.diff(bounds)
    least = _least_common(2 * size + 1)
    for i in np.flatnonzero((total[bounds[1:]] - total[bounds[:-1]] >= least) & (size < index.longest)).tolist():
        a, b = int(bounds[i]), int(bounds[i + 1])
        low, high = np.searchsorted(index.posted, shingles[a:b]), np.searchsorted(index.posted, shingles[a:b], "right")
        # At most size - least shingles are missing in the item, so one of these is not.
        rarest = np.argsort(high - low, kind="stable")[: size[i] - least[i] + 1]
        for item in np.unique(np.concatenate([index.posting[low[j] : high[j]] for j in rarest])).tolist():
            number, own = index.full[item]
            if size[i] < len(own) and size[i] >= MIN_SIMILARITY * len(own):
                similarity = _similarity(shingles[a:b], own)
                if similarity >= MIN_SIMILARITY:
                    yield a, b, number, similarity


def _matches(index: ItemIndex, found: text.Words) -> Iterator[tuple[int, int, float, int, int]]:
    """Text number, item id, similarity, first byte and end byte of each window that matches."""
    for width, known in index.known.items():
        first, shingles = text.word_runs(found, width)
        if not len(first):
            continue
        hit = text.member(shingles, known)
        # Runs of one text are neighbours; texts without a known shingle are left out.
        some = np.isin(found.text[first], np.unique(found.text[first[hit]]))
        first, shingles, hit = first[some], shingles[some], hit[some]
        if not len(first):
            continue
        owner = found.text[first]
        total = np.r_[0, np.cumsum(hit)]
        if width == text.SHINGLE_WORDS:
            for a, b, item, similarity in _whole_texts(index, owner, shingles, total):
                yield int(owner[a]), item, similarity, int(found.start[first[a]]), int(found.end[first[b - 1] + width - 1])
        starts: dict[int, np.ndarray] = {}
        for size in index.groups:
            n = size - width + 1
            if min(size, text.SHINGLE_WORDS) != width or n > len(first):
                continue
            at = np.flatnonzero(total[n:] - total[:-n] >= _least_common(2 * n))
            starts[size] = at[owner[at] == owner[at + n - 1]]
        longest = max(index.groups)
        for a in range(0, len(first), _CHUNK_WORDS):
            sums = None
            for size, every in starts.items():
                at = every[np.searchsorted(every, a) : np.searchsorted(every, a + _CHUNK_WORDS)]
                if not len(at):
                    continue
                n = size - width + 1
                sums = _sums(shingles[a : a + _CHUNK_WORDS + longest]) if sums is None else sums
                ids, items = index.groups[size]
                for window, item in index.within_radius(size, _simhash(sums, at - a, n)):
                    i = at[window]
                    similarity = _similarity(shingles[i : i + n], items[item])
                    if similarity >= MIN_SIMILARITY:
                        yield int(owner[i]), ids[item], similarity, int(found.start[first[i]]), int(found.end[first[i] + size - 1])


def _search(items) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*items.value)
        for batch in batches:
            for rows in text.text_slices(batch):
                data, bounds = text.byte_view(rows["text"])
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for doc, item, similarity, start, end in _matches(index, text.words(data, bounds)):
                    if similarity > best.get((doc, item), (0.0,))[0]:
                        best[doc, item] = similarity, start - int(bounds[doc]), end - int(bounds[doc])
                docs = pa.array([doc for doc, _ in best], pa.int64())
                columns = list(zip(*best.values(), strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(docs), pa.array([i for _, i in best], pa.int64()), pa.array(columns[0], pa.float64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                    ["doc_id", "item_id", "similarity", "start", "end"],
                )

    return search


def _item_groups(items: DataFrame) -> Iterator:
    """Ids and texts of all items as broadcast variables of bounded size."""
    worded = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    groups = max(1, math.ceil((worded.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))
    for group in range(groups):
        own = worded.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        if own:
            yield items.sparkSession.sparkContext.broadcast(([r.item_id for r in own], [r.text for r in own]))


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start, end`` for each item of ``items(item_id, text)`` found in ``docs(doc_id, text)``.

    Of several matches of one item in a document the closest is returned, the first of
    equally close ones. ``start`` and ``end`` are its byte offsets in the text.

    Null and empty texts match nothing, and neither do items without words. Repeated rows
    and rows without an id are each searched and reported as they are. Without items the
    result is empty. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = [texts.mapInArrow(_search(sent), _FOUND) for sent in _item_groups(items)]
    return reduce(DataFrame.union, results) if results else docs.sparkSession.createDataFrame([], _FOUND)


def _keep_clean(items) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*items.value)
        for batch in batches:
            for rows in text.text_slices(batch):
                clean = np.ones(len(rows), bool)
                for match in _matches(index, text.words(*text.byte_view(rows["text"]))):
                    clean[match[0]] = False
                yield rows.filter(pa.array(clean))

    return keep


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose ``text`` no item is found, with all their columns."""
    for sent in _item_groups(items):
        docs = docs.mapInArrow(_keep_clean(sent), docs.schema)
    return docs


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
