"""Removal of passages that already occur in another document.

Every byte that lies in a 50-byte string which also starts in a document with a
smaller id is removed. Texts are UTF-8 bytes and matches never cross documents.

Documents are dealt by id into shards of bounded size, which find their common
strings in two exchanges:

1. Every 50-byte string has an anchor, the smallest hash among its 20-byte
   substrings. Equal strings have equal anchors, and neighbouring strings mostly
   share theirs, so a shard offers about one key per 16 bytes. Strings whose anchor
   occurs in one document only can't repeat and are left out from here on.
2. Neighbouring strings with one anchor form a stretch of text of at most 80 bytes. Each
   distinct stretch of a shard travels as one row, with the smallest id that has it, to
   the task that owns its anchor. There, stretches from all shards that may have a string
   in common, going by its hash, are put into suffix arrays of bounded size. Neighbours in an array that share 50 bytes are one string, and the
   sorted strings of several arrays are merged by binary search. So the texts themselves
   decide what is equal. Shards learn which of their strings an earlier document has.

A passage in very many documents is one row per shard, however often it occurs. An anchor
that stands in very many different surroundings would bring them all to one task; its strings
travel one by one instead, dealt by their own hashes. Exact copies of a text are found by
their digest first and take no part in either exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.llm import text
from tallygrid.llm.storage import stored
from tallygrid.llm.suffixes import common_prefixes, suffix_array

# Shortest repeated string, in bytes, that is removed.
MIN_BYTES = 50

ANCHOR_BYTES = 20
SHARD_BYTES = 8 << 20

# Shards whose anchors one task compares.
SHARDS_PER_RANGE = 4

# Text whose strings are hashed at a time. The arrays for it fit in a processor's cache.
SLICE_BYTES = 1 << 18

# Text that one suffix array covers.
ARRAY_BYTES = 2 << 20

# An anchor is crowded if one shard has it in more places than the first number, or if more
# shards than the second have it. So at most their product of stretches share a task by anchor.
CROWD_PLACES, CROWD_SHARDS = 100, 10_000

# Rows without an id come after all others.
NO_ID = np.iinfo(np.int64).max

# Strings that have one place of their anchor in common.
_SPAN = MIN_BYTES - ANCHOR_BYTES + 1

_KEYS = "part int, shard int, keys binary"
_KEYS_SCHEMA = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary())])
_STRETCH = "part int, shard int, item int, stretch binary, least long, several boolean"
_STRETCH_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("item", pa.int32()), ("stretch", pa.binary()), ("least", pa.int64()), ("several", pa.bool_())]
)
_OWNED = "shard int, item int, first int, last int, owner long"
_SEVERAL, _CROWDED = np.uint64(1), np.uint64(2)


class Ranges(NamedTuple):
    """Anchors cut to 32 bits within each of a power of two of ranges; the lowest two are marks."""

    bits: int

    @property
    def shift(self) -> np.uint64:
        return np.uint64(32 - self.bits)

    def cut(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors >> self.shift) & ~np.uint64(3)


def _anchors(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string its anchor: the smallest hash of a 20-byte substring."""
    low = text.window_hashes(data, ANCHOR_BYTES)
    width = 1
    while width * 2 <= _SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = _SPAN - width
    return text.mix(np.minimum(low[:-rest], low[rest:]) if rest else low)


def _starts(bounds: np.ndarray, n: int, skipped: np.ndarray) -> np.ndarray:
    """Which of the ``n - 49`` strings lie within one text that is not ``skipped``."""
    inside = np.ones(max(0, n - MIN_BYTES + 1), bool)
    for end in bounds[1:-1]:
        inside[max(0, end - MIN_BYTES + 1) : end] = False
    for i in np.flatnonzero(skipped):
        inside[bounds[i] : bounds[i + 1]] = False
    return inside


class Slice(NamedTuple):
    """A part of a shard: its rows, their ids, bytes and bounds, and the strings to compare."""

    rows: pa.Table
    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    copies: np.ndarray
    inside: np.ndarray

    def owners(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.bounds, at, "right") - 1]


def _slices(texts: pa.Table, messages: pa.Table) -> Iterator[Slice]:
    """The shard's texts in an order that is the same in every exchange."""
    copies = set(messages["copy_id"].drop_null().to_pylist())
    for rows in text.text_slices(texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]), limit=SLICE_BYTES):
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        skipped = np.array([i in copies for i in ids.tolist()], bool)
        data, bounds = text.byte_view(rows["text"])
        yield Slice(rows, ids, data, bounds, skipped, _starts(bounds, len(data), skipped))


def _offer_anchors(ranges: Ranges) -> Callable:
    def offer(key: tuple, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Each anchor of the shard once, marked if several documents or very many places have it."""
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in _slices(texts, messages):
            if part.inside.any():
                anchors = ranges.cut(_anchors(part.data))
                at = np.flatnonzero(part.inside & np.r_[True, (anchors[1:] != anchors[:-1]) | ~part.inside[:-1]])
                found.append(anchors[at])
                owners.append(part.owners(at))
        keys, owner = np.concatenate(found), np.concatenate(owners)
        if not len(keys):
            return _KEYS_SCHEMA.empty_table()
        order = np.argsort(keys)
        keys, owner = keys[order], owner[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
        crowded = np.diff(np.r_[first, len(keys)]) > CROWD_PLACES
        keys = keys[first] | several * _SEVERAL | crowded * _CROWDED
        edges = np.arange(1, 1 << ranges.bits, dtype=np.uint64) << np.uint64(32)
        bounds = np.r_[0, np.searchsorted(keys, edges), len(keys)]
        some = np.flatnonzero(np.diff(bounds))
        blobs = text.binaries(keys.astype(np.uint32), bounds).take(pa.array(some))
        return pa.table([pa.array(some.astype(np.int32)), pa.array(np.full(len(some), key[0].as_py(), np.int32)), blobs], schema=_KEYS_SCHEMA)

    return offer


def _share_anchors(messages: pa.Table) -> pa.Table:
    """Return to each shard those of its anchors that occur in several documents, with the mark of crowded ones."""
    offered = [np.frombuffer(b, np.uint32) for b in messages["keys"].to_pylist()]
    every = np.sort(np.concatenate(offered))
    plain = every & ~np.uint32(3)
    first = np.flatnonzero(np.r_[True, plain[1:] != plain[:-1]])
    marks = np.bitwise_or.reduceat(every, first) & np.uint32(3)
    shards = np.diff(np.r_[first, len(every)])
    crowded = ((marks & np.uint32(2)) > 0) | (shards > CROWD_SHARDS)
    common = (shards > 1) | ((marks & np.uint32(1)) > 0)
    keys, crowded = plain[first][common], crowded[common]
    answers = []
    for own in offered:
        own = own & ~np.uint32(3)
        place = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
        known = np.flatnonzero(keys[place] == own) if len(keys) else np.empty(0, np.int64)
        answers.append((own[known] | crowded[place[known]] * np.uint32(2)).tobytes())
    return pa.table([messages["part"], messages["shard"], pa.array(answers, pa.binary())], schema=_KEYS_SCHEMA)


class Stretches(NamedTuple):
    """Stretches of a slice: where each begins, how many strings it holds, and its routing hash."""

    begin: np.ndarray
    strings: np.ndarray
    route: np.ndarray


def _stretches(part: Slice, shared: np.ndarray, ranges: Ranges) -> Stretches:
    """Neighbouring strings of a slice whose one anchor is shared; strings of crowded anchors stand alone."""
    anchors = _anchors(part.data) if part.inside.any() else np.empty(0, np.uint64)
    # Shifted back up, the keys are spread evenly over 64 bits again.
    keys = ranges.cut(anchors) << ranges.shift
    wanted = (shared & ~np.uint64(3)) << ranges.shift
    starts = np.flatnonzero(part.inside & text.member(keys, wanted)) if len(keys) else np.empty(0, np.int64)
    if not len(starts):
        return Stretches(starts, starts, np.empty(0, np.uint64))
    route = keys[starts]
    alone = (shared[np.searchsorted(wanted, route)] & _CROWDED) > 0
    new = np.r_[True, (starts[1:] != starts[:-1] + 1) | (route[1:] != route[:-1])] | alone
    run = np.flatnonzero(new)
    new |= (np.arange(len(starts)) - run[np.cumsum(new) - 1]) % _SPAN == 0
    first = np.flatnonzero(new)
    if alone.any():
        route[alone] = text.hashes_at(part.data, starts[alone], MIN_BYTES)
    return Stretches(starts[first], np.diff(np.r_[first, len(starts)]), text.mix(route[first]))


def _bytes_of(part: Slice, found: Stretches) -> pa.Array:
    lengths = found.strings + MIN_BYTES - 1
    bounds = np.r_[0, np.cumsum(lengths)]
    at = np.arange(bounds[-1]) + np.repeat(found.begin - bounds[:-1], lengths)
    return text.binaries(part.data[at], bounds)


def _distinct_stretches(parts: list[Slice], messages: pa.Table, ranges: Ranges) -> tuple[list[Stretches], pa.DictionaryArray]:
    """The shard's stretches, slice by slice, and which of its distinct stretches each one is."""
    shared = [
        (np.uint64(part) << np.uint64(32)) | np.frombuffer(keys, np.uint32).astype(np.uint64)
        for part, keys in sorted(zip(messages["part"].to_pylist(), messages["keys"].to_pylist(), strict=True), key=lambda m: m[0] if m[1] else -1)
        if keys
    ]
    keys = np.concatenate([np.empty(0, np.uint64), *shared])
    found = [_stretches(part, keys, ranges) for part in parts]
    texts = pa.chunked_array([_bytes_of(part, own) for part, own in zip(parts, found, strict=True)], pa.binary())
    return found, texts.combine_chunks().dictionary_encode()


def _offer_stretches(ranges: Ranges, tasks: int) -> Callable:
    def offer(key: tuple, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Each distinct stretch of the shard that may repeat, with its smallest id."""
        parts = list(_slices(texts, messages))
        found, items = _distinct_stretches(parts, messages, ranges)
        n, item = len(items.dictionary), np.asarray(items.indices)
        if not n:
            return _STRETCH_SCHEMA.empty_table()
        owner = np.concatenate([part.owners(own.begin) for part, own in zip(parts, found, strict=True)])
        least, most, route = np.full(n, NO_ID), np.full(n, np.iinfo(np.int64).min), np.empty(n, np.uint64)
        np.minimum.at(least, item, owner)
        np.maximum.at(most, item, owner)
        route[item] = np.concatenate([own.route for own in found])
        to = (route % np.uint64(tasks)).astype(np.int32)
        shard = np.full(n, key[0].as_py(), np.int32)
        return pa.table([pa.array(to), pa.array(shard), pa.array(np.arange(n, dtype=np.int32)), items.dictionary, pa.array(least), pa.array(most > least)], schema=_STRETCH_SCHEMA)

    return offer


class Strings(NamedTuple):
    """The strings of one suffix array: where each begins, its number among the distinct ones, and these in order."""

    at: np.ndarray
    number: np.ndarray
    distinct: np.ndarray
    owner: np.ndarray


def _sorted_strings(data: np.ndarray, bounds: np.ndarray, least: np.ndarray) -> Strings:
    """All 50-byte strings of the stretches between ``bounds``, grouped by a suffix array."""
    order = suffix_array(data, MIN_BYTES)
    group = np.cumsum(common_prefixes(data, order, MIN_BYTES) < MIN_BYTES)
    stretch = np.searchsorted(bounds, order, "right") - 1
    whole = order + MIN_BYTES <= bounds[stretch + 1]
    order, group, stretch = order[whole], group[whole], stretch[whole]
    new = np.r_[True, group[1:] != group[:-1]]
    first = np.flatnonzero(new)
    windows = np.lib.stride_tricks.sliding_window_view(data, MIN_BYTES)[order[first]]
    return Strings(order, np.cumsum(new) - 1, np.ascontiguousarray(windows).view(f"V{MIN_BYTES}").ravel().view(f"S{MIN_BYTES}"), np.minimum.reduceat(least[stretch], first))


def merged_owners(arrays: list[Strings]) -> list[np.ndarray]:
    """For the distinct strings of each array the smallest id that any of the arrays has for them."""
    known, owner = arrays[0].distinct, arrays[0].owner.copy()
    for other in arrays[1:]:
        place = np.searchsorted(known, other.distinct)
        same = known[np.minimum(place, len(known) - 1)] == other.distinct
        owner[place[same]] = np.minimum(owner[place[same]], other.owner[same])
        known, owner = np.insert(known, place[~same], other.distinct[~same]), np.insert(owner, place[~same], other.owner[~same])
    return [owner[np.searchsorted(known, own.distinct)] for own in arrays]


def _may_share(stretches: pa.Table) -> np.ndarray:
    """Which stretches have a string whose hash occurs more than once; the others share none."""
    hashes, owners, done = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for rows in text.text_slices(stretches, "stretch", SLICE_BYTES):
        data, bounds = text.byte_view(rows["stretch"])
        strings = np.diff(bounds) - MIN_BYTES + 1
        of = np.repeat(np.arange(len(strings)), strings)
        at = np.arange(len(of)) + of * (MIN_BYTES - 1)
        hashes.append(text.window_hashes(data, MIN_BYTES)[at])
        owners.append((of + done).astype(np.int32))
        done += len(strings)
    every = np.concatenate(hashes)
    ordered = np.sort(every)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    shares = np.zeros(done, bool)
    shares[np.concatenate(owners)[text.member(every, repeated)]] = True
    return shares


def _owned_runs(stretches: pa.Table, array_bytes: int) -> tuple[np.ndarray, ...]:
    """For distinct stretches the smallest id of each of their strings, as ``(stretch, first, last, owner)`` runs."""
    shares = _may_share(stretches)
    own = np.flatnonzero(~shares)
    strings = np.asarray(pc.binary_length(stretches["stretch"]))[own] - MIN_BYTES
    alone = (own, np.zeros(len(own), np.int64), strings.astype(np.int64), np.asarray(stretches["least"])[own])
    if not shares.any():
        return alone
    stretch, *found = _compared_runs(stretches.filter(pa.array(shares)), array_bytes)
    runs = [np.concatenate(both) for both in zip(alone, (np.flatnonzero(shares)[stretch], *found), strict=True)]
    order = np.argsort(runs[0], kind="stable")
    return tuple(column[order] for column in runs)


def _compared_runs(stretches: pa.Table, array_bytes: int) -> tuple[np.ndarray, ...]:
    """The runs of stretches that have strings in common, by suffix arrays of about ``array_bytes``."""
    parts = list(text.text_slices(stretches, "stretch", array_bytes))
    views = [text.byte_view(rows["stretch"]) for rows in parts]
    arrays = [_sorted_strings(*view, np.asarray(rows["least"])) for rows, view in zip(parts, views, strict=True)]
    runs, done = [], 0
    for (_, bounds), own, owners in zip(views, arrays, merged_owners(arrays), strict=True):
        overall = np.empty(bounds[-1], np.int64)
        overall[own.at] = owners[own.number]
        at = np.sort(own.at)
        stretch = np.searchsorted(bounds, at, "right") - 1
        first = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (overall[at[1:]] != overall[at[:-1]])])
        last = np.r_[first[1:], len(at)] - 1
        begin = bounds[stretch[first]]
        runs.append((stretch[first] + done, at[first] - begin, at[last] - begin, overall[at[first]]))
        done += len(bounds) - 1
    return tuple(np.concatenate(column) for column in zip(*runs, strict=True))


def _first_owners(array_bytes: int) -> Callable:
    def compare(offers: pa.Table) -> pa.Table:
        """Tell each shard which strings of its stretches a document other than their first one has too."""
        # What several shards offer alike is compared once.
        texts = offers["stretch"].combine_chunks().dictionary_encode()
        kind, least = np.asarray(texts.indices), np.asarray(offers["least"])
        overall = np.full(len(texts.dictionary), NO_ID)
        np.minimum.at(overall, kind, least)
        stretch, first, last, owner = _owned_runs(pa.table({"stretch": texts.dictionary, "least": overall}), array_bytes)
        low, high = np.searchsorted(stretch, kind), np.searchsorted(stretch, kind, "right")
        times = high - low
        row = np.repeat(np.arange(len(kind)), times)
        run = np.arange(len(row)) + np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times)
        repeats = (owner[run] < least[row]) | np.asarray(offers["several"])[row]
        run, of = run[repeats], pa.array(row[repeats])
        return pa.table(
            [offers["shard"].take(of), offers["item"].take(of), pa.array(first[run].astype(np.int32)), pa.array(last[run].astype(np.int32)), pa.array(owner[run])],
            ["shard", "item", "first", "last", "owner"],
        )

    return compare


def _remove(ranges: Ranges) -> Callable:
    def remove(key: tuple, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Cut the repeated strings out of the shard's texts."""
        parts = list(_slices(texts, messages))
        found, items = _distinct_stretches(parts, messages, ranges)
        owned = messages.filter(pc.is_valid(messages["item"])).sort_by("item")
        item, first, last, owner = (np.asarray(owned[c]) for c in ("item", "first", "last", "owner"))
        results, done = [], 0
        for part, own in zip(parts, found, strict=True):
            mine = np.asarray(items.indices[done : done + len(own.begin)])
            done += len(own.begin)
            low, high = np.searchsorted(item, mine), np.searchsorted(item, mine, "right")
            times = high - low
            answer = np.arange(times.sum()) + np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) if len(mine) else np.empty(0, np.int64)
            begin = np.repeat(own.begin, times)
            earlier = owner[answer] < part.owners(begin)
            begin, answer = begin[earlier], answer[earlier]
            gone = np.zeros(len(part.data) + 1, np.int32)
            np.add.at(gone, begin + first[answer], 1)
            np.add.at(gone, begin + last[answer] + MIN_BYTES, -1)
            results.append(_cut(part, np.cumsum(gone[:-1]) > 0))
        return pa.concat_tables(results)

    return remove


def _cut(part: Slice, removed: np.ndarray) -> pa.Table:
    rows, data, bounds = part.rows, part.data, part.bounds
    for i in np.flatnonzero(part.copies):
        if bounds[i + 1] - bounds[i] >= MIN_BYTES:
            removed[bounds[i] : bounds[i + 1]] = True
    left = np.r_[0, np.cumsum(~removed)]
    kept = pc.if_else(pc.is_null(rows["text"]), pa.scalar(None, pa.binary()), text.binaries(data[~removed], left[bounds]))
    # A run that goes on over the end of a text counts for both texts.
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    opens[inner] = removed[inner]
    closes = removed.copy()
    closes[:-1] &= ~removed[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    closes[last] = removed[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    of = np.searchsorted(bounds, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - bounds[of]), pa.array(end - bounds[of])], ["start", "end"])
    offsets = np.r_[0, np.cumsum(np.bincount(of, minlength=len(rows)))].astype(np.int32)
    return pa.table([rows["row"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(offsets), spans), kept], ["row", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """``row, n_bytes, removed, kept`` for every row of ``docs(doc_id, text)``.

    ``row`` holds all columns but the text. ``removed`` lists the cut runs as ``(start, end)``
    byte offsets, ``kept`` holds the remaining bytes (null for a null text).

    A null text is empty. Texts under 50 bytes lose nothing. Rows with equal ids leave
    each other's passages alone. Rows without an id rank behind all others, so they
    lose what any document with an id has.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    texts = docs.select(row.alias("row"), docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / shard_bytes))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    nothing = F.lit(None)
    digests = texts.where(f"octet_length(text) >= {MIN_BYTES} and doc_id is not null").select(
        "doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
    copies = stored(
        digests.join(originals.where("original < last"), "digest", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce(F.expr("original < doc_id"), F.lit(False))).alias("copy"))
        .where("copy"),
        "exact_copies",
    )
    ranges = Ranges(max(1, math.ceil(shards / SHARDS_PER_RANGE) - 1).bit_length())
    by_shard = texts.withColumn("shard", shard)
    columns = {"copy_id": "long", "part": "int", "keys": "binary", "item": "int", "first": "int", "last": "int", "owner": "long"}

    def message(rows: DataFrame) -> DataFrame:
        return rows.select("shard", *[(F.col(c) if c in rows.columns else nothing).cast(kind).alias(c) for c, kind in columns.items()])

    def on_shards(messages: DataFrame, work: Callable, schema: str | StructType) -> DataFrame:
        return by_shard.groupBy("shard").cogroup(messages.groupBy("shard")).applyInArrow(work, schema)

    marked = message(copies.select(shard.alias("shard"), F.col("doc_id").alias("copy_id")))
    anchors = on_shards(marked, _offer_anchors(ranges), _KEYS)
    shared = marked.union(message(anchors.groupBy("part").applyInArrow(_share_anchors, _KEYS)))
    stretches = on_shards(shared, _offer_stretches(ranges, shards), _STRETCH)
    owned = stretches.groupBy("part").applyInArrow(_first_owners(array_bytes), _OWNED)
    found = StructType.fromDDL("n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return on_shards(shared.union(message(owned)), _remove(ranges), StructType([texts.schema["row"], *found.fields]))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the remaining text; a count in a column ``n_chars`` follows it.

    A character of which only a part was cut goes entirely. A text that loses nothing stays
    as it is, null included.
    """
    cut = remove_repeated_passages(docs)
    changed = F.size("removed") > 0
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    left = F.when(changed, F.replace(left, F.lit("\ufffd"), F.lit(""))).otherwise(left)
    values = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": left}
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length(left)).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[values[c].alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of each text of the ``documents`` table."""
    cut = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "row.doc_id",
        "n_bytes",
        lengths.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )
