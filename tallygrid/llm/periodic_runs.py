"""Stretches of text that repeat themselves with a fixed period, and their removal.

A run is a stretch of consecutive words in which every word equals the one ``period`` words
further on, at least twice as long as its smallest period, and not extendable. Each text is
searched on its own:

1. A run of the wanted length repeats some sequence of six words. Only the parts of a text
   that such repeats cover are searched, which is nothing at all in most texts.
2. The first phase of Baier's suffix sorter puts suffixes that begin with the same Lyndon
   word into one group. The length of that word, for every position, is the Lyndon array.
   It is computed for one order of the words and for the reversed order.
3. Every run holds a Lyndon word of its period under one of the two orders. Each entry of the
   arrays is therefore extended to both sides as far as its period holds, by longest common
   extensions, and what is long enough is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm import text

# Shortest run, in words, that is reported.
MIN_WORDS = 12

# A run of MIN_WORDS words or more repeats a sequence of this many words.
_REPEAT_WORDS = MIN_WORDS // 2

_FACTORS = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, _REPEAT_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each position.

    Suffixes are grouped by their first letter and the groups taken from the greatest down.
    Each suffix of the group at hand points to the nearest earlier one of a lower group. Those
    begin with their own group's word followed by the word of the group at hand, as often as
    they were pointed to, so they move into a group of their own just above the old one.
    """
    n = len(letters)
    order = sorted(range(n), key=letters.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    first = 0
    for at, i in enumerate(order):
        if at and letters[i] != letters[order[at - 1]]:
            first = at
        place[i], group[i] = at, first
        size[first] += 1
    length, lower = [1] * n, [-1] * n
    end = n
    while end:
        word, begin = length[order[end - 1]], group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[begin:end]):
            j = i - 1
            while j >= 0 and group[j] >= begin:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = begin
        by_times: dict[int, list[int]] = {}
        for j, times in pointed.items():
            by_times.setdefault(times, []).append(j)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, list[int]] = {}
            for j in by_times[times]:
                old = group[j]
                size[old] -= 1
                to, other = old + size[old], order[old + size[old]]
                order[to], order[place[j]] = j, other
                place[other], place[j] = place[j], to
                moved.setdefault(old, []).append(j)
            for old, members in moved.items():
                new = old + size[old]
                size[new] = len(members)
                for j in members:
                    group[j] = new
                    length[j] += times * word
    return length


def _common(total: np.ndarray, power: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
    """How many letters agree from ``a`` and from ``b`` (``a < b``) onwards, or before them, up to ``limit``."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    while (live := low < high).any():
        middle = (low + high + 1) // 2
        at, to = (a - middle, b - middle) if back else (a, b)
        same = (total[at + middle] - total[at]) * power[to - at] == total[to + middle] - total[to]
        low, high = np.where(live & same, middle, low), np.where(live & ~same, middle - 1, high)
    return low


def runs_of(letters: list[int], min_length: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_length`` letters, in order."""
    n = len(letters)
    if n < 2:
        return []
    values = np.array(letters, np.int64)
    roots = np.concatenate([np.array(lyndon_lengths(letters)), np.array(lyndon_lengths([-v for v in letters]))])
    a = np.tile(np.arange(n), 2)
    inside = a + roots < n
    a, b = a[inside], (a + roots)[inside]
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, 0x9E3779B97F4A7C15, np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(text.mix(values.astype(np.uint64) + np.uint64(1)) * power[:n])]
    after = _common(total, power, a, b, n - b, False)
    before = _common(total, power, a, b, a, True)
    start, stop, period = a - before, b + after, b - a
    long = stop - start >= np.maximum(min_length, 2 * period)
    found = []
    for s, e, p in sorted(set(zip(start[long].tolist(), stop[long].tolist(), period[long].tolist(), strict=True))):
        # Extensions compare hashes of stretches, which can only be too long; then the letters decide.
        breaks = np.flatnonzero(values[s : e - p] != values[s + p : e])
        if len(breaks):
            return [r for r in _plain_runs(values, np.unique(period)) if r[1] >= min_length]
        found.append((s, e - s, p))
    return found


def _plain_runs(values: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of the given periods by direct comparison of all letters."""
    found: dict[tuple[int, int], int] = {}
    for p in periods.tolist():
        same = np.r_[False, values[:-p] == values[p:], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if e - s >= p:
                found.setdefault((s, e + p - s), p)
    return sorted((s, length, p) for (s, length), p in found.items())


def _repeating_parts(rows: pa.RecordBatch) -> dict[int, list[tuple[int, int]]]:
    """For each text the stretches of words that repeated sequences of six words cover."""
    data, bounds = text.byte_view(rows["text"])
    found = text.words(data, bounds)
    n = len(found.key) - _REPEAT_WORDS + 1
    if n <= 1:
        return {}
    at = np.flatnonzero(found.text[:n] == found.text[_REPEAT_WORDS - 1 :])
    key = text.mix(sum(found.key[at + j] * _FACTORS[j] for j in range(_REPEAT_WORDS)) + found.text[at].astype(np.uint64) * _FACTORS[0])
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again = at[order[np.r_[same, False] | np.r_[False, same]]]
    if not len(again):
        return {}
    cover = np.zeros(len(found.key) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + _REPEAT_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0
    owner = np.where(covered, found.text, -1)
    edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
    first = np.searchsorted(found.text, np.arange(len(rows)))
    parts: dict[int, list[tuple[int, int]]] = {}
    for s, e in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if covered[s] and e - s >= MIN_WORDS:
            i = int(found.text[s])
            parts.setdefault(i, []).append((s - int(first[i]), e - int(first[i])))
    return parts


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text.text_slices(batch):
            parts = _repeating_parts(rows)
            counts, runs, collapsed = [], [], []
            for i, value in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
                words = (value or b"").split()
                counts.append(len(words))
                own, kept = [], words
                for s, e in parts.get(i, ()):
                    names: dict[bytes, int] = {}
                    letters = [names.setdefault(w, len(names)) for w in words[s:e]]
                    own += [{"start": s + at, "length": length, "period": p} for at, length, p in runs_of(letters)]
                if own:
                    drop = np.zeros(len(words) + 1, np.int64)
                    for run in own:
                        drop[run["start"] + run["period"]] += 1
                        drop[run["start"] + run["length"]] -= 1
                    kept = [w for w, gone in zip(words, np.cumsum(drop[:-1]).tolist(), strict=True) if not gone]
                runs.append(own)
                collapsed.append(b" ".join(kept))
            columns = [rows["doc_id"], pa.array(counts, pa.int64()), pa.array(runs, _RUN), pa.array(collapsed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    Words are separated by white space, and case matters. ``runs`` lists every run of at least
    ``MIN_WORDS`` words as ``(start, length, period)``, by start and then period, counted in
    words from 0. ``collapsed`` is the text without the repeats, words separated by one space:
    of each run the first ``period`` words stay, unless another run drops them.

    A null or empty text has no words and collapses to nothing. Rows are taken one by one, so
    repeated rows and null ids stay as they are. Other columns are ignored.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(_search, _SCHEMA)
