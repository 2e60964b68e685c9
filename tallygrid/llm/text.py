"""Vectorised views of a batch of texts: UTF-8 bytes, words, shingles and their hashes.

Tasks receive texts as Arrow columns. Everything here works on the column's own
UTF-8 buffer with whole-array operations, so no Python object is made per text
or per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space and the control characters tab to carriage return.
WORD_BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# Texts are worked on in slices of about this many bytes, which bounds the
# temporary arrays. A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

SHINGLE_WORDS = 5

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WORD_BREAKS)] = False
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ASCII_OTHER = ~_ASCII_LETTER & (np.arange(256) < 128)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASELESS_CODE = _BYTE_CODE.copy()
_CASELESS_CODE[65:91] = _CASELESS_CODE[97:123]
_SHINGLE_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """All words of a batch: text number, first byte, end byte and 64-bit hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it adds no collisions."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _running_hash(data: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix, modulo 2^64; a difference of two stands for the bytes between."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * _powers_of(_BASE, len(data)), out=total[1:])
    return total


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of each run of ``width`` bytes, by its start."""
    n = len(data) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = _running_hash(data, _BYTE_CODE)
    return mix((total[width:] - total[:n]) * _powers_of(_INVERSE, n))


def hashes_at(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The values of ``window_hashes`` for a few starts only."""
    total = _running_hash(data, _BYTE_CODE)
    return mix((total[starts + width] - total[starts]) * _powers_of(_INVERSE, len(data))[starts])


def member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the well-mixed hashes ``values`` occur in the sorted array ``wanted``."""
    found = np.zeros(len(values), bool)
    if len(wanted):
        # About sixteen places for each hash wanted, so few others pass.
        bits = min(24, len(wanted).bit_length() + 4)
        shift = np.uint64(64 - bits)
        seen = np.zeros(1 << bits, bool)
        seen[wanted >> shift] = True
        at = np.flatnonzero(seen[values >> shift])
        place = np.minimum(np.searchsorted(wanted, values[at]), len(wanted) - 1)
        found[at] = wanted[place] == values[at]
    return found


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which they start and end."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) if column.num_chunks else pa.array([], pa.large_binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(rows: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut rows into runs whose texts hold about ``limit`` bytes, at least one row each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(rows[column]), 0)).astype(np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield rows.slice(first, last - first)
        first = last


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes are letters from A to Z, in either case."""
    return _ASCII_LETTER[data]


def after_letters(data: np.ndarray) -> np.ndarray:
    """Bytes at which an ASCII sign or digit follows a Latin letter."""
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (_ASCII_LETTER[data[:-1]] | accented[:-1]) & _ASCII_OTHER[data[1:]]
    return cuts


def word_beginnings(data: np.ndarray, found: Words, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hash of the first so many bytes of each word, or of the whole word if it is shorter."""
    total = _running_hash(data, _CASELESS_CODE)
    scale = _powers_of(_INVERSE, len(data))[found.start]
    return [mix((total[np.minimum(found.start + n, found.end)] - total[found.start]) * scale + np.uint64(n)) for n in sizes]


def words(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Split every text at ``WORD_BREAKS``; hashes ignore the case of A-Z.

    ``cuts`` may mark further bytes at which a new word begins.
    """
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    inside = _IS_WORD[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    if cuts is not None:
        before[cuts] = False
        after[:-1][cuts[1:]] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    total = _running_hash(data, _CASELESS_CODE)
    key = mix((total[end] - total[start]) * _powers_of(_INVERSE, n)[start])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, key)


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of five words, in text order, repeats included.

    A text of one to four words gives one shingle: all its words in order.
    """
    n = len(found.key)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    text = np.concatenate([found.text, np.full(SHINGLE_WORDS, -1)])
    key = np.concatenate([found.key, np.zeros(SHINGLE_WORDS, np.uint64)])
    full = text[SHINGLE_WORDS - 1 : SHINGLE_WORDS - 1 + n] == found.text
    first = np.r_[True, found.text[1:] != found.text[:-1]]
    at = np.flatnonzero(full | first)
    value = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE_WORDS):
        value += np.where(text[at + j] == found.text[at], key[at + j], np.uint64(0)) * _SHINGLE_FACTORS[j]
    return found.text[at], mix(value)


def word_runs(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``width`` words, at most five, that lies in one text."""
    n = len(found.key) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(found.text[:n] == found.text[width - 1 :])
    return at, mix(sum(found.key[at + j] * _SHINGLE_FACTORS[j] for j in range(width)))


def distinct_pairs(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each group; groups must come in ascending order."""
    if not len(key):
        return group, key
    bounds = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    keys = key.copy()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        keys[a:b].sort()
    new = np.r_[True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])]
    return group[new], keys[new]


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary cell for each run ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    cells = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return cells.cast(pa.binary())


def byte_planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their bytes grouped by significance, so that leading zeros compress away."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    """The numbers that ``byte_planes`` was given."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
