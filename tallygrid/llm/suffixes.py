"""Suffix arrays and common prefixes of byte strings, as whole-array operations."""

from __future__ import annotations

import numpy as np

# Kasai's bound carries a prefix length from one position to the next. The
# positions are worked on in this many interleaved passes, each one vectorised.
_PASSES = 16

# A number below the k-th limit has at least eight minus k leading zero bytes.
_BYTE_LIMITS = [np.uint64(1 << (8 * k)) for k in range(8)]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` bytes or more.

    Larsson and Sadakane's refinement: suffixes are first grouped by their first
    eight bytes. Then each group that still holds several suffixes is ordered by the
    groups of the suffixes ``h`` bytes further on, which doubles the sorted depth.
    Groups of one suffix are final and left alone. Suffixes that are equal to that
    depth, or end before it, come in any order.
    """
    n = len(data)
    prefix = _words(data)
    order = np.argsort(prefix)
    new = np.r_[True, prefix[order[1:]] != prefix[order[:-1]]] if n else np.empty(0, bool)
    h = 8
    rank = np.full(n + depth + 8, -1, np.int64)
    if n:
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    while h < depth:
        alone = new & np.r_[new[1:], True]
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        suffix = order[at]
        key = rank[suffix] * (n + 1) + rank[suffix + h] + 1
        by = np.argsort(key)
        order[at], key = suffix[by], key[by]
        new[at] = np.r_[True, key[1:] != key[:-1]]
        rank[order[at]] = np.flatnonzero(new)[np.cumsum(new)[at] - 1]
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``, up to ``depth``.

    Kasai's rule: the suffix one byte further on shares at least one byte less,
    so its comparison starts there. The rule needs the two suffixes one byte further
    on to keep their order, which those equal to the sorted depth may not.
    """
    n = len(data)
    place = np.empty(n + 1, np.int64)
    place[order], place[n] = np.arange(n), n
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    word = np.concatenate([_words(data), np.zeros(depth, np.uint64)])
    shared = np.zeros(n + 1, np.int64)
    for first in range(_PASSES):
        at = np.arange(first, n, _PASSES)
        length = np.zeros(len(at), np.int64)
        if first:
            follows = place[before[at - 1] + 1] < place[at]
            length = np.where(follows, np.maximum(shared[at - 1] - 1, 0), 0)
        length[before[at] < 0] = 0
        # Eight bytes are compared at a time; a difference tells how many of them agree.
        live = np.flatnonzero((before[at] >= 0) & (length < depth))
        while len(live):
            apart = word[at[live] + length[live]] ^ word[before[at[live]] + length[live]]
            length[live] += 8 - sum((apart >= limit).astype(np.int64) for limit in _BYTE_LIMITS)
            live = live[(apart == 0) & (length[live] < depth)]
        # Zeros beyond the end are no bytes of the text.
        length = np.minimum(length, np.minimum(depth, n - np.maximum(at, before[at])))
        shared[at] = length
    return shared[order]
