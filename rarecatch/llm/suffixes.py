"""Suffix arrays of small collections of byte strings, and the merging of their Burrows-Wheeler transforms."""

from __future__ import annotations

import numpy as np


def symbols(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The strings one after another, each closed by a 0, with their bytes numbered from 1.

    ``data`` holds the strings' bytes without gaps. Only bytes that occur get a number, so
    that one byte a symbol suffices unless all 256 do.
    """
    used = np.bincount(data, minlength=256) > 0
    codes = np.cumsum(used).astype(np.uint8 if used.sum() < 256 else np.uint16)
    out = np.zeros(len(data) + len(lengths), codes.dtype)
    out[np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)] = codes[data]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of all strings of ``text`` in order, each ending at its string's 0.

    Ranks by the first symbols are doubled until all differ; suffixes equal to their end keep their order.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # symbols before the closing 0
    bits, wide = int(text.max(initial=1)).bit_length(), 63
    first = min(wide // bits, 7)
    padded = np.concatenate([text, np.zeros(first, text.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for j in range(first):
        key = key << bits | np.where(left >= j, padded[j : j + n], 0)
    reach = first
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        if reach > left.max(initial=0):
            return np.argsort(rank * n + np.arange(n))
        behind = np.zeros(n, np.int64)
        goes_on = np.flatnonzero(left >= reach)
        behind[goes_on] = rank[goes_on + reach]
        key = rank * (n + 1) + behind
        reach *= 2


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(suffixes, before, longer)``: the suffix array, its Burrows-Wheeler transform, and the row of each
    suffix lengthened by the symbol before it, which follows from the transform alone."""
    suffixes = suffix_array(text)
    before = text[suffixes - 1]
    longer = np.empty(len(text), np.int32)
    longer[np.argsort(before, kind="stable")] = np.arange(len(text))
    return suffixes, before, longer


def repeated_intervals(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffixes, interval)``: all suffixes that share their first ``depth`` symbols with another, in order.

    ``suffixes`` are places in the joined shards, ``interval`` numbers those that begin alike. Only the shards are
    sorted. Their transforms are interleaved step by step: once the interleaving is right for the first h symbols,
    dealing it to buckets by the symbol before each suffix makes it right for h + 1. Neighbours that step h parts share h - 1
    symbols. A suffix parted from both of its neighbours repeats nowhere, nor does any longer one that ends in it, so both leave.
    """
    parts = [transform(text) for text in shards]
    starts = np.cumsum([0, *[len(text) for text in shards[:-1]]])
    before = np.concatenate([p[1] for p in parts])
    longer = np.concatenate([p[2] + np.int32(s) for p, s in zip(parts, starts)])
    row = np.arange(len(before), dtype=np.int32)
    interval = np.zeros(len(row), np.int32)
    for _ in range(depth):
        symbol = before[row]
        order = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == 0) :]  # whole strings end here
        row, interval, symbol = row[order], interval[order], symbol[order]
        border = np.ones(len(row) + 1, bool)
        border[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        stays = ~(border[1:] & border[:-1])
        interval = np.cumsum(border[:-1], dtype=np.int32)[stays]
        row = longer[row[stays]]
    return np.concatenate([p[0] + s for p, s in zip(parts, starts)])[row], interval
