"""Hashed words of whole Arrow text columns, computed with numpy a few megabytes at a time.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage
return). Equal words have equal 64-bit hashes on every machine, so tasks can
compare texts by number without exchanging them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
SEGMENT_BYTES = 1 << 20  # text hashed at once; about 30 bytes of memory per byte of text
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTE_VALUE = odd_numbers(256, 7)
BASE = odd_numbers(1, 11)[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row, with nulls as empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _segment(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; a word also ends at each of ``breaks``."""
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.full(int(place.max()) + 1, BASE, np.uint64)
    powers[0] = 1
    values = BYTE_VALUE[data] * np.multiply.accumulate(powers)[place]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), starts


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row number, word hashes) for every row of a text column, in order."""
    data, offsets = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEGMENT_BYTES, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[stop])
        hashes, starts = [], []
        at = begin
        while at < end:  # more than one piece only when a single text is longer than a segment
            to = min(end, at + SEGMENT_BYTES)
            if to < end:
                blank = np.flatnonzero(BLANK[data[at:to]])
                while not len(blank) and to < end:
                    step = data[to:to + SEGMENT_BYTES]
                    blank = np.flatnonzero(BLANK[step]) + (to - at)
                    to = min(end, to + SEGMENT_BYTES)
                to = at + int(blank[-1]) + 1 if len(blank) else end
            part = LOWER[data[at:to]] if lower else data[at:to]
            inner = offsets[row:stop] - at
            h, s = _segment(part, inner[(inner >= 0) & (inner < to - at)])
            hashes.append(h)
            starts.append(s + at)
            at = to
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        cuts = np.searchsorted(np.concatenate(starts) if starts else np.zeros(0, np.int64), offsets[row:stop + 1])
        for i in range(row, stop):
            yield i, hashes[cuts[i - row]:cuts[i - row + 1]]
        row = stop


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    if size <= 8:
        for j, factor in enumerate(odd_numbers(size, 23)):
            total += words[j:j + n] * factor
        return mix(total)
    # A run of 2m words is two runs of m words: hash by doubling, then overlap two runs to reach the size.
    level, width = words, 1
    while width * 2 <= size:
        level = mix(level[:len(level) - width] * np.uint64(0xD6E8FEB86659FD93) + level[width:])
        width *= 2
    return mix(level[:n] * np.uint64(0xA0761D6478BD642F) + level[size - width:size - width + n])
