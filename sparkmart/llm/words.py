"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

A word is a run of characters other than space and the control characters 9 to 13. A batch is
hashed with a few passes of array arithmetic and makes no Python string for a word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

#: Value of each byte in a hash: 0 for white space, else the byte plus 1.
EXACT = np.where(SPACE, 0, np.arange(1, 257)).astype(np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]  # A-Z count as a-z

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of the rows of a column: row ``r`` has ``hashes[first[r]:first[r + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base below ``n`` and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        if size > 1 << 23:  # one very long text: do not keep its tables
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and where each row starts in them."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    o = np.frombuffer(offsets, np.int64 if wide else np.int32)
    o = o[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[o[0]:o[-1]], o - o[0]


def hash_words(texts: pa.Array, fold: bool = True) -> Words:
    """Hash the words of each text; ``fold`` takes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    none = np.zeros(0, np.int64)
    if not n:
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, data, offsets)
    solid = ~SPACE[data]
    begin = solid.copy()
    begin[1:] &= ~solid[:-1]
    edge = offsets[:-1][offsets[:-1] < n]
    begin[edge] = solid[edge]
    start = np.flatnonzero(begin)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(none.astype(np.uint64), first, start, data, offsets)
    up, down = powers(n)
    value = (FOLDED if fold else EXACT)[data]
    value *= up[:n]
    total = np.add.reduceat(value, start)
    return Words(mix(total * down[start]), first, start, data, offsets)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within one row, and the place of its first word."""
    h, first = words.hashes, words.first
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + h[k:k + n] + np.uint64(k + 1))
    inside = np.ones(n, bool)
    for k in range(1, width):  # runs that would cross into the next row
        cut = first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    # rows shorter than the window lose every run that begins in them
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(inside & (np.arange(n) + width <= last))
    return total[at], at


def per_row(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many entries of ``mask`` are true between neighbouring ``edges``."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return np.diff(total[edges])
