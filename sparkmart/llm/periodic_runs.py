"""Passages that repeat one after the other, such as a looping generator or a stuck copy leaves.

A run is a stretch of words with a period: words that far apart are identical. It is at least
two periods long and no neighbouring word extends it. Runs are found by internal pattern
matching over the words of many texts at once:

1. Prefix doubling ranks the factors of 2, 4, 8, ... words and leaves a suffix array, in which
   the occurrences of a factor are one range. Only factors that occur again in their text go on.
2. Each dyadic block, a factor that starts at a multiple of its length, asks a wavelet tree over
   the suffix array for its next occurrence in neighbouring windows. A run of period ``q`` holds
   a block that returns ``q`` words on, and ``q`` lies in the windows of one block length.
3. The occurrences in a window are an arithmetic progression. Its members are candidate periods,
   but for those within a run of the block's own, shorter period.
4. Each candidate is stretched to both sides by the ranks; what is long enough is a run.

Work and memory are near the number of words, whatever repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.common import slices
from sparkmart.llm.words import BASE, hash_words

#: The shortest stretch of words that counts as a run.
LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


class Blocks(NamedTuple):
    """Blocks of one length that occur again: where each starts and its suffix array range."""

    length: int
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Factors(NamedTuple):
    """``ranks[k]`` numbers the factors of ``2**k`` words by content, with one more entry that
    equals none; ``suffixes`` holds the starts of the factors that occur again, in order."""

    ranks: list[np.ndarray]
    blocks: list[Blocks]
    suffixes: np.ndarray


def rank_factors(symbols: np.ndarray, ends: np.ndarray) -> Factors:
    """Rank all factors whose length is a power of two. None reaches past the end of its text.

    ``ends`` is the place behind the text of each symbol.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    places, again = np.arange(n), np.zeros(n, bool)
    ranks, blocks, kept, suffixes = [], [], None, np.zeros(0, np.int64)
    key, length = symbols[order], 1
    while len(order):
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        size = np.diff(first, append=len(order))
        low = np.repeat(places[first], size)
        rank = rank.copy()
        rank[order] = low
        ranks.append(rank)
        again = np.repeat(size > 1, size)
        if length == 1:
            order, places = order[again], places[again]
        else:
            if kept is None:
                kept, suffixes = places[again], order[again]
            else:
                suffixes[np.searchsorted(kept, places)] = order
            order, places, low = order[again], places[again], low[again]
            own = order % length == 0
            start = np.searchsorted(kept, low[own])
            blocks.append(Blocks(length, order[own], start, start + np.repeat(size, size)[again][own]))
        if not len(order):
            break
        after = order + length
        second = np.where(after < ends[order], rank[np.minimum(after, n)], n + order)
        key = rank[order] * (2 * n + 1) + second
        by = np.argsort(key, kind="stable")
        order, key = order[by], key[by]
        length *= 2
    return Factors(ranks, blocks, suffixes)


class WaveletTree:
    """Counts and selects the values of any range of an array, level by level of their bits."""

    def __init__(self, values: np.ndarray, top: int) -> None:
        self.bits = list(reversed(range(top.bit_length())))
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are less than its limit."""
        total = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b, one = zeros[low], zeros[high], (limit >> bit & 1).astype(bool)
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def select(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value of each range that ``k`` others precede in order."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            value |= one.astype(np.int64) << bit
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def match_after(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are identical from ``a`` and from ``b`` on."""
    t = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        t += (ranks[k][a + t] == ranks[k][b + t]).astype(np.int64) << k
    return t


def match_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are identical before ``a`` and before ``b``, with ``a`` less than ``b``."""
    t = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        left, right = (np.maximum(x - t - (1 << k), -1) for x in (a, b))
        same = (left >= 0) & (ranks[k][left] == ranks[k][right])
        t += same.astype(np.int64) << k
    return t


def candidates(factors: Factors, blocks: Blocks, tree: WaveletTree) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks, and how far on each of them occurs again within its windows."""
    length, n = blocks.length, len(factors.ranks[0]) - 1
    first = 1 if length == 2 else 2 * length - 1
    starts, periods = [], []
    for near in range(first, 4 * length - 1, length):
        start, low, high = blocks.start, blocks.low, blocks.high
        before = tree.below(low, high, np.minimum(start + near, n))
        count = tree.below(low, high, np.minimum(start + near + length, n)) - before
        met = count > 0
        start, low, high, before, count = (x[met] for x in (start, low, high, before, count))
        at, last = tree.select(low, high, before), tree.select(low, high, before + count - 1)
        step = (last - at) // np.maximum(count - 1, 1)
        many = np.flatnonzero(count > 2)  # the step is the period of the block itself
        end = start[many] + step[many] + match_after(factors.ranks, start[many], start[many] + step[many])
        within = np.where((at[many] - start[many]) % step[many] == 0,
                          np.clip((end - length - at[many]) // step[many] + 1, 0, count[many]), 0)
        at[many] += within * step[many]
        count[many] -= within
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts.append(np.repeat(start, count))
        periods.append(np.repeat(at - start, count) + number * np.repeat(step, count))
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Start, length and smallest period of each run, by start, then period.

    Text ``r`` has the words ``hashes[first[r]:first[r + 1]]``; starts count from the first text.
    """
    count = np.diff(first)
    own = hashes + np.repeat(np.arange(len(count), dtype=np.uint64) * np.uint64(BASE), count)
    factors = rank_factors(own, np.repeat(first[1:], count))
    ranks, found = factors.ranks, [np.zeros((3, 0), np.int64)]
    if len(factors.suffixes):
        tree = WaveletTree(factors.suffixes, len(hashes))
        for blocks in factors.blocks:
            a, period = candidates(factors, blocks, tree)
            end = a + period + match_after(ranks, a, a + period)
            start = a - match_before(ranks, a, a + period)
            fine = end - start >= np.maximum(least, 2 * period)
            found.append(np.stack([start[fine], end[fine] - start[fine], period[fine]]))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))  # of equal stretches the smallest period counts
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    ``runs`` has the ``start`` (word number), ``length`` and smallest ``period`` of each run of at
    least ``least`` words, by start, then period. ``collapsed`` has the words left, joined by one
    space, when each run keeps only its first period. ``least`` may not be under 12, as shorter
    runs need not hold a block.

    A text that is null, empty or white space has no runs and collapses to nothing. Repeated rows
    each give a row. Other columns are ignored, whatever their names.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs have at least {LEAST_WORDS} words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = hash_words(part["text"], fold=False)
            start, length, period = find_runs(words.hashes, words.first, least)
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            kept = np.cumsum(depth) == 0
            edge = np.searchsorted(start, words.first)
            texts = []
            for row, text in enumerate(part["text"]):
                each = text.as_buffer().to_pybytes().split()
                if edge[row] < edge[row + 1]:
                    each = compress(each, kept[words.first[row]:words.first[row + 1]])
                texts.append(b" ".join(each))
            start = start - np.repeat(words.first[:-1], np.diff(edge))
            runs = pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x) for x in (start, length, period)], ["start", "length", "period"]))
            yield pa.record_batch([part["doc_id"], runs, pa.array(texts, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each text of ``periodic_runs``: the number of runs, the longest one (ties: the
    first, then the one of smallest period) and digests of all runs and of the collapsed text.

    ``exponent_milli`` is 1000 times the number of periods in the longest run, rounded down. All
    four figures of it are null where there is no run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("least"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.least")).alias("period"),
        F.expr("(1000 * best.length) div (-best.least)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
