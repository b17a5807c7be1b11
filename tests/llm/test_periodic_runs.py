"""Runs of repeating words against a brute-force search, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkmart.llm import periodic_runs as runs
from sparkmart.llm.words import mix


def brute(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, by comparing words at every distance."""
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[int]:
    kinds, words = rng.choice([1, 2, 3, 5]), []
    while len(words) < rng.choice([0, 20, 150]):
        part = rng.choices(range(kinds), k=rng.randrange(1, 30))
        words += (part * 5)[:rng.randrange(1, 80)]
        if rng.random() < 0.3:
            words += words[-rng.randrange(1, len(words) + 1):]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(60):
        texts = [made_up(rng) for _ in range(6)]
        first = np.cumsum([0, *map(len, texts)])
        hashes = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(9))
        want = [(s + int(at), n, p) for t, at in zip(texts, first) for s, n, p in brute(t)]
        assert list(zip(*(x.tolist() for x in runs.find_runs(hashes, first)))) == want


def test_odd_texts(spark):
    loop = " ".join(["intro", *["one two three"] * 5, "end"])
    texts = [(1, loop, "x"), (1, loop, "x"), (2, None, None), (3, " \n\t ", ""), (4, "", ""), (5, "a  b c\nd", ""),
             (6, "é " * 5000, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, runs string")
    found = runs.periodic_runs(docs).collect()
    assert [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found] == [
        (1, [(1, 15, 3)], "intro one two three end")] * 2 + [
        (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "a b c d"), (6, [(0, 5000, 1)], "é")]
    first, *_, last = runs.run_digests(runs.periodic_runs(docs)).collect()
    assert tuple(first)[:6] == (1, 1, 1, 15, 3, 5000) and tuple(last)[:6] == (6, 1, 0, 5000, 1, 5_000_000)
    assert runs.periodic_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        runs.periodic_runs(docs, 5)
