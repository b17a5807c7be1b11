"""The divergence of sources against a plain count over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkmart.llm import source_divergence as audit

ROWS = "text string, lang string, source string, item string"


def expected(rows: list[tuple], top: int) -> list[tuple]:
    count, within = {}, {}
    for text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count.setdefault((lang or "", source or ""), Counter()).update(terms)
        within.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for (lang, source), own in count.items():
        kept = [t for t, n in within[lang].items() if n >= 3]
        every = sum((c for (g, _), c in count.items() if g == lang), Counter())

        def share(c: Counter) -> dict:
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        p, q = share(own), share(every)
        pairs = {s: share(c) for (g, s), c in count.items() if g == lang and s != source}
        ranked = {
            "pair": [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), s.encode()) for s, r in pairs.items()],
            "term": [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]}
        for part, items in ranked.items():
            out += [(lang, source, part, i.decode(), -v, n + 1) for n, (v, i) in enumerate(sorted(items))
                    if part == "pair" or n < top]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdé", k=rng.randrange(1, 5))) for _ in range(60)]
    out = [(", ".join(rng.choices(words[s * 5:], k=rng.randrange(60))).title(), rng.choice(["en", "fr"]), f"s{s}", "")
           for s in range(6) for _ in range(15)]
    return [*out, (None, None, None, None), ("one-off", "xx", "s1", ""), ("Zwei\x00drei" * 9000, "en", None, ""),
            ("", "fr", "none", ""), *out[:5]]


@pytest.mark.parametrize("block,shard,pairs", [(400_000, 400_000, 1_000_000), (50, 40, 30)])
def test_divergence_equals_a_plain_count(spark, rows, monkeypatch, block, shard, pairs):
    spill, merge = audit.spill_runs, audit.merge_runs
    monkeypatch.setattr(audit, "spill_runs", lambda docs: spill(docs, block))
    monkeypatch.setattr(audit, "merge_runs", lambda runs: merge(runs, shard))
    monkeypatch.setattr(audit, "PAIRS", pairs)
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    assert sorted(map(tuple, audit.source_divergence(docs, top=20).collect())) == expected(rows, 20)


def test_long_texts_are_cut_between_terms():
    text = b"abc, defg hi" * 50
    for size in (1, 7, 100, 10_000):
        cut = list(audit.pieces(text, size))
        assert b"".join(cut) == text
        assert [t for c in cut for t in audit.TERM.findall(c)] == audit.TERM.findall(text)


def test_shares_of_large_counts_are_exact():
    import numpy as np

    n, total = np.array([0, 5, 4_000_000_000_000_000]), np.array([7, 6, 8_000_000_000_000_001])
    assert audit.exact_share(n, total).tolist() == [
        1 + 10**9 * (a + 1) // b for a, b in zip(n.tolist(), total.tolist())]


def test_nothing_diverges_in_no_documents(spark):
    assert audit.source_divergence(spark.createDataFrame([], ROWS)).isEmpty()
