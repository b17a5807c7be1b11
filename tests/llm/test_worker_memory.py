"""How much memory the text steps take in a Python worker."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm import ngram_join, quality, words


@pytest.mark.parametrize("step, most", [
    (quality.with_counts, 60), (lambda docs: ngram_join.set_sizes(docs, 5), 60),
    (lambda docs: ngram_join.incidence(docs, 5, 4), 100)], ids=["counts", "set sizes", "incidence"])
def test_work_arrays_stay_small_on_a_large_batch(spark, monkeypatch, step, most):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(5000)]
    texts = [" ".join(draw.choices(vocabulary, k=350)) for _ in range(5000)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    given = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: given.append(run))
    monkeypatch.setattr(words, "_powers", (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    step(docs)
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in given[0](iter([batch])))
        peak = tracemalloc.get_traced_memory()[1] / 2 ** 20
    finally:
        tracemalloc.stop()
    assert rows and peak < most
