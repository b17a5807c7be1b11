"""Toxicity by class-conditional Kneser-Ney models.

One model is learned from toxic documents and one from ordinary ones. A word is as likely in a
class as the number of different words that it follows there, so copied passages weigh no more
than one. The discounts come from the counts of counts. What they take off goes to a back-off that
both classes share, in which a word counts once for each class that has it: an expression too rare
to tell the classes apart weighs nearly the same in both. A text is scored by the difference of its
two log-likelihoods per word, over the whole text and in its most suspect stretch. A logistic
curve, fitted on documents that the models were not learned from, turns the two into a score from
0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import slices, stored
from sparkmart.llm.words import Words, hash_words
from sparkmart.session import read_table

#: Labelled documents of each class that the models are learned from, at most.
SAMPLE = 2000
#: Words of the stretch that is looked at by itself.
STRETCH = 10
RIDGE = 1e-4


class Model(NamedTuple):
    """By sorted word hash, how much likelier a word is in toxic texts, as a logarithm."""

    words: np.ndarray
    ratio: np.ndarray
    unknown: float


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))])


def learn(words: np.ndarray, counts: np.ndarray) -> Model:
    """Compare both models; ``counts`` has a row for toxic and one for ordinary texts, with the
    number of different words that each word follows there."""
    order = np.argsort(words)
    words, counts = words[order], counts[:, order]
    shared = (counts > 0).sum(axis=0)
    total = shared.sum() + 1
    each, unknown = [], []
    for own in counts:
        off = discounts(own)[np.minimum(own, 3)]
        size = max(own.sum(), 1)
        left = off.sum() / size if off.any() else 1.0
        each.append(np.log((own - off) / size + left * np.maximum(shared, 0.5) / total))
        unknown.append(np.log(left / total))
    return Model(words, each[0] - each[1], float(unknown[0] - unknown[1]))


def features(model: Model, words: Words) -> np.ndarray:
    """For each text, the difference of log-likelihoods per word: whole, and highest stretch."""
    h, n = words.hashes, len(words.hashes)
    if not n:
        return np.zeros((2, len(words.counts)))
    ratio = np.full(n, model.unknown)
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, h), len(model.words) - 1)
        ratio = np.where(model.words[at] == h, model.ratio[at], ratio)
    total = np.concatenate([[0.0], np.cumsum(ratio)])
    count = np.maximum(words.counts, 1)
    whole = (total[words.first[1:]] - total[words.first[:-1]]) / count
    end = np.minimum(np.arange(n) + STRETCH, np.repeat(words.first[1:], words.counts))
    stretch = (total[end] - total[:-1]) / STRETCH
    peak = np.zeros(len(count))
    full = words.counts > 0
    peak[full] = np.maximum.reduceat(stretch, words.first[:-1][full])
    return np.stack([whole, peak])


def fit_curve(x: np.ndarray, y: np.ndarray, share: float, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve over rows of ``x`` and a constant.

    The classes weigh as in the labels, of which ``share`` are toxic, so that a score of one
    half is where toxic and ordinary documents are equally frequent.
    """
    x = np.vstack([x, np.ones(x.shape[1])])
    weight = np.where(y == 1, share / max((y == 1).sum(), 1), (1 - share) / max((y == 0).sum(), 1))
    b = np.zeros(len(x))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -30, 30)))
        slope = x @ (weight * (y - p)) - RIDGE * b
        bend = (x * (weight * p * (1 - p))) @ x.T + RIDGE * np.eye(len(x))
        b = b + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return b


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Model, np.ndarray]:
    """Models and curve from the texts of ``docs`` and ``labels`` of ``(doc_id, toxic)``.

    At most ``sample`` documents of each class are drawn, by a hash of ``doc_id``; only their texts
    are fetched, and only what is known of their words comes to the driver. Each half is scored by
    models of the other to fit the curve.
    """
    share = labels.agg(F.avg("toxic")).first()[0]
    drawn = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample) for toxic in (1, 0)]
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select(
        "text", "toxic", half.alias("half")), "toxic-sample")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = hash_words(part["text"])
            left = np.roll(words.hashes, 1)
            left[words.first[:-1][words.counts > 0]] = 0
            own = [np.repeat(part[c].to_numpy(), words.counts) for c in ("toxic", "half")]
            yield pa.record_batch([pa.array(x) for x in (*own, left.view(np.int64), words.hashes.view(np.int64))],
                                  names=["toxic", "half", "a", "b"])

    def seen(toxic: int, halves: int) -> Column:
        return F.count_if((F.col("toxic") == toxic) & (F.col("halves").bitwiseAND(halves) > 0))

    known = rows.mapInArrow(pairs, "toxic int, half int, a long, b long").groupBy("toxic", "a", "b").agg(
        F.bit_or(F.col("half") + 1).alias("halves")).groupBy("b").agg(*[
            seen(toxic, halves).cast("int").alias(f"n{toxic}{halves}") for halves in (1, 2, 3) for toxic in (1, 0)]).toArrow()
    word = known["b"].to_numpy().view(np.uint64)
    first, second, whole = (learn(word, np.stack([known[f"n{toxic}{halves}"].to_numpy() for toxic in (1, 0)]))
                            for halves in (1, 2, 3))
    other = rows.sparkSession.sparkContext.broadcast([second, first])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, by = hash_words(part["text"]), part["half"].to_numpy()
            x = np.where(by == 0, features(other.value[0], words), features(other.value[1], words))
            yield pa.record_batch([pa.array(x[0]), pa.array(x[1]), part["toxic"]], names=["whole", "peak", "toxic"])

    x = rows.mapInArrow(measure, "whole double, peak double, toxic int").toPandas().sort_values(["whole", "peak", "toxic"])
    return whole, fit_curve(x[["whole", "peak"]].to_numpy().T, x["toxic"].to_numpy(), 0.5 if share is None else share)


def score(docs: DataFrame, model: Model, curve: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = features(shared.value, hash_words(part["text"]))
            p = 1 / (1 + np.exp(-np.clip(curve[:2] @ x + curve[2], -30, 30)))
            yield pa.record_batch([part["doc_id"], pa.array(p)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out fifth.

    Without labels of both classes every score is near one half.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    labels = read_table(spark, data_dir, "labels").where("toxic is not null").select(
        "doc_id", F.col("toxic").cast("int"))
    model, curve = fit(docs, labels.where(fold != 0))
    return score(docs, model, curve).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
