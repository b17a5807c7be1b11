"""Quality rules: fixed limits, then robust multivariate outliers of text statistics.

Each text gives a vector of transformed statistics. For every language and source, a minimum
covariance determinant estimate finds the centre and spread of the most concentrated share of
its vectors: starting from medians, each step keeps the closest share and re-estimates from
it, which never raises the determinant. All documents take part in every step, as sums that
Spark adds up per group. A document is rejected when its Mahalanobis distance from the centre
is too large. Sources with few documents are estimated together, per language or overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import FINE_SLICE_BYTES, set_aside, slices, stored
from sparkmart.llm.words import SPACE, hash_words, mix, per_row, powers, windows
from sparkmart.session import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
SYMBOLS = "#*$%&|<>"
MARKS = "!?;:=_~^{}[]\\/"

#: Spread that a statistic has at least, so that one odd character among clean texts is none.
LEAST_SPREAD = 0.05
SHARE = 0.75
STEPS = 4
LEAST_GROUP = 200
#: Mahalanobis distance from which a document is rejected.
FARTHEST = 8.0


def among(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


IS_SYMBOL, IS_MARK, IS_UPPER = among(SYMBOLS), among(MARKS), among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a key that occurs again in their row, and which are not its first."""
    own = mix(key + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    again[order] = np.append(same, False) | np.append(False, same)
    later[order[1:]] = same
    return again, later


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    words = hash_words(texts, fold=False)
    data, offsets, rows = words.data, words.offsets, len(texts)
    solid = ~SPACE[data]
    grams, at = windows(words, 3)
    again, _ = repeats(words.rows[at], grams)
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True
    begin = np.zeros(len(data), bool)
    begin[1:] = data[:-1] == 10
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    line = np.flatnonzero(begin)
    later = np.zeros(len(line), bool)
    if len(line):
        up, down = powers(len(data))
        value = (data.astype(np.uint64) + np.uint64(1)) * (data != 10)
        hashed = np.add.reduceat(value * up[:len(data)], line) * down[line]
        with_word = np.flatnonzero(per_row(solid, np.append(line, len(data))) > 0)
        of = np.searchsorted(offsets, line[with_word], side="right") - 1
        later[with_word] = repeats(of, mix(hashed[with_word]))[1]
    return [words.counts, per_row(solid & ((data & 0xC0) != 0x80), offsets),
            per_row(IS_SYMBOL[data], offsets), per_row(later, np.searchsorted(line, offsets)),
            per_row(covered, words.first), per_row(IS_UPPER[data], offsets),
            per_row(IS_MARK[data], offsets)]


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_counts`` of the text statistics."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch.append_column("_text", batch["text"])], "_text", FINE_SLICE_BYTES):
                made = [pa.array(x.astype(np.int64)) for x in text_counts(part["_text"])]
                at = part.schema.get_field_index("_text")
                yield part.set_column(at, "_counts", pa.StructArray.from_arrays(made, COUNTS))

    fields = ", ".join(f"{c}: bigint" for c in COUNTS)
    return docs.mapInArrow(count, docs.select("*", F.lit(None).cast(f"struct<{fields}>").alias("_counts")).schema)


def vector() -> Column:
    """The transformed statistics of ``_counts``: word length, and roots of shares of a text.

    Roots spread out small shares, among which clean texts differ little from each other.
    """
    c = {name: F.col("_counts")[name].cast("double") for name in COUNTS}
    words, chars = F.greatest(c["n_words"], F.lit(1.0)), F.greatest(c["word_chars"], F.lit(1.0))
    return F.array(F.log(chars / words), F.sqrt(c["n_symbols"] / chars), F.sqrt(c["n_dup_lines"] / words),
                   F.sqrt(c["n_repeat_words"] / words), F.sqrt(c["n_upper"] / chars),
                   F.sqrt(c["n_marks"] / chars))


WIDTH = 6


def distance() -> Column:
    """Mahalanobis distance of ``x`` from ``centre`` under the matrix ``precision``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(WIDTH)]
    total = F.lit(0.0)
    for i in range(WIDTH):
        row = F.lit(0.0)
        for j in range(WIDTH):
            row = row + F.col("precision")[i * WIDTH + j] * off[j]
        total = total + row * off[i]
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def estimate(vectors: DataFrame) -> DataFrame:
    """Centre and precision matrix of the ``x`` of each ``cell``."""
    pairs = [(i, j) for i in range(WIDTH) for j in range(i, WIDTH)]
    sums = vectors.groupBy("cell").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(WIDTH)]).alias("centre"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("spread"))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for spread in rows["spread"]:
                full = np.zeros((WIDTH, WIDTH))
                for (i, j), v in zip(pairs, spread):
                    full[i, j] = full[j, i] = v
                made.append(np.linalg.inv(full + np.eye(WIDTH) * LEAST_SPREAD ** 2).ravel())
            yield pd.DataFrame({"cell": rows["cell"], "centre": rows["centre"], "precision": made})

    return stored(sums.mapInPandas(invert, "cell string, centre array<double>, precision array<double>"),
                  "quality-centres")


def keys() -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in ("lang", "source")]


def fit(counted: DataFrame, share: float = SHARE, steps: int = STEPS,
        least_group: int = LEAST_GROUP) -> DataFrame:
    """The estimate for each language and source: ``_lang, _source, centre, precision``."""
    rows = counted.where("_counts.n_words > 0").select(*keys(), vector().alias("x"))
    sizes = rows.groupBy("_lang", "_source").agg(F.count("*").alias("n"))
    rest = sizes.where(F.col("n") < least_group).groupBy("_lang").agg(F.sum("n").alias("lang_n"))
    cells = stored(sizes.join(rest, "_lang", "left").select(
        "_lang", "_source", F.when(F.col("n") >= least_group, F.to_json(F.array("_lang", "_source")))
        .when(F.col("lang_n") >= least_group, F.to_json(F.array("_lang"))).otherwise("[]").alias("cell")),
        "quality-cells")
    vectors = stored(rows.join(cells, ["_lang", "_source"]).select("cell", "x"), "quality-vectors")
    middle = vectors.groupBy("cell").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(WIDTH)]).alias("centre"))
    unit = [float(v) for v in (np.eye(WIDTH) / LEAST_SPREAD ** 2).ravel()]
    model = stored(middle.withColumn("precision", F.array(*map(F.lit, unit))), "quality-centres")
    for _ in range(steps):
        placed = vectors.join(model, "cell").select("cell", "x", distance().alias("d"))
        # one row for each cell, stored so that Spark knows its size and need not deal rows by cell
        cut = stored(placed.groupBy("cell").agg(F.percentile_approx("d", share, 1000).alias("cut")),
                     "quality-cuts")
        model = estimate(placed.join(cut, "cell").where("d <= cut"))
    return stored(cells.join(model, "cell").drop("cell"), "quality-model")


def judge(counted: DataFrame, model: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """Add ``_failed`` (the fixed limits), ``_distance`` and ``_kept`` to counted documents.

    The limits fail texts of under 50 words, and those in which more than half of the words
    stand in 3-word runs that the text repeats.
    """
    joined = counted.select("*", *keys(), vector().alias("x")).join(model, ["_lang", "_source"], "left")
    failed = (F.col("_counts.n_words") < 50) | (
        100 * F.col("_counts.n_repeat_words") > 50 * F.col("_counts.n_words"))
    return joined.withColumn("_failed", failed).withColumn("_distance", distance()).withColumn(
        "_kept", ~failed & (F.coalesce("_distance", F.lit(0.0)) <= farthest))


def reject_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    model = fit(with_counts(docs.select("lang", "source", F.col("text").cast("string"))))
    rows = set_aside(docs, "lang", "source", "text")
    return judge(with_counts(rows), model).where("_kept").select(*rows.columns).toDF(*docs.columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it.

    Null texts count as empty and fail; null languages and sources form groups of their own.
    """
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), "lang", "source", F.col("text").cast("string"))
    counted = stored(with_counts(docs).drop("text"), "quality-counts")
    return judge(counted, fit(counted)).select(
        "doc_id", *[F.col("_counts")[c].alias(c) for c in COUNTS[:5]],
        F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"),
        F.col("_distance").alias("distance"))
