"""Language-model scores from all segmentations of a text into subwords.

The pieces of an existing vocabulary, weighted by its scores, span a lattice over each word: a
path is one way to put the word together. A forward recursion in log space adds up all paths,
so a word has a probability whatever its spelling. Expected counts over the words of the
training documents first fit the weights to the corpus. A word seen in training is also one arc
of its own, with its discounted frequency; the discounted mass goes to the lattice. So is a word
that the text itself has used before, since texts keep to their language and subject.

Counts, weights and word probabilities come from tables over the whole corpus. Words above a
share of all words, hence few, go to every task; the others meet the documents in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import slices, stored
from sparkmart.llm.words import hash_words, mix, powers
from sparkmart.session import read_table

#: A word that makes up this share of all words is frequent: there are at most 50,000.
FREQUENT = 1 / 50_000
FIT_ROUNDS = 3
#: How many words of a text weigh as much as all that is known from the corpus. Of 30 to 3000, this
#: value gave a fold of the training documents, left out for the purpose, the best scores.
OWN_WORDS = 3000.0


class Pieces(NamedTuple):
    """Sorted hashes of the pieces, the log weight of each and of a byte outside them, how likely a
    word ends after a piece, and the length of the longest piece in bytes."""

    hashes: np.ndarray
    weight: np.ndarray
    other: float
    stop: float = 0.25
    longest: int = 64


def read_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Its scores are negative ranks; a piece's first weight is the inverse of its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    best: dict[str, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", "").lower()
            if piece:
                best[piece] = max(best.get(piece, -np.inf), model.get_score(i))
    words = hash_words(pa.array(list(best)))
    whole = words.counts == 1
    hashes = words.hashes[words.first[:-1][whole]]
    rank = -np.array(list(best.values()))[whole]
    order = np.argsort(hashes)
    weight = 1 / (rank[order] + 10)
    return Pieces(hashes[order], np.log(weight / weight.sum() * 0.999), float(np.log(0.001 / 256)),
                  longest=max(len(p.encode()) for p in best))


def lattice(words: list[str], pieces: Pieces, expected: bool = False) -> np.ndarray:
    """Log probability of each word over all segmentations, in natural logarithms.

    With ``expected``, the expected number of times that each piece is used instead.
    """
    size = np.array([len(w.encode()) for w in words], np.int64)
    out = np.zeros(len(pieces.hashes) if expected else len(words))
    order = np.argsort(size, kind="stable")
    start = 0
    while start < len(order):
        width = int(size[order[start]])
        end = start + 1
        while end < len(order) and end - start < 20_000 // (width + 1) + 1 and size[order[end]] <= width + 2:
            end += 1
        some = order[start:end]
        result = _lattice([words[i].encode() for i in some], size[some], pieces, expected)
        if expected:
            out += result
        else:
            out[some] = result
        start = end
    return out


def _lattice(words: list[bytes], size: np.ndarray, pieces: Pieces, expected: bool) -> np.ndarray:
    n, width = len(words), int(size.max())
    text = np.frombuffer(b"".join(w.ljust(width, b" ") for w in words), np.uint8).reshape(n, width)
    up, down = powers(width + 1)
    total = np.zeros((n, width + 1), np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:width], axis=1, out=total[:, 1:])
    reach = min(pieces.longest, width)
    arc = np.full((width, reach, n), -np.inf)  # log weight of the piece of length l + 1 from i
    which = np.zeros((width, reach, n), np.int64)
    go_on = np.log(1 - pieces.stop)
    for length in range(1, reach + 1):
        part = mix((total[:, length:] - total[:, :-length]) * down[:width - length + 1]).T
        at = np.minimum(np.searchsorted(pieces.hashes, part), len(pieces.hashes) - 1)
        met = pieces.hashes[at] == part
        weight = np.where(met, pieces.weight[at], pieces.other if length == 1 else -np.inf)
        arc[:width - length + 1, length - 1] = weight + go_on
        which[:width - length + 1, length - 1] = np.where(met, at, -1)
    ahead = np.full((width + 1, n), -np.inf)
    ahead[0] = 0
    with np.errstate(divide="ignore", invalid="ignore"):
        for j in range(1, width + 1):
            k = np.arange(1, min(reach, j) + 1)
            ahead[j] = np.logaddexp.reduce(ahead[j - k] + arc[j - k, k - 1], axis=0)
        whole = ahead[size, np.arange(n)]
        if not expected:
            return whole + np.log(pieces.stop / (1 - pieces.stop))
        behind = np.full((width + 1, n), -np.inf)
        for i in range(width, -1, -1):
            k = np.arange(1, min(reach, width - i) + 1)
            if len(k):
                behind[i] = np.logaddexp.reduce(behind[i + k] + arc[i, k - 1], axis=0)
            behind[i][size == i] = 0
        used = np.zeros(len(pieces.hashes))
        for length in range(1, reach + 1):
            p = np.exp(ahead[:width - length + 1] + arc[:width - length + 1, length - 1] + behind[length:] - whole)
            at = which[:width - length + 1, length - 1]
            fine = (at >= 0) & np.isfinite(p)
            used += np.bincount(at[fine], p[fine], len(used))
    return used


def count_words(docs: DataFrame) -> DataFrame:
    """``word, trained, all``: how often each word occurs in the training rows and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=8 << 20):
            for train in (False, True):
                own = part.filter(pc.equal(part["train"], train))
                lower = pc.ascii_lower(own["text"])
                found = pc.value_counts(pc.ascii_split_whitespace(lower).flatten())
                yield pa.record_batch([found.field("values"), pa.array([train] * len(found), pa.bool_()), found.field("counts")],
                                      names=["word", "train", "n"])

    return docs.select("train", "text").mapInArrow(count, "word string, train boolean, n long").where(
        "word != ''").groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("train"), F.col("n"))), F.lit(0)).alias("trained"), F.sum("n").alias("all"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = FIT_ROUNDS) -> Pieces:
    """Weights that make the distinct training words likelier, by expectation maximisation."""
    kinds = words.where("trained > 0").count()
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], now: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(now.hashes))
            for batch in batches:
                total += lattice(batch["word"].to_pylist(), now, expected=True)
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["piece", "n"])

        used = words.where("trained > 0").select("word").mapInArrow(
            expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        weight = np.full(len(pieces.hashes), 0.01)
        weight[used["piece"].to_numpy(np.int64)] += used["n"].to_numpy()
        stop = min(max(kinds / weight.sum(), 0.01), 0.9)
        pieces = pieces._replace(weight=np.log(weight / weight.sum() * 0.999), stop=stop)
    return pieces


def word_scores(words: DataFrame, pieces: Pieces, tokens: int, kinds: int,
                discount: float) -> DataFrame:
    """``hash, all, trained, logp`` of each word; ``logp`` is its log10 probability."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, trained = batch["word"], batch["trained"].to_numpy().astype(float)
            own = np.maximum(trained - discount, 0) / max(tokens, 1)
            free = discount * kinds / tokens if tokens else 1.0
            with np.errstate(divide="ignore"):
                p = np.logaddexp(np.log(own), np.log(free) + lattice(text.to_pylist(), pieces)) / np.log(10)
            yield pa.record_batch([pa.array(hash_words(text).hashes.view(np.int64)), batch["all"],
                                   batch["trained"], pa.array(p)], names=["hash", "all", "trained", "logp"])

    return words.mapInArrow(judge, "hash long, all long, trained long, logp double")


def used_before(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each word occurs in its row before."""
    order = np.lexsort((hashes, rows))
    new = np.append(True, (np.diff(rows[order]) != 0) | (hashes[order][1:] != hashes[order][:-1]))[:len(order)]
    at = np.arange(len(order))
    count = np.empty(len(order), np.int32)
    count[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return count


def score_documents(docs: DataFrame, pieces: Pieces, own_words: float = OWN_WORDS) -> DataFrame:
    """Scores of ``(doc_id, text, train)`` rows: ``doc_id, train, n_tokens, n_known,
    train_tokens, base_score, score``, the scores as log10 probabilities of a whole text.

    Each text ends with an end token. The base score is that of single words with half a count
    added; null texts count as empty. Rows are kept apart even where they repeat.

    After ``t`` words of a text, ``c`` of them the next one, that has the probability
    ``(c * (1 - end) + own_words * p) / (t + own_words)``, with ``p`` and ``end`` from the corpus.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs), "lm-words")
    ends, rows = docs.agg(F.count(F.when(F.col("train"), 1)), F.count("*")).first()
    size = words.agg(F.sum("trained"), F.count(F.when(F.col("trained") > 0, 1)), F.sum("all"),
                     *[F.count(F.when(F.col("trained") == n, 1)) for n in (1, 2)]).first()
    tokens, kinds = (size[0] or 0) + ends, (size[1] or 0) + (ends > 0)
    once, twice = size[3], size[4]
    discount = once / (once + 2 * twice) if once and twice else 0.5  # the usual estimate
    scored = stored(word_scores(words, fit_pieces(words, pieces), tokens, kinds, discount), "lm-scores")
    frequent = scored.where(F.col("all") > FREQUENT * (size[2] or 0)).orderBy("hash").toPandas()
    end = min(max(ends - discount, discount) / max(tokens, 1), 0.5)
    table = spark.sparkContext.broadcast([
        frequent["hash"].to_numpy(np.int64), (frequent["trained"] > 0).to_numpy(),
        np.log10(frequent["trained"].to_numpy(float) + 0.5), frequent["logp"].to_numpy(float)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known, base, logp = table.value
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            found = hash_words(part["text"])
            h, first = found.hashes.view(np.int64), found.first
            at = np.minimum(np.searchsorted(hashes, h), max(len(hashes) - 1, 0))
            met = hashes[at] == h if len(hashes) else np.zeros(len(h), bool)

            def total(each: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(each)])[first])

            def of(values: np.ndarray) -> np.ndarray:
                return np.where(met, values[at], 0) if len(hashes) else np.zeros(len(h))

            again = used_before(found.rows, h)
            p = of(logp)
            p = np.where(again > 0, np.log10(again * (1 - end) + own_words * 10 ** np.maximum(p, -300)),
                         p + np.log10(own_words))
            place = np.arange(len(h)) - np.repeat(first[:-1], found.counts)
            p = np.where(met, p, 0) - np.log10(place + own_words)
            rare = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(~met)])[first].astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(h[~met]), pa.array(again[~met])], ["hash", "again"]))
            yield pa.record_batch([
                pa.array(np.arange(row, row + len(part))), part["doc_id"], part["train"], pa.array(found.counts + 1),
                pa.array(total(of(known)).astype(np.int64)), pa.array(total(of(base))), pa.array(total(p)), rare],
                names=["row", "doc_id", "train", "n_tokens", "known", "base", "logp", "rare"])
            row += len(part)

    parts = stored(docs.select("doc_id", "text", "train").mapInArrow(
        add, "row long, doc_id long, train boolean, n_tokens long, known long, base double, logp double, "
             "rare array<struct<hash: long, again: int>>"), "lm-parts")
    in_text = F.when(F.col("again") > 0, F.log10(F.col("again") * (1 - end) + own_words * F.pow(F.lit(10.0), "p"))
                     ).otherwise(F.col("p") + float(np.log10(own_words)))
    rest = parts.select("row", F.inline("rare")).join(
        scored.select("hash", "trained", F.col("logp").alias("p")), "hash").groupBy("row").agg(
        F.count(F.when(F.col("trained") > 0, 1)).alias("k"), F.sum(F.log10(F.col("trained") + 0.5)).alias("b"),
        F.sum(in_text).alias("p"))
    zero = F.lit(0)
    per_token = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return parts.drop("rare").join(rest, "row", "left").select(
        "doc_id", "train", "n_tokens",
        (F.col("known") + F.coalesce("k", zero) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", zero) + F.lit(float(np.log10(ends + 0.5)))
         - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("logp") + F.coalesce("p", zero) + F.lit(float(np.log10(end)))).alias("score"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model that a held-out fifth has no part in."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        (F.coalesce(fold, F.lit(0)) != 1).alias("train"))
    return score_documents(docs, read_pieces()).withColumn("held_out", ~F.col("train")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
