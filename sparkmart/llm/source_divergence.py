"""How far the sources of a language differ in the terms that they use.

Term frequencies are counted by single-pass in-memory indexing. Each task builds postings of its
documents in memory; when they fill it, they are spilled as runs sorted by term, one for each
group (language and source). The runs are dealt to shards by a hash and merged there with a heap. No task holds more
than its own block of postings or its shard of the runs.

A group gives each of the ``V`` terms of its language the share
``1 + floor(SCALE * (count + 1) / (N + V))``, with ``N`` the group's count of all of them. The
divergence of ``p`` from ``q`` is the sum of ``floor((p - q)**2 / q)`` over the terms. Most terms
are missing in most groups, so for two groups the sum is put together from what each group's own
terms add beside a missing one, and a correction for the terms that both have. Corrections are
streamed from the postings of each term. Everything is integer arithmetic.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import slices, stored
from sparkmart.llm.words import hash_words, mix
from sparkmart.session import read_table

#: Letters and everything outside ASCII, in the bytes of a text after lower-casing.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
PIECE_BYTES = 1 << 20

#: Postings that a task holds before it spills them, and that a shard is to merge.
BLOCK_POSTINGS = 400_000
SHARD_POSTINGS = 400_000

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200

#: Pairs of sources whose corrections a task works out at once.
PAIRS = 1_000_000

PARTS = ["lang", "source", "terms", "n", "docs"]


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in stretches of about ``size`` bytes that cut no term."""
    start = 0
    while start < len(text):
        cut = NO_TERM.search(text, start + size) if start + size < len(text) else None
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def spill_runs(docs: DataFrame, block: int = BLOCK_POSTINGS) -> DataFrame:
    """Runs of postings, packed in ``PARTS``: the terms of a block's documents of one language and
    source in order, how often each occurs (``n``), and in how many documents (``docs``)."""
    def spill(postings: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, seen) in postings.items():
            terms = sorted(total)
            n, docs = (np.fromiter(map(c.__getitem__, terms), np.int64, len(terms)) for c in (total, seen))
            yield pa.record_batch([[lang], [source], [b" ".join(terms)], [n.tobytes()], [docs.tobytes()]], names=PARTS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, held = {}, 0
        for part in slices(batches):
            for text, lang, source in zip(part["text"], part["lang"].to_pylist(), part["source"].to_pylist()):
                total, seen = postings.setdefault((lang, source), (Counter(), Counter()))
                before, once = len(total), set()
                for piece in pieces(text.as_buffer().to_pybytes().lower()):
                    words = TERM.findall(piece)
                    total.update(words)
                    once.update(words)
                seen.update(once)
                held += len(total) - before
                if held >= block:
                    yield from spill(postings)
                    postings, held = {}, 0
        yield from spill(postings)

    return docs.select("lang", "source", "text").mapInArrow(
        index, "lang string, source string, terms binary, n binary, docs binary").where(F.length("terms") > 0)


def merge_runs(runs: DataFrame, shard: int = SHARD_POSTINGS) -> DataFrame:
    """The postings of all runs, added up: one row for each language, source and term."""
    shards = (runs.agg(F.sum(F.length("n"))).first()[0] or 0) // (8 * shard) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source, terms, n, docs in zip(*(batch[c].to_pylist() for c in PARTS)):
                home = hash_words(pa.array([terms], pa.binary()).cast(pa.string()), fold=False).hashes
                home = (mix(home + np.uint64(zlib.crc32(f"{lang} {source}".encode()))) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(home, kind="stable")  # each part keeps the order of its run
                terms = np.array(terms.split(b" "), object)[order]
                n, docs = (np.frombuffer(x, np.int64)[order] for x in (n, docs))
                names, first = np.unique(home[order], return_index=True)
                cuts = list(zip(first, np.append(first[1:], len(home))))
                yield pa.record_batch([
                    names, [lang] * len(names), [source] * len(names), [b" ".join(terms[i:j]) for i, j in cuts],
                    [n[i:j].tobytes() for i, j in cuts], [docs[i:j].tobytes() for i, j in cuts]], names=["shard", *PARTS])

    def combine(parts: pa.Table) -> pa.Table:
        groups = {}
        for lang, source, terms, n, docs in zip(*(parts[c].to_pylist() for c in PARTS)):
            groups.setdefault((lang, source), []).append(
                zip(terms.split(b" "), np.frombuffer(n, np.int64).tolist(), np.frombuffer(docs, np.int64).tolist()))
        out = []
        for (lang, source), each in groups.items():
            terms, n, docs = [], [], []
            for term, more, within in merge(*each):
                if terms and terms[-1] == term:
                    n[-1] += more
                    docs[-1] += within
                else:
                    terms.append(term)
                    n.append(more)
                    docs.append(within)
            out.append(pa.table([[lang] * len(n), [source] * len(n), pa.array(terms, pa.binary()).cast(pa.string()), n, docs],
                                names=["lang", "source", "term", "n", "docs"]))
        return pa.concat_tables(out)

    return runs.mapInArrow(deal, "shard long, lang string, source string, terms binary, n binary, docs binary").groupBy(
        "shard").applyInArrow(combine, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + terms))``; decimals, as the product may pass 64 bits."""
    return 1 + F.call_function("div", SCALE * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, all, of`` for each term in at least ``least`` documents of a language: its
    count and the ``(source, n)`` that make it up."""
    postings = merge_runs(stored(spill_runs(docs), "term-runs"))
    return stored(postings.groupBy("lang", "term").agg(
        F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("of"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least).drop("docs"), "kept-terms")


def term_groups(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, total, terms, lang_total, missing`` for each group of ``docs``: the counts of
    all terms in the group and in its language, the number of them, and the share that the group
    gives a term it does not have, which is null if there are none."""
    of_lang = terms.groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count("*").alias("terms"))
    of_source = terms.select("lang", F.inline("of")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    missing = F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms")))
    return stored(docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(
        of_lang, "lang", "left").select("lang", "source", *[
            F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")]).withColumn(
        "missing", missing), "term-groups")


def shares(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, term, source, p, q``: the share of each term in each group that has it, and in its
    whole language."""
    return terms.select("lang", "term", "all", F.inline("of")).join(groups, ["lang", "source"]).select(
        "lang", "term", "source", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))


def exact_share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` by long division, three digits at a time, for totals under 9e15."""
    left, out = n + 1, 0
    for _ in range(3):
        out = out * 1000 + left * 1000 // total
        left = left * 1000 % total
    return 1 + out


def corrections(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: for each two sources, what the terms that both have add
    beyond the terms of each beside a missing one.

    The groups go to every task: the result holds all pairs of them, so there are far fewer than
    could matter.
    """
    known = groups.where("terms > 0").orderBy("lang", "source").toArrow()
    of = {}
    for place, (lang, source) in enumerate(zip(known["lang"].to_pylist(), known["source"].to_pylist())):
        of.setdefault(lang, {})[source] = place
    table = terms.sparkSession.sparkContext.broadcast((of, *[
        known[c].to_numpy() for c in ("lang", "source", "total", "terms", "missing")]))

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, lang, source, total, kinds, missing = table.value
        for batch in batches:
            size = batch["of"].value_lengths().to_numpy().astype(np.int64)
            names, n = (batch["of"].flatten().field(c).to_numpy(zero_copy_only=False) for c in ("source", "n"))
            langs = np.repeat(batch["lang"].to_numpy(zero_copy_only=False), size)
            group = np.fromiter((of[a][b] for a, b in zip(langs, names)), np.int64, len(n))
            p, none = exact_share(n, total[group] + kinds[group]), missing[group]
            first = np.cumsum(size) - size
            start = 0
            while start < len(size):  # some terms at a time, so that their pairs stay few
                end = start + max(1, int(np.searchsorted(np.cumsum(size[start:] ** 2), PAIRS, side="right")))
                own = np.repeat(np.arange(start, end), size[start:end])
                a = np.repeat(np.arange(first[start], first[start] + len(own)), size[own])
                b = np.arange(len(a)) - np.repeat(np.cumsum(size[own]) - size[own], size[own]) + np.repeat(first[own], size[own])
                value = f(p[a], p[b]) - f(p[a], none[b]) - f(none[a], p[b]) + f(none[a], none[b])
                pair, where = np.unique(group[a] * len(total) + group[b], return_inverse=True)
                value, added = np.zeros(len(pair), np.int64), value
                np.add.at(value, where, added)
                a, b = np.divmod(pair, len(total))
                yield pa.record_batch([pa.array(x) for x in (lang[a], source[a], source[b], value)],
                                      names=["lang", "source", "item", "value"])
                start = end

    return terms.where(F.size("of") > 1).select("lang", "of").mapInArrow(
        correct, "lang string, source string, item string, value long").where("source != item").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each source from each other of its language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("other"))
    kinds = shares(terms, groups).groupBy("lang", "source", "p").agg(F.count("*").alias("n"))  # few: most counts are small
    beside = kinds.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum("n").alias("own"), F.sum(F.col("n") * distance(F.col("p"), F.col("other"))).alias("there"),
        F.sum(F.col("n") * distance(F.col("other"), F.col("p"))).alias("back"))
    back = beside.select("lang", F.col("source").alias("item"), F.col("item").alias("source"),
                         F.col("own").alias("their"), "back")
    zero = F.lit(0).cast("long")
    own, their, there, back_, more = (F.coalesce(c, zero) for c in ("own", "their", "there", "back", "value"))
    return groups.join(other, "lang").where("source != item").join(
        beside.drop("back"), ["lang", "source", "item"], "left").join(
        back, ["lang", "source", "item"], "left").join(
        corrections(terms, groups), ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce(
            (F.col("terms") - own - their) * distance(F.col("missing"), F.col("other")) + there + back_ + more,
            zero).alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far this one diverges from them.
    Part ``term`` ranks the ``top`` terms that set the source apart from its language, of those
    that it uses more. Ties go by item. Terms in fewer than ``least`` documents of a language do
    not count; a language without any has only zeros.

    Null texts, languages and sources count as empty ones, repeated rows each count, other columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = kept_terms(docs, least)
    groups = term_groups(docs, terms)
    apart = shares(terms, groups).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    pairs = source_pairs(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of the ``documents`` table differ, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
