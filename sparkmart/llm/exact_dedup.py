"""Exact duplicates by a minimal perfect hash over the distinct digests of a corpus.

An index maps the digest of each text seen so far to the document that stays. It is cut into
shards by the digest's leading bits. In a shard, every digest has a slot of its own from 0 to
n - 1: levels of bit arrays place the digests that meet no other, and the rest go on to the
next level. A slot holds the full digest and its winner, so a lookup compares all 32 bytes and
an unknown text is never taken for a known one.

Texts are equal when they are identical after A-Z are lower-cased; null counts as empty. Of
equal texts the largest ``doc_id`` stays, and a null ``doc_id`` only if no other has the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sparkmart.llm.common import slices, stored
from sparkmart.llm.words import mix
from sparkmart.session import read_table

SHARD_DIGESTS = 100_000
#: A text with more than one in this many rows has a large group, so there are fewer such texts.
LARGE_GROUPS = 10_000
INDEX = "shard int, levels array<int>, bits binary, digests binary, winners array<long>"


def with_digest(docs: DataFrame, name: str = "digest") -> DataFrame:
    """Add to each document the SHA-256 of its text with A-Z lower-cased."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for part in slices([pa.record_batch([batch["text"].cast(pa.string())], names=["text"])]):
                lower = pc.ascii_lower(part["text"]).cast(pa.binary())
                made += [hashlib.sha256(x.as_buffer()).digest() for x in lower]
            yield pa.record_batch([*batch.columns, pa.array(made, pa.binary())], names=[*batch.schema.names, name])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, BinaryType())]))


def text_digest(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` for each document."""
    return with_digest(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).drop("text")


def places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest (rows of four 64-bit words) in the bit array of a level."""
    return (mix(digests[:, 1] + mix(digests[:, 2] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build_shard(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, their bits end to end, and the slot of each of the distinct ``digests``."""
    left, sizes, bits, spots = np.arange(len(digests)), [], [], np.zeros(len(digests), np.int64)
    before = 0
    while len(left):
        size = 2 * len(left) + 1
        at = places(digests[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        spots[left[placed]] = before + at[placed]
        sizes.append(size)
        bits.append(alone)
        before += size
        left = left[~placed]
    all_bits = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, all_bits, np.cumsum(all_bits)[spots] - 1


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The only slot that each digest can have, -1 for those that no level places."""
    rank, slot, before = np.cumsum(bits) - 1, np.full(len(digests), -1), 0
    for level, size in enumerate(sizes):
        open_ = np.flatnonzero(slot < 0)
        at = before + places(digests[open_], level, size)
        slot[open_[bits[at]]] = rank[at[bits[at]]]
        before += size
    return slot


def as_words(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def with_shard(df: DataFrame, shards: int) -> DataFrame:
    head = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    return df.withColumn("shard", (head % shards).cast("int"))


def build_index(winners: DataFrame, shards: int) -> DataFrame:
    """The index over distinct ``(digest, keep_id)`` rows, one row for each shard."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        digests = as_words(rows["digest"])
        sizes, bits, slots = build_shard(digests)
        order = np.argsort(slots)
        return pd.DataFrame({
            "shard": [key[0]], "levels": [sizes], "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[order].tobytes()],
            "winners": [rows["keep_id"].to_numpy()[order]]})

    return with_shard(winners, shards).groupBy("shard").applyInPandas(build, INDEX)


def look_up(texts: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Add ``keep_id`` to rows with a ``digest``: the winner in the index, null if unknown.

    Each shard's rows meet in one task, so copies should be folded to one row before.
    """
    def match(rows: pa.Table, shard: pa.Table) -> pa.Table:
        winner = pa.nulls(len(rows), pa.int64())
        if len(shard) and len(rows):
            s, wanted = shard.to_pylist()[0], as_words(rows["digest"].to_pylist())
            bits = np.unpackbits(np.frombuffer(s["bits"], np.uint8), count=sum(s["levels"])).astype(bool)
            slot = find_slots(wanted, s["levels"], bits)
            held = np.frombuffer(s["digests"], np.uint64).reshape(-1, 4)
            known = (slot >= 0) & (held[slot] == wanted).all(axis=1)
            winner = pa.array(np.asarray(s["winners"], np.int64)[slot], mask=~known)
        return rows.drop_columns(["shard"]).append_column("keep_id", winner)

    return with_shard(texts, shards).groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        match, StructType([*texts.schema.fields, StructField("keep_id", LongType())]))


def index_texts(groups: DataFrame) -> tuple[DataFrame, int]:
    """The index over distinct texts, ``(digest, keep_id)`` rows, and its number of shards.

    Later documents can be looked up in it. A text without any ``doc_id`` has no winner to hold.
    """
    winners = groups.where("keep_id is not null")
    shards = winners.count() // SHARD_DIGESTS + 1
    return build_index(winners.select("digest", "keep_id"), shards), shards


def fold_copies(digests: DataFrame, newest: str) -> DataFrame:
    """One row for each text: its digest, its largest ``doc_id`` and its number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias(newest), F.count("*").alias("n"))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id, keep_id, group_size, kept, digest``.

    The half with the larger ids is the history: its texts make the index, and their winners are
    final. The other half is looked up in it. Texts that it knows are repeats; the unknown ones
    have a winner among themselves.

    Rows that repeat a ``doc_id`` with the same text count in ``group_size``, and ``kept`` is true
    for each of them. An empty table gives an empty result.
    """
    digests = stored(text_digest(docs), "digests")
    middle, rows = digests.agg(F.percentile_approx("doc_id", 0.5), F.count("*")).first()
    past = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    history = stored(fold_copies(digests.where(past), "keep_id"), "digest-history")
    index, shards = index_texts(history)
    asked = look_up(fold_copies(digests.where(~past), "newest"), stored(index, "digest-index"), shards)
    answers = stored(asked, "digest-lookups")
    repeats = answers.where("keep_id is not null").select("digest", "keep_id", "n")
    unknown = answers.where("keep_id is null").select("digest", F.col("newest").alias("keep_id"), "n")
    groups = stored(history.unionByName(repeats).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")).unionByName(
        unknown.withColumnRenamed("n", "group_size")).where("group_size > 1"), "digest-groups")

    # Texts that fill a share of the corpus are few, so they go to every task; their rows need no shuffle.
    large = F.col("group_size") * LARGE_GROUPS > rows
    hot = F.broadcast(groups.where(large))
    single = digests.join(hot, "digest", "left_anti").join(groups.where(~large), "digest", "left")
    found = single.unionByName(digests.join(hot, "digest"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: one for each text.

    ``doc_id`` and text tell documents apart, so different texts stay even if they share an id or
    have none. A repeated row stays once.
    """
    kept = stored(find_duplicates(docs).where("kept").groupBy("doc_id", "digest").agg(
        F.count("*").alias("_rows")).withColumnsRenamed({"doc_id": "_kept_id", "digest": "_kept"}), "digest-kept")
    known = with_digest(docs, "_digest")

    def of(ids: DataFrame) -> DataFrame:
        same = known["doc_id"].eqNullSafe(ids["_kept_id"]) & (known["_digest"] == ids["_kept"])
        return known.join(ids.hint("merge"), same, "left_semi")

    again = kept.where("_rows > 1")
    once = of(kept.where("_rows = 1"))
    if not again.isEmpty():
        once = once.unionByName(of(again).dropDuplicates(["doc_id", "_digest"]))
    return once.drop("_digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of each group stays."""
    found = find_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
