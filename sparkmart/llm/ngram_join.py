"""Similar documents by a blocked sparse product of the document by n-gram incidence matrix.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a
threshold. Documents with equal sets form one class, so that copies count once.

1. The incidence matrix is cut into blocks of columns (n-grams). Each block finds which of its
   n-grams several classes share; only those can add to an overlap.
2. Cut again by rows, a class drops out if it has too many n-grams of its own for any partner.
   The shared n-grams of the others are dealt to more parts than two partners can differ in, so
   partners agree in whole parts. Each class is filed under its rarest parts. A part holds
   several n-grams, so unrelated texts seldom agree in one, however many share single n-grams.
3. Classes that meet in a part form families. Links never leave a family. Its rows are
   cut into tiles, and each pair of tiles multiplies its part of the matrix in column blocks,
   accumulates the overlaps and discards the pairs below the bound that their sizes set.

N-grams are 64-bit hashes, so counts are exact up to hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import FINE_SLICE_BYTES, set_aside, slices, stored, told_apart, with_ids
from sparkmart.llm.components import components
from sparkmart.llm.words import hash_words, mix, windows
from sparkmart.session import read_table

BLOCK_ENTRIES = 1_500_000
TILE_ROWS = 2048
COLUMN_BLOCK = 2048
ROW_BLOCK = 4096
#: Below this threshold parts would hold hardly more than one n-gram, so single n-grams serve.
PARTS_FROM = 80


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text end to end, their number, and a hash of each set."""
    words = hash_words(texts)
    grams, at = windows(words, width)
    edges = np.searchsorted(at, words.first)
    sets = []
    for row, n in enumerate(words.counts):
        if 0 < n < width:  # too short for a window: the whole text is one n-gram
            own = words.hashes[words.first[row]:words.first[row + 1]]
            total = np.full(1, n, np.uint64)
            for k in range(n):
                total = mix(total + own[k:k + 1])
            sets.append(total)
        else:
            sets.append(np.unique(grams[edges[row]:edges[row + 1]]))
    size = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat + np.uint64(7)), dtype=np.uint64)])
    edge = np.concatenate([[0], np.cumsum(size)])
    node = mix(total[edge[1:]] - total[edge[:-1]] + size.astype(np.uint64)).view(np.int64)
    return flat, size, node


def set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node)``: the set size of each document and the class it is in."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=FINE_SLICE_BYTES):
            _, size, node = ngram_sets(part["text"], width)
            yield pa.record_batch([part["doc_id"], pa.array(size), pa.array(node, mask=size == 0)],
                                  names=["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, node long")


def incidence(docs: DataFrame, width: int, blocks: int) -> DataFrame:
    """The incidence matrix in column blocks, packed: one row for each block and text slice.

    ``nodes`` lists the classes that have n-grams in the block and ``counts`` how many each;
    ``grams`` holds their 64-bit hashes end to end.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=4 << 20):
            sets = [ngram_sets(few["text"], width) for few in slices([part], limit=FINE_SLICE_BYTES)]
            flat, size, node = map(np.concatenate, zip(*sets))
            _, once = np.unique(node, return_index=True)
            new = np.zeros(len(node), bool)
            new[once] = True
            keep = np.repeat(new, size)
            flat, owner = flat[keep], np.repeat(np.flatnonzero(new), size[new])
            block = ((flat >> np.uint64(40)) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            flat, owner, block = flat[order], owner[order], block[order]
            run = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(block, prepend=-1))
            count = np.diff(run, append=len(flat)).astype(np.uint32)
            names, first = np.unique(block, return_index=True)
            last = np.append(first[1:], len(flat))
            a, b = np.searchsorted(run, first), np.searchsorted(run, last)
            yield pa.record_batch([
                pa.array(names),
                pa.array([node[owner[run[i:j]]].tobytes() for i, j in zip(a, b)], pa.binary()),
                pa.array([count[i:j].tobytes() for i, j in zip(a, b)], pa.binary()),
                pa.array([flat[i:j].tobytes() for i, j in zip(first, last)], pa.binary()),
            ], names=["block", "nodes", "counts", "grams"])

    return docs.mapInArrow(pack, "block int, nodes binary, counts binary, grams binary")


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def shared_ngrams(matrix: DataFrame, row_blocks: int) -> DataFrame:
    """The entries of n-grams that several classes share, dealt to blocks of rows (classes)."""
    def share(block: pa.Table) -> pa.Table:
        node = np.repeat(_joined(block["nodes"], np.int64), _joined(block["counts"], np.uint32))
        gram = _joined(block["grams"], np.int64)
        order = np.argsort(gram)
        gram, node = gram[order], node[order]
        same = gram[1:] == gram[:-1]
        often = np.append(same, False) | np.append(False, same)
        gram, node = gram[often], node[often]
        order = np.lexsort((node, gram))
        gram, node = gram[order], node[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        gram, node = gram[new], node[new]
        _, where, df = np.unique(gram, return_inverse=True, return_counts=True)
        df = df[where]
        gram, node, df = gram[df > 1], node[df > 1], df[df > 1]
        home = (node % row_blocks).astype(np.int32)
        order = np.argsort(home, kind="stable")
        gram, node, home = gram[order], node[order], home[order]
        df = np.minimum(df[order], 65535).astype(np.uint16)
        names, first = np.unique(home, return_index=True)
        last = np.append(first[1:], len(home))
        cut = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(first, last)], pa.binary())
        return pa.table({"home": pa.array(names), "nodes": cut(node), "grams": cut(gram), "df": cut(df)})

    return matrix.groupBy("block").applyInArrow(share, "home int, nodes binary, grams binary, df binary")


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of bands of set sizes, each a fraction of what partners can differ by."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * (250 - percent) // 150))
    return np.array(ends, np.int64)


def part_keys(gram: np.ndarray, df: np.ndarray, count: np.ndarray, size: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two partners have at least one in common, and the row of each key.

    Row ``r`` has ``size[r]`` n-grams, of which it shares ``count[r]``, given end to end in
    ``gram`` with the number of classes that have each in ``df``.

    If the smaller of two partners has at most ``e`` n-grams, at most
    ``d = e * (100 - percent) / percent`` are in one of them only. Each such n-gram spoils one
    part, so of ``n > d`` parts at least ``n - d`` are equal. Of these, the first in an order that
    their content sets is among the first ``d + 1`` parts of both. An n-gram that no other class
    has is in no part, which leaves one difference less. The bands of sizes set ``e``: a row
    has keys for its own band and for those of smaller partners.
    """
    ends = size_bands(percent, int(size.max(initial=1)))
    low, high = np.searchsorted(100 * ends, percent * size), np.searchsorted(ends, size)
    row = np.repeat(np.arange(len(size)), count)
    where, value = mix(gram.view(np.uint64) + np.uint64(11)), mix(gram.view(np.uint64) + np.uint64(13))
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in range(int((high - low).max(initial=-1)) + 1):
        band = np.minimum(low + step, high)
        differ = ends[band] * (100 - percent) // percent
        wanted = np.where((low + step <= high) & (differ > 0), differ + 1 - (size - count), 0)
        parts = np.where(wanted > 0, differ + differ // 4 + 3, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        some = parts[row] > 0
        of = row[some]
        at = first[of] + (where[some] % parts[of].astype(np.uint64)).astype(np.int64)
        total, rarest = np.zeros(first[-1], np.uint64), np.full(first[-1], 1 << 16)
        np.add.at(total, at, value[some])
        np.minimum.at(rarest, at, df[some])
        owner = np.repeat(np.arange(len(size)), parts)
        part = np.arange(first[-1]) - first[owner]
        order = np.lexsort((part, -np.bincount(at, minlength=first[-1]), rarest, owner))
        order = order[part < wanted[owner]]  # both run through the rows, so ``part`` is the rank too
        owner = owner[order]
        keys.append(mix(total[order] + mix((band[owner] << 32 | part[order]).astype(np.uint64))))
        owners.append(owner)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def candidates(shared: DataFrame, classes: DataFrame, row_blocks: int, percent: int) -> DataFrame:
    """Classes that may have partners: ``node, size, grams`` (the shared ones) and ``keys``.

    Partners have one of the ``keys`` in common.
    """
    def order_rows(block: pa.Table, sizes: pa.Table) -> pa.Table:
        node, gram, df = (_joined(block[c], t) for c, t in (
            ("nodes", np.int64), ("grams", np.int64), ("df", np.uint16)))
        order = np.lexsort((gram, df, node))
        node, gram = node[order], gram[order]
        names, first, count = np.unique(node, return_index=True, return_counts=True)
        known, size = sizes["node"].to_numpy(), sizes["size"].to_numpy()
        by = np.argsort(known)
        size = size[by][np.searchsorted(known[by], names)] if len(names) else count
        prefix = size - (percent * size + 99) // 100 + 1 - (size - count)
        at = np.flatnonzero(prefix > 0)
        lists = [gram[first[i]:first[i] + count[i]] for i in at]
        if percent < PARTS_FROM:  # a partner has one of the rarest ``prefix`` n-grams
            keys = [grams[:n] for grams, n in zip(lists, prefix[at])]
        else:
            here = np.repeat(prefix > 0, count)
            key, owner = part_keys(gram[here], df[order][here], count[at], size[at], percent)
            key = key[np.argsort(owner, kind="stable")]
            keys = np.split(key, np.cumsum(np.bincount(owner, minlength=len(at)))[:-1]) if len(at) else []
        return pa.table({"node": names[at], "size": size[at], "keys": pa.array(keys, pa.list_(pa.int64())),
                         "grams": pa.array(lists, pa.list_(pa.int64()))})

    homes = classes.select("node", "size", F.pmod("node", F.lit(row_blocks)).cast("int").alias("home"))
    return shared.groupBy("home").cogroup(homes.groupBy("home")).applyInArrow(
        order_rows, "node long, size long, keys array<long>, grams array<long>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each row of ``left`` shares with each of ``right``, by column blocks."""
    gram = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, column, count = np.unique(gram, return_inverse=True, return_counts=True)
    row, column = row[count[column] > 1], column[count[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, (start, start + COLUMN_BLOCK))
        part = np.zeros((len(left) + len(right), COLUMN_BLOCK), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part[:len(left)] @ part[len(left):].T
    return total


def link_tiles(members: DataFrame, percent: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``node, root, links``: within each pair of tiles of a family, the number of partners of
    each class that has any, and the least class that it is connected with."""
    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        one, two = rows[rows["tile"] == i], rows[rows["tile"] == j]
        total = overlaps(list(one["grams"]), list(two["grams"]))
        bound = percent * (one["size"].to_numpy()[:, None] + two["size"].to_numpy()[None, :])
        linked = (100 + percent) * total.astype(np.int64) >= bound
        if i == j:
            np.fill_diagonal(linked, False)
            nodes, n = one["node"].to_numpy(), linked.sum(axis=1)
        else:
            nodes = np.concatenate([one["node"], two["node"]])
            n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        a, b = np.nonzero(linked)
        b = b if i == j else b + len(one)
        root = nodes.copy()
        while len(a):  # spread the least class along the links
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        return pd.DataFrame({"node": nodes, "root": root, "links": n})[n > 0]

    count = members.groupBy("family").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = (members.join(count.where("tiles > 0"), "family")
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("i", F.least("tile", "other")).withColumn("j", F.greatest("tile", "other")))
    # dealt out by pair of tiles: without this, rows that are already together by family would stay so
    return dealt.select("family", "i", "j", "tile", "node", "size", "grams").repartition("family", "i", "j").groupBy(
        "family", "i", "j").applyInPandas(link, "node long, root long, links long")


def similar_documents(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each document.

    Documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of distinct
    ``width``-word n-grams with A-Z lower-cased. A shorter text is one n-gram; a text without
    words is empty and links with nothing. ``component_id`` is the least ``doc_id`` reachable
    over links, ``n_links`` the number of different sets that a document's own set links with.
    An empty table gives an empty result; a null ``doc_id`` names no component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = stored(set_sizes(texts, width), "ngram-sizes")
    classes = stored(sizes.where("node is not null").groupBy("node").agg(
        F.max("n_shingles").alias("size"), F.min("doc_id").alias("least_id")), "ngram-classes")
    entries, count = classes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    blocks = entries // BLOCK_ENTRIES + 1
    row_blocks = max(blocks, count // ROW_BLOCK + 1)
    rows = stored(candidates(shared_ngrams(incidence(texts, width, blocks), row_blocks), classes,
                             row_blocks, percent), "ngram-candidates")
    keys = rows.select("node", F.explode("keys").alias("key"))
    met = keys.withColumn("b", F.min("node").over(Window.partitionBy("key")))
    families = components(met.select(F.col("node").alias("a"), "b"))
    members = rows.join(families.withColumnRenamed("component", "family"), "node")
    links = stored(link_tiles(members, percent), "ngram-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = classes.join(groups, "node", "left").join(
        links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
    least = named.where("component is not null").groupBy("component").agg(
        F.min("least_id").alias("component_id"))
    of_class = stored(named.join(least, "component", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"), "n_links"), "ngram-groups")
    return sizes.join(of_class, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The document with the least ``doc_id`` of each group of similar ones, columns unchanged.

    Where ids are null or repeat, the first row of each group stays.
    """
    rows, own = told_apart(set_aside(docs, "doc_id", "text"))
    found = similar_documents(rows, percent, width)
    kept = stored(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept_id")), "ngram-kept")
    return with_ids(rows, kept, "_kept_id").select(*own).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 90, width: int = 3) -> DataFrame:
    """Groups of documents that share nearly all of their word n-grams."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent, width)
