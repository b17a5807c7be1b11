"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The pieces of many texts are encoded together. An index maps each pair of neighbouring symbols
that has a merge rank to all its positions. Ranks are applied in ascending order: the positions
of the lowest active one are merged at once, and the new pairs beside them join the lists of
their own ranks. Pieces met before are taken from memory, which is cleared when full.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import slices
from sparkmart.session import read_table

#: How the vocabulary splits a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Beyond these, Unicode tables differ between versions: the tokenizer itself splits such texts.
PLAIN = regex.compile(r"[\x00-\u052f]*+\Z")

HELD_PIECES = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: printable ones for themselves,
    the others in order from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Symbols, merges and special tokens of a byte-level BPE file, and pieces encoded so far."""

    def __init__(self, text: str) -> None:
        self.file = text
        spec = json.loads(text)
        vocab, merges, letters = spec["model"]["vocab"], spec["model"]["merges"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in s) for s, i in vocab.items() if s not in self.special}
        self.bytes |= {i: s.encode() for s, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(key)
        self.pairs = key[self.order]
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._splitter = None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(lambda: len(self.known))
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 for none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and the number of ids of each."""
        size = np.array([len(p) for p in pieces], np.int64)
        # one symbol for each byte, and a stop after each piece that no pair crosses
        symbol = np.full(int(size.sum()) + len(pieces) + 1, -1, np.int64)
        owner = np.repeat(np.arange(len(pieces)), size)
        place = np.arange(len(owner)) + owner
        symbol[place] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.arange(1, len(symbol) + 1)
        after[-1] = len(symbol) - 1
        before = np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            rank = self.ranks(symbol[positions], symbol[after[positions]])
            positions, rank = positions[rank >= 0], rank[rank >= 0]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            edge = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for i, j in zip(edge, [*edge[1:], len(rank)]):
                r = int(rank[i])
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(positions[i:j])

        add(place)
        where = np.empty_like(self.order)
        where[self.order] = np.arange(len(self.order))
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = divmod(int(self.pairs[where[r]]), 1 << 32)
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of one symbol, every second pair merges
                run = np.cumsum(after[at[:-1]] != at[1:])
                run = np.concatenate([[0], run])
                first = np.flatnonzero(np.diff(run, prepend=-1))
                at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.made[r]
            symbol[gone] = -2
            after[at] = after[gone]
            before[after[gone]] = at
            ahead = before[at]
            add(np.unique(np.concatenate([at, ahead[ahead >= 0]])))
        live = symbol[place] >= 0
        return symbol[place][live], np.bincount(owner[live], minlength=len(pieces))

    def split(self, text: str) -> list[str]:
        if PLAIN.match(text):
            return PIECE.findall(text)
        if self._splitter is None:
            from tokenizers import Tokenizer

            self._splitter = Tokenizer.from_str(self.file).pre_tokenizer
            self._letters = byte_letters()
        return [bytes(self._letters[c] for c in s).decode() for s, _ in self._splitter.pre_tokenize_str(text)]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; special tokens in it stand for themselves."""
        if not self.at_special or not self.at_special.search(text):
            return self.split(text)
        parts = self.at_special.split(text)
        return [p for i, s in enumerate(parts) for p in ([f"\0{s}"] if i % 2 else self.split(s))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each."""
        if len(self.known) > HELD_PIECES:
            self.forget()
        found = []
        for text in texts:
            pieces = self.pieces(text)
            found.append(np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)))
        old = len(self.starts) - 1
        new = list(self.known)[old:]
        if new:
            special = {i: self.special[p[1:]] for i, p in enumerate(new) if p[:1] == "\0" and p[1:] in self.special}
            ids, count = self.merge([b"" if i in special else p.encode() for i, p in enumerate(new)])
            if special:
                at = np.cumsum(count) - count
                where = sorted(special)
                ids = np.insert(ids, at[where], [special[i] for i in where])
                count[where] = 1
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(count)])
        piece = np.concatenate(found) if found else np.zeros(0, np.int64)
        count = self.starts[piece + 1] - self.starts[piece]
        end = np.cumsum(count)
        ids = self.ids[np.arange(end[-1] if len(end) else 0) + np.repeat(self.starts[piece] - end + count, count)]
        edges = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        return ids, np.diff(np.concatenate([[0], end])[edges])


@lru_cache(maxsize=1)
def vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocab: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``, the token ids of each whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(vocab)
        for batch in batches:
            for part in slices([batch.append_column(ids, batch[text])], ids, 4 << 20):
                found, count = coder.encode(part[ids].to_pylist())
                edges = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
                yield part.set_column(part.schema.get_field_index(ids), ids,
                                      pa.ListArray.from_arrays(edges, pa.array(found, pa.int32())))

    return docs.mapInArrow(run, docs.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(docs: DataFrame, vocab: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` that the token ids stand for, special tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = vocabulary(vocab).bytes.__getitem__
        for batch in batches:
            made = [b"".join(map(of, x.values.to_numpy().tolist())).decode("utf-8", "replace")
                    if x.is_valid else None for x in batch[ids]]
            yield batch.append_column(text, pa.array(made, pa.string()))

    return docs.mapInArrow(run, docs.withColumn(text, F.lit(None).cast("string")).schema)


def encode_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``token_ids``, in place of any that they had."""
    return encode(docs.drop("token_ids"), read_vocabulary(), ids="token_ids")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both results."""
    vocab = read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string"))
    both = decode(encode(docs, vocab).drop("text"), vocab)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
