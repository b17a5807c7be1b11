"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ``doc_id`` order and laid end to end, each closed by an end id. Each
file holds a run of them, cut into sequences of one length: the record batches have a fixed-size
list of ids and one of mask bits, false only where the last sequence is padded. Every sequence
has the same width, so sequence ``i`` of a memory-mapped file is read in place, without a search
or a copy. The schema metadata hold the ``doc_id`` and length of each document in the file.

A table lists the files that successful tasks wrote. Files are named by attempt, so those of a
task that was lost and run again are never read twice.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import slices, stored
from sparkmart.session import read_table, run_dir

WIDTH = 2048
FILE_TOKENS = 4 << 20
BATCH_ROWS = 256
HELD_WORDS = 1_000_000
FILES = "path string, task int, part int, tokens long, documents long"


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and never joins words across a space
    or line end."""

    def __init__(self, text: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each."""
        if len(self.known) > HELD_WORDS:
            self.known, self.starts, self.ids = {}, np.zeros(1, np.int64), np.zeros(0, np.int32)
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        unique = words.dictionary.to_pylist()
        new = [w for w in unique if w not in self.known]
        if new:
            # letters alone are one piece, which needs neither splitting nor offsets
            plain = [w for w in new if w.isascii() and w.isalpha()]
            rest = [w for w in new if not (w.isascii() and w.isalpha())]
            ids = [[t.id for t in self.model.tokenize(w.lower())] for w in plain]
            made = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
            of = np.array(made.word_ids, np.int64)
            count = np.concatenate([np.array([len(i) for i in ids], np.int64), np.bincount(of, minlength=len(rest))])
            self.known.update(zip(plain + rest, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, np.array([*chain.from_iterable(ids), *made.ids], np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(count)])
        place = np.array([self.known[w] for w in unique], np.int64)[words.indices.to_numpy()]
        count = self.starts[place + 1] - self.starts[place]
        end = np.cumsum(count)
        ids = self.ids[np.arange(end[-1] if len(end) else 0) + np.repeat(self.starts[place] - end + count, count)]
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return ids, np.diff(np.concatenate([[0], end])[edges])


@lru_cache(maxsize=1)
def encoder(text: str) -> WordEncoder:
    return WordEncoder(text)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def write_file(path: str, ids: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray, width: int) -> None:
    """Write documents laid end to end as sequences of ``width`` ids."""
    rows = -(-len(ids) // width)
    flat = np.zeros(rows * width, ids.dtype)
    flat[:len(ids)] = ids
    mask = pa.array(np.arange(rows * width) < len(ids))
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    table = pa.table({"ids": pa.FixedSizeListArray.from_arrays(pa.array(flat), width),
                      "mask": pa.FixedSizeListArray.from_arrays(mask, width)}).replace_schema_metadata({
        "doc_ids": pc.fill_null(doc_ids, 0).to_numpy().astype(np.int64).tobytes().hex(),
        "known": np.packbits(known).tobytes().hex(),
        "lengths": lengths.astype(np.int64).tobytes().hex()})
    where, name = fs.FileSystem.from_uri(path)
    where.create_dir(os.path.dirname(name), recursive=True)
    with where.open_output_stream(name) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_ROWS)


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file; one on a local disk is mapped into memory."""
    where, name = fs.FileSystem.from_uri(path)
    local = isinstance(where, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else where.open_input_file(name))


def sequence(file: pa.ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of the ``i``-th sequence of a file, as views of it."""
    batch = file.get_batch(i // BATCH_ROWS)
    return batch["ids"][i % BATCH_ROWS].values.to_numpy(), batch["mask"][i % BATCH_ROWS].values


def documents_of(file: pa.ipc.RecordBatchFileReader) -> tuple[pa.Array, np.ndarray]:
    """``doc_id`` and number of ids of each document in a file, in order."""
    held = {k: bytes.fromhex(v.decode()) for k, v in file.schema.metadata.items()}
    lengths = np.frombuffer(held[b"lengths"], np.int64)
    known = np.unpackbits(np.frombuffer(held[b"known"], np.uint8), count=len(lengths)).astype(bool)
    return pa.array(np.frombuffer(held[b"doc_ids"], np.int64), mask=~known), lengths


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = WIDTH,
                 file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode the documents into files under ``folder`` and return the table of files.

    ``start`` is the number of ids in all files before. Null texts count as empty, null
    ``doc_id`` come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, coder = TaskContext.get(), encoder(tokenizer)
        small = coder.tokenizer.get_vocab_size() <= 1 << 16
        held: list[tuple] = []
        part = 0

        def flush() -> pa.RecordBatch:
            ids, doc_ids, lengths = zip(*held)
            path = f"{folder}/{task.partitionId():06d}-{part:05d}-{uuid.uuid4().hex}.arrow"
            lengths = np.concatenate(lengths)
            write_file(path, np.concatenate(ids), pa.concat_arrays(doc_ids), lengths, width)
            return pa.record_batch([pa.array([path]), pa.array([task.partitionId()], pa.int32()),
                                    pa.array([part], pa.int32()), pa.array([int(lengths.sum())]),
                                    pa.array([len(lengths)])],
                                   names=["path", "task", "part", "tokens", "documents"])

        for rows in slices(batches, limit=8 << 20):
            ids, lengths = coder.encode(rows["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            held.append((ids.astype(np.uint16 if small else np.uint32), rows["doc_id"], lengths + 1))
            if sum(len(h[0]) for h in held) >= file_tokens:
                yield flush()
                held, part = [], part + 1
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, FILES), "token-files")
    return files.withColumn("start", F.sum("tokens").over(Window.orderBy("task", "part")) - F.col("tokens"))


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read back from the files.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = open_file(path)
                doc_ids, lengths = documents_of(file)
                ids = np.concatenate([file.get_batch(i)["ids"].values.to_numpy()
                                      for i in range(file.num_record_batches)])
                end = np.cumsum(lengths)
                crc = [zlib.crc32(ids[b - n:b].astype("<u4")) for b, n in zip(end, lengths)]
                yield pa.record_batch([doc_ids, pa.array(start + end - lengths), pa.array(lengths),
                                       pa.array(crc, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "start").repartition(max(tasks, files.count() // 4), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and check them as read back."""
    folder = run_dir(spark, "tokens")
    if folder.startswith("/"):
        folder = f"file://{folder}"
    docs = read_table(spark, data_dir, "documents")
    return read_tokens(write_tokens(docs, folder, read_tokenizer(), end_id=2))
