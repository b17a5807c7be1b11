"""Helpers shared by the corpus operators: stored intermediate tables and text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.session import run_dir

SLICE_BYTES = 2 << 20
#: For work that takes some dozens of bytes for each byte of text.
FINE_SLICE_BYTES = 512 << 10


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared one and read it back.

    Later steps then depend on files that every executor can read, not on shuffle files that
    go with a lost executor.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Join ``docs`` with a table that has one row for each chosen ``doc_id``, under ``key``.

    Both sides are shuffled whatever their size: the ids grow with the corpus, so a broadcast
    would only suit small ones.
    """
    return docs.join(ids.hint("merge"), docs["doc_id"].eqNullSafe(ids[key]), how)


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with every column but the ``needed`` ones under a name that no operator uses.

    ``toDF`` with the old names puts them back.
    """
    return docs.toDF(*[c if c in needed else f"_other_{n}" for n, c in enumerate(docs.columns)])


def told_apart(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with a ``doc_id`` of its own for each row, and the columns that hold the old values.

    Where ids are null or repeat, a stored copy numbers its rows instead.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("doc_id is null or n > 1").isEmpty():
        return docs, docs.columns
    own = ["_own_id" if c == "doc_id" else c for c in docs.columns]
    return stored(docs.withColumn("_own_id", F.col("doc_id")).withColumn(
        "doc_id", F.monotonically_increasing_id()), "numbered-documents"), own


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``limit`` bytes of text.

    Work arrays then stay small whatever the length of the documents; one text longer than
    the limit comes alone. Null texts become empty. Memory that a batch leaves unused goes back
    to the system, since a Python worker lives on while later stages need it elsewhere.
    """
    for batch in batches:
        text = pc.fill_null(batch[column], "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, text)
        size = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            before = size[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(row, end - row)
            row = end
        pa.default_memory_pool().release_unused()
