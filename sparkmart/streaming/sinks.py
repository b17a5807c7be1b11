"""Replay-safe per-batch tables for foreachBatch sinks.

Every attempt at a micro-batch writes its rows to a fresh folder
``<table>/batch_id=N/attempt=<id>``; when all of its tables are written, one marker row
``(batch_id, attempt)`` is appended to the sink's commit table. Readers see only committed
attempts. A batch replayed after a failure therefore never shows twice, and no earlier file
is ever removed: an abandoned attempt is simply never committed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.session import child_names, is_file, path_exists

COMMIT_SCHEMA = T.StructType([T.StructField("committed_at", T.TimestampNTZType()),
                              T.StructField("batch_id", T.LongType()),
                              T.StructField("attempt", T.StringType())])


def utc_now() -> str:
    """The wall clock in UTC as a zone-less timestamp string."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


class BatchTables:
    """The commit table of one sink, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.commits = f"{root}/_committed_batches"

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex

    def write(self, df: DataFrame, table: str, batch_id: int, attempt: str) -> str:
        """Write one attempt's rows of ``table``; returns the folder written."""
        path = f"{table}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, batch_id: int, attempt: str) -> None:
        """Mark ``attempt`` as the applied attempt of ``batch_id`` (written last)."""
        row = self.spark.createDataFrame([(utc_now(),)], "committed_at string").select(
            F.col("committed_at").cast("timestamp_ntz"))
        row.write.mode("errorifexists").parquet(
            f"{self.commits}/batch_id={batch_id}/attempt={attempt}")

    def committed(self, batches: Iterable[int] | None = None) -> DataFrame:
        """(batch_id, attempt) of every applied batch, or of the given ones, whose markers alone
        are then read. The first commit wins if a batch was ever committed twice."""
        paths = [self.commits] if batches is None else [f"{self.commits}/batch_id={b}" for b in batches]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], "batch_id bigint, attempt string")
        rows = self.spark.read.schema(COMMIT_SCHEMA).option("basePath", self.commits).parquet(*paths)
        first = F.min(F.struct("committed_at", "attempt"))
        return rows.groupBy("batch_id").agg(first["attempt"].alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        """Whether a marker row was written; a failed write may leave only its folder."""
        return not self.committed([batch_id]).isEmpty()

    def latest(self) -> int | None:
        """The last applied batch, from the names of the markers."""
        names = child_names(self.spark, self.commits)
        found = sorted((int(n.split("=")[1]) for n in names if n.startswith("batch_id=")), reverse=True)
        return next((b for b in found if self.is_committed(b)), None)

    def read_batch(self, table: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        """Rows that one applied batch wrote to ``table``, without a look at any other batch."""
        done = None if batch_id is None else self.committed([batch_id]).first()
        path = done and f"{table}/batch_id={batch_id}/attempt={done['attempt']}"
        if not path or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, table: str, schema: T.StructType, after_batch: int | None = None) -> DataFrame:
        """Committed rows of ``table`` with ``batch_id`` (empty if none was written)."""
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                             T.StructField("attempt", T.StringType())])
        if not path_exists(self.spark, table):
            return self.spark.createDataFrame([], full).select(*schema.names, "batch_id")
        df = self.spark.read.schema(full).parquet(table)
        if after_batch is not None:
            df = df.where(F.col("batch_id") > F.lit(after_batch))
        kept = df.join(self.committed(), ["batch_id", "attempt"], "left_semi")
        return kept.select(*schema.names, "batch_id")


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (its folder, filtered to the
    file's name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


AVAILABLE_NOW = {"availableNow": True}


def run_to_completion(start, trigger: dict | None = None) -> None:
    """Run a stream until it has consumed everything available, then stop.

    ``start(trigger)`` starts the query. With the default ``availableNow`` trigger the query
    processes the backlog and ends by itself. A processing-time trigger fires at once and its
    first batch takes all files there are (unless their number is limited); the query is
    stopped when it then waits for the next one. Either way the checkpoint keeps the offset for the next run.
    """
    trigger = trigger or AVAILABLE_NOW
    q = start(trigger)
    try:
        if trigger.get("availableNow"):
            q.awaitTermination()
        else:
            while q.isActive and q.status["message"] != "Waiting for next trigger":
                time.sleep(0.1)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
