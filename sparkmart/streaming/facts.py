"""Incremental monthly ride facts from the trip change log.

The log is read as a file stream. Each micro-batch aggregates only its own new trips (inserts
that are not halves of updates) by calendar month and appends one fact row per month, so a
month spread over batches gets several rows; no streaming state is kept, and late rows are
simply part of a later batch. After the facts, a load-log row records the latest month in the
whole fact table, and a ledger row per step records the batch (its row count and the last
commit consumed). A commit marker, written after all of them, makes the batch visible.

What a batch must know of all earlier ones, the last commit and the running totals, stands in
one progress row that each batch reads from the batch before and writes anew. So a batch costs
the same however many went before it.

Copies of a log row share its commit. Within a batch they collapse with ``dropDuplicates``.
Only commits up to the last one consumed can have copies in earlier batches: the counted keys of
those are anti-joined with the keys recorded for the same commits, which lie in a folder for each
commit, so no others are read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.time import ntz
from sparkmart.operators.changes import monthly_facts, new_rows
from sparkmart.operators.history import CHANGE_KEY
from sparkmart.schemas import CHANGE_SCHEMA, FACT_SCHEMA, schema_of
from sparkmart.session import path_exists
from sparkmart.sources.tables import conform
from sparkmart.streaming.sinks import BatchTables, read_stream, run_to_completion, utc_now

LOG_SCHEMA = schema_of("max_loaded_month timestamp_ntz, inserted_date timestamp_ntz")
LEDGER_SCHEMA = schema_of(
    "step string, scheduled_time timestamp_ntz, last_commit_id bigint, rows_in bigint")
RESET_SCHEMA = schema_of("reset_after_batch bigint, reset_at timestamp_ntz")
SEEN_SCHEMA = schema_of("_row_id bigint, _action string, batch_id bigint, attempt string, "
                        "_commit_id bigint")
PROGRESS_SCHEMA = schema_of("last_commit_id bigint, max_loaded_month timestamp_ntz, "
                            "number_of_rides bigint, total_duration bigint")
ONE_MINUTE = {"processingTime": "1 minute"}
# A batch with more late commits than this reads the recorded keys of all commits.
LATE_COMMITS = 1000


class MonthlyFactRefresh:
    """The fact refresh pipeline rooted at ``root`` over the change log at ``sources``.

    ``sources`` are paths of Parquet log files or folders (for example the given log and a
    folder that later commits are appended to); the stream is the union of one file source
    per path, each with its own offset in the checkpoint.
    """

    def __init__(self, spark: SparkSession, sources: list[str], root: str):
        self.spark, self.sources, self.root = spark, list(sources), root
        self.facts = f"{root}/fact_rides"
        self.load_log = f"{root}/log_fact_rides"
        self.ledger = f"{root}/run_ledger"
        self.progress = f"{root}/progress"
        self.seen = f"{root}/consumed_keys"
        self.resets = f"{root}/resets"
        self.checkpoint = f"{root}/_checkpoint"
        self.batches = BatchTables(spark, root)

    # -- reading the sinks -------------------------------------------------------------
    def _reset_mark(self) -> int | None:
        if not path_exists(self.spark, self.resets):
            return None
        top = self.spark.read.parquet(self.resets).agg(F.max("reset_after_batch")).first()[0]
        return None if top is None else int(top)

    def fact_rows(self) -> DataFrame:
        """Fact rows visible now (those appended since the last reset)."""
        return self.batches.read(self.facts, FACT_SCHEMA, self._reset_mark())

    def log_rows(self) -> DataFrame:
        """Load-log rows visible now."""
        return self.batches.read(self.load_log, LOG_SCHEMA, self._reset_mark())

    def ledger_rows(self) -> DataFrame:
        """Every recorded run, across resets."""
        return self.batches.read(self.ledger, LEDGER_SCHEMA)

    def totals(self) -> DataFrame:
        """One row: the last commit consumed, and latest month, rides and duration of all facts
        visible now. It is empty before the first batch."""
        last = self.batches.latest()
        row = self.batches.read_batch(self.progress, PROGRESS_SCHEMA, last)
        return row if last is None else row.select("last_commit_id", *self._since_reset(last))

    def _since_reset(self, batch_id: int) -> list[Column]:
        """The running totals after a batch, which a reset right after it empties."""
        gone = path_exists(self.spark, f"{self.resets}/after={batch_id}")
        return [F.lit(None).cast(f.dataType).alias(f.name) if gone else F.col(f.name)
                for f in PROGRESS_SCHEMA.fields[1:]]

    # -- one micro-batch ---------------------------------------------------------------
    def _prior_keys(self, commits: list[int], batch_id: int) -> DataFrame | None:
        """Keys of the given commits that earlier batches counted, if there are any."""
        paths = [f"{self.seen}/_commit_id={c}" for c in commits] if len(commits) <= LATE_COMMITS else [self.seen]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return None
        seen = (self.spark.read.schema(SEEN_SCHEMA).option("basePath", self.seen).parquet(*paths)
                .where(F.col("batch_id") < batch_id))
        writers = [r[0] for r in seen.select("batch_id").distinct().collect()]
        return seen.join(self.batches.committed(writers), ["batch_id", "attempt"], "left_semi").select(*CHANGE_KEY)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Aggregate one batch of log rows into facts, log and ledger (idempotent)."""
        if self.batches.is_committed(batch_id):
            return
        spark = self.spark
        attempt = self.batches.new_attempt()
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scheduled = utc_now()
            before = self.batches.read_batch(self.progress, PROGRESS_SCHEMA, batch_id - 1).select(
                "last_commit_id", *self._since_reset(batch_id - 1)).first()
            last, month, rides, duration = before or (None, None, None, None)
            stats = batch.agg(F.count(F.lit(1)).alias("n"),
                              F.max("_commit_id").alias("top")).first()
            last_commit = max((v for v in (last, stats["top"]) if v is not None), default=None)

            counted = new_rows(batch)
            late = [] if last is None else [r[0] for r in counted.where(
                F.col("_commit_id") <= last).select("_commit_id").distinct().collect()]
            prior = self._prior_keys(late, batch_id)
            if prior is not None:
                counted = counted.join(prior, CHANGE_KEY, "left_anti")
            counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
            (counted.select("_row_id", "_action", F.lit(batch_id).cast("bigint")
                            .alias("batch_id"), F.lit(attempt).alias("attempt"), "_commit_id")
             .write.mode("append").partitionBy("_commit_id").parquet(self.seen))
            facts = conform(monthly_facts(counted), FACT_SCHEMA)
            path = self.batches.write(facts, self.facts, batch_id, attempt)
            counted.unpersist()
            added = spark.read.schema(FACT_SCHEMA).parquet(path).agg(
                F.max("month").alias("month"), F.sum("number_of_rides").alias("rides"),
                F.sum("total_duration").alias("duration")).first()
            ledger = [("aggregate", scheduled, last_commit, int(stats["n"]))]
            if added["rides"]:
                month = max(v for v in (month, added["month"]) if v is not None)
                rides, duration = (rides or 0) + added["rides"], (duration or 0) + (added["duration"] or 0)
                logged = utc_now()
                row = spark.range(1).select(F.lit(month).cast("timestamp_ntz").alias("max_loaded_month"),
                                            ntz(logged).alias("inserted_date"))
                self.batches.write(row, self.load_log, batch_id, attempt)
                ledger.append(("log", logged, last_commit, int(stats["n"])))
            rows = spark.createDataFrame(
                [(s, t, c, n) for s, t, c, n in ledger],
                "step string, scheduled_time string, last_commit_id bigint, rows_in bigint")
            self.batches.write(rows.withColumn("scheduled_time", ntz(F.col("scheduled_time"))),
                               self.ledger, batch_id, attempt)
            self.batches.write(spark.createDataFrame([(last_commit, month, rides, duration)], PROGRESS_SCHEMA),
                               self.progress, batch_id, attempt)
            self.batches.commit(batch_id, attempt)
        finally:
            batch.unpersist()

    # -- running -----------------------------------------------------------------------
    def stream(self) -> DataFrame:
        parts = [read_stream(self.spark, p, CHANGE_SCHEMA) for p in self.sources]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def log(self) -> DataFrame:
        """The whole change log as a batch table."""
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*self.sources)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start the refresh; by default it triggers every minute, and an idle trigger makes
        no batch."""
        trigger = trigger or ONE_MINUTE
        return (self.stream().writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger).start())

    def run_until_caught_up(self, trigger: dict | None = None) -> None:
        """Process everything available now, then stop; the checkpoint keeps the offset."""
        run_to_completion(self.start, trigger)

    def reset(self) -> None:
        """Empty the fact and log tables but keep the consumer offset.

        Nothing is deleted: a reset marker hides every batch applied so far, and the next
        refresh continues from the checkpointed offset with only newly appended rows.
        """
        top = self.batches.latest()
        top = -1 if top is None else top
        mark = self.spark.createDataFrame([(top, utc_now())], "reset_after_batch bigint, reset_at string")
        (mark.withColumn("reset_at", ntz(F.col("reset_at")))
         .write.mode("append").parquet(f"{self.resets}/after={top}"))


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Per month, rides and duration summed over its fact rows."""
    return (facts.groupBy("month")
            .agg(F.sum("number_of_rides").alias("number_of_rides"),
                 F.sum("total_duration").alias("total_duration")))


def run_history(ledger: DataFrame, step: str | None = None) -> DataFrame:
    """Recorded runs, newest first, optionally of one step."""
    rows = ledger if step is None else ledger.where(F.col("step") == step)
    return (rows.select("step", "batch_id", "scheduled_time", "last_commit_id", "rows_in")
            .orderBy(F.col("scheduled_time").desc(), F.col("batch_id").desc(), "step"))
