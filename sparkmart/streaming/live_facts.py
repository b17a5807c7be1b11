"""Monthly ride facts that follow the tracked trip table through inserts, corrections and deletes.

The state of the stream holds the changes of each row of the table, with the time of the batch
that brought each. The last change in the log decides about the row. If a batch brings a later one,
the old image goes out of its month and the new one into its own, so a batch yields a few signed
sums by month. They are added to the small fact table of the batch before, and the result is written
as the new one. Neither the order of changes nor the way the log is cut into batches matters, and
a batch costs what it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.stats import mean_half_up
from sparkmart.schemas import CHANGE_SCHEMA, FACT_SCHEMA, schema_of
from sparkmart.streaming.sinks import BatchTables, read_stream, run_to_completion

TOTALS_SCHEMA = schema_of("month int, rides bigint, duration bigint")


def signed_changes(changes: DataFrame) -> DataFrame:
    """What the new changes of each row do to the facts: the old image goes, the new one comes.

    ``changes`` has the ``_row_id`` of each change, its ``place`` in the log, and the month, rides
    and duration that it counts with; a deleted row counts with no ride.
    """
    now = F.current_timestamp()  # one value for a whole batch
    rows = changes.withColumn("seen", now).groupBy("_row_id").agg(F.collect_set(
        F.struct("place", "month", "rides", "duration", "seen")).alias("changes")).withColumn("now", now)
    new = F.array_max("changes")
    old = F.array_max(F.filter("changes", lambda change: change["seen"] != F.col("now")))
    images = F.array(F.struct(F.lit(1).alias("sign"), new.alias("image")),
                     F.struct(F.lit(-1).alias("sign"), old.alias("image")))
    return rows.select(F.explode(images).alias("i")).where("i.image.rides > 0").select(
        F.col("i.image.month").cast("int").alias("month"),
        *[(F.col("i.sign") * F.col(f"i.image.{c}")).alias(c) for c in ("rides", "duration")])


class LiveMonthlyFacts:
    """The fact table kept under ``root`` for the change log at ``source``."""

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark, self.source = spark, source
        self.totals = f"{root}/monthly_totals"
        self.checkpoint = f"{root}/_checkpoint"
        self.batches = BatchTables(spark, root)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's signed sums to the fact table of the batch before (idempotent)."""
        if self.batches.is_committed(batch_id):
            return
        attempt = self.batches.new_attempt()
        before = self.batches.read_batch(self.totals, TOTALS_SCHEMA, batch_id - 1)
        sums = before.unionByName(changes).groupBy("month").agg(
            F.sum("rides").alias("rides"), F.sum("duration").alias("duration")).where(F.col("rides") > 0)
        self.batches.write(sums.coalesce(1), self.totals, batch_id, attempt)
        self.batches.commit(batch_id, attempt)

    def start(self, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
        """Start to follow the log; by default every minute."""
        inserted = F.col("_action") == "INSERT"
        month = F.year("starttime") * 12 + F.month("starttime") - 1

        def counted(value) -> Column:
            return F.when(inserted, value).otherwise(0).cast("long")

        changes = read_stream(self.spark, self.source, CHANGE_SCHEMA, max_files).select(
            "_row_id", (F.col("_commit_id") * 2 + inserted.cast("long")).alias("place"),
            counted(month).alias("month"), counted(1).alias("rides"), counted(F.col("tripduration")).alias("duration"))
        return (signed_changes(changes).writeStream.outputMode("update").foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": "1 minute"})).start())

    def run_until_caught_up(self, trigger: dict | None = None, max_files: int | None = None) -> None:
        """Apply every change there is now, then stop; the checkpoint keeps the offset."""
        run_to_completion(lambda t: self.start(t, max_files), trigger)

    def facts(self) -> DataFrame:
        """The fact table after the last batch: months that have trips."""
        rows = self.batches.read_batch(self.totals, TOTALS_SCHEMA, self.batches.latest())
        first = F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
        return rows.select(first.cast("timestamp_ntz").alias("month"), F.col("rides").alias("number_of_rides"),
                           F.col("duration").alias("total_duration"),
                           mean_half_up(F.col("duration"), F.col("rides")).alias("avg_duration")).select(*FACT_SCHEMA.names)
