"""Departures per station in 15-minute windows, kept current as trip rows arrive.

Each micro-batch counts its own rows per (station, window) and writes those partial counts to
its batch partition; the current counts are the sum of the partials. No streaming state or
watermark is needed, so rows arriving late are never dropped, and the cost of a batch depends
only on its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.schemas import TRIPS_SCHEMA, schema_of
from sparkmart.streaming.sinks import BatchTables, read_stream, run_to_completion

PARTIAL_SCHEMA = schema_of(
    "start_station_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
    "departures bigint")


def window_counts(rows: DataFrame, minutes: int = 15) -> DataFrame:
    """Rows per start station and tumbling window ``[k*minutes, (k+1)*minutes)`` of starttime."""
    w = F.window("starttime", f"{minutes} minutes")
    return (rows.groupBy("start_station_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("departures"))
            .select("start_station_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "departures"))


class DepartureWindows:
    """Windowed departure counts from trips files at ``source`` into ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str, minutes: int = 15):
        self.spark, self.source, self.root, self.minutes = spark, source, root, minutes
        self.partials = f"{root}/departure_partials"
        self.checkpoint = f"{root}/_checkpoint"
        self.batches = BatchTables(spark, root)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.batches.is_committed(batch_id):
            return
        attempt = self.batches.new_attempt()
        self.batches.write(window_counts(rows, self.minutes), self.partials, batch_id, attempt)
        self.batches.commit(batch_id, attempt)

    def start(self, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": "1 minute"}
        stream = read_stream(self.spark, self.source, TRIPS_SCHEMA, max_files)
        return (stream.writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def run_until_caught_up(self, trigger: dict | None = None) -> None:
        """Process everything available now, then stop; the checkpoint keeps the offset."""
        run_to_completion(self.start, trigger)

    def counts(self) -> DataFrame:
        """Current departures per station and window: the sum of all partial counts."""
        return (self.batches.read(self.partials, PARTIAL_SCHEMA)
                .groupBy("start_station_id", "window_start", "window_end")
                .agg(F.sum("departures").alias("departures")))
