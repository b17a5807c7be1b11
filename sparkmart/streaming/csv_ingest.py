"""Continuous ingest of staged trip files into the trips table.

The staged lines are read as a file stream of whole staged files. Each micro-batch is parsed
like the bulk load: files holding a bad line are skipped whole, and the good rows and the
per-file report are written to the batch's own partition, so a replayed batch replaces its
earlier attempt. The checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkmart.schemas import TRIPS_SCHEMA, schema_of
from sparkmart.sources.staged_csv import file_report, good_rows, staged_records
from sparkmart.streaming.sinks import BatchTables, read_stream, run_to_completion

STAGED_SCHEMA = schema_of(
    "file_path string, file_modified timestamp_ntz, line_number bigint, line string")
REPORT_SCHEMA = schema_of(
    "file_path string, status string, rows_parsed bigint, rows_loaded bigint, "
    "errors_seen bigint, first_error_line bigint")


class StagedCsvIngest:
    """Staged CSV lines at ``source`` (path or glob of Parquet files) into tables at ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str,
                 schema: T.StructType = TRIPS_SCHEMA):
        self.spark, self.source, self.root, self.schema = spark, source, root, schema
        self.table = f"{root}/trips"
        self.report = f"{root}/load_report"
        self.checkpoint = f"{root}/_checkpoint"
        self.batches = BatchTables(spark, root)

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        if self.batches.is_committed(batch_id):
            return
        attempt = self.batches.new_attempt()
        parsed = staged_records(lines, self.schema).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            path = self.batches.write(file_report(parsed), self.report, batch_id, attempt)
            stored = self.spark.read.schema(REPORT_SCHEMA).parquet(path)
            self.batches.write(good_rows(parsed, stored, self.schema), self.table, batch_id,
                               attempt)
            self.batches.commit(batch_id, attempt)
        finally:
            parsed.unpersist()

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": "1 minute"}
        stream = read_stream(self.spark, self.source, STAGED_SCHEMA)
        return (stream.writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def run_until_caught_up(self, trigger: dict | None = None) -> None:
        """Process everything available now, then stop; the checkpoint keeps the offset."""
        run_to_completion(self.start, trigger)

    def rows(self) -> DataFrame:
        """The ingested trips table."""
        return self.batches.read(self.table, self.schema).select(*self.schema.names)

    def reports(self) -> DataFrame:
        return self.batches.read(self.report, REPORT_SCHEMA)
