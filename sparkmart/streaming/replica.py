"""A copy of the tracked trip table that follows its change log as changes arrive.

Each micro-batch keeps the last change that it has of each row and adds these to the stored
copy; readers take the last change of a row over all batches. A batch costs what it holds, and
the result depends neither on how the log is cut into batches nor on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.operators.history import last_changes, state_at
from sparkmart.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA
from sparkmart.streaming.sinks import BatchTables, read_stream, run_to_completion


class TripReplica:
    """The copy kept under ``root`` of the table whose change log is at ``source``."""

    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark, self.source = spark, source
        self.changes = f"{root}/row_changes"
        self.checkpoint = f"{root}/_checkpoint"
        self.batches = BatchTables(spark, root)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.batches.is_committed(batch_id):
            return
        attempt = self.batches.new_attempt()
        self.batches.write(last_changes(rows), self.changes, batch_id, attempt)
        self.batches.commit(batch_id, attempt)

    def start(self, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
        trigger = trigger or {"processingTime": "1 minute"}
        stream = read_stream(self.spark, self.source, CHANGE_SCHEMA, max_files)
        return (stream.writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def run_until_caught_up(self, trigger: dict | None = None) -> None:
        """Apply every change there is now, then stop; the checkpoint keeps the offset."""
        run_to_completion(self.start, trigger)

    def rows(self) -> DataFrame:
        """The copy as it stands: ``_row_id`` and the trip columns of every row present."""
        return state_at(self.batches.read(self.changes, CHANGE_SCHEMA).select(*CHANGE_COLUMNS))
