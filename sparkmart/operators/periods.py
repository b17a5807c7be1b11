"""A stored table of row versions with their periods of validity, extended commit by commit.

Closed periods never change: each commit appends those that it closes. The versions still valid
form the open part, which is the size of the current table and written anew with each commit. A
read as of a time is a pushed range filter over both, without any aggregate over the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.history import row_periods, valid_at
from sparkmart.schemas import CHANGE_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS, struct
from sparkmart.streaming.sinks import BatchTables

PERIOD_SCHEMA = struct([("_row_id", "bigint"), *TRIP_FIELDS, ("valid_from", "timestamp_ntz"),
                        ("valid_to", "timestamp_ntz"), ("_commit_id", "bigint")])
PERIOD_COLUMNS = [n for n in PERIOD_SCHEMA.names if n != "_commit_id"]


class RowPeriods:
    """The versions table under ``root``. Each addition is a batch named by its last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.closed, self.open = f"{root}/closed", f"{root}/open"
        self.batches = BatchTables(spark, root)

    def add(self, log: DataFrame) -> None:
        """Add the commits of ``log`` that come after those added before.

        Only versions whose row changes are worked out again. A failed addition leaves nothing
        that readers see, and one repeated adds nothing.
        """
        last = self.batches.latest()
        new = log if last is None else log.where(F.col("_commit_id") > last)
        top = new.agg(F.max("_commit_id")).first()[0]
        if top is None:
            return
        current = self.batches.read_batch(self.open, PERIOD_SCHEMA, last)
        ids = new.select("_row_id").distinct()
        met = current.join(ids, "_row_id", "left_semi").select(
            *TRIP_COLUMNS, "_row_id", "_commit_id", F.col("valid_from").alias("_commit_ts"),
            F.lit("INSERT").alias("_action"), F.lit(False).alias("_is_update"))
        attempt = self.batches.new_attempt()
        periods = row_periods(met.unionByName(new.select(*CHANGE_COLUMNS)))
        self.batches.write(periods.where(F.col("valid_to").isNotNull()), self.closed, top, attempt)
        kept = current.join(ids, "_row_id", "left_anti")
        self.batches.write(kept.unionByName(periods.where(F.col("valid_to").isNull())), self.open, top, attempt)
        self.batches.commit(top, attempt)

    def rows(self) -> DataFrame:
        """Every version with its period."""
        closed = self.batches.read(self.closed, PERIOD_SCHEMA).select(*PERIOD_COLUMNS)
        current = self.batches.read_batch(self.open, PERIOD_SCHEMA, self.batches.latest())
        return closed.unionByName(current.select(*PERIOD_COLUMNS))

    def as_of(self, ts) -> DataFrame:
        """The tracked table as it stood at ``ts``."""
        return valid_at(self.rows(), ts).select("_row_id", *TRIP_COLUMNS)
