"""Reading a change log as a feed: what is pending for a consumer, and what it adds up to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import trunc_ntz
from sparkmart.functions.stats import mean_half_up
from sparkmart.operators.history import CHANGE_KEY


def pending(log: DataFrame, offset: int) -> DataFrame:
    """Log rows committed after ``offset`` (the last consumed commit id). Reading does not
    consume: the offset only moves when a consumer records a new one."""
    return log.where(F.col("_commit_id") > F.lit(offset))


def change_actions(log: DataFrame, offset: int) -> DataFrame:
    """Distinct (``_action``, ``_is_update``) pairs among pending rows."""
    return pending(log, offset).select("_action", "_is_update").distinct()


def has_data(log: DataFrame, offset: int) -> DataFrame:
    """One row, ``has_data``: whether anything is pending. Stops at the first pending row."""
    first = pending(log, offset).select(F.lit(1).alias("one")).limit(1)
    return first.agg((F.count(F.lit(1)) > 0).alias("has_data"))


def new_rows(log: DataFrame) -> DataFrame:
    """Inserted new rows (not halves of updates), one per distinct change."""
    return (log.where((F.col("_action") == "INSERT") & ~F.col("_is_update"))
            .dropDuplicates(CHANGE_KEY))


def monthly_facts(rows: DataFrame, ts: str = "starttime", measure: str = "tripduration") -> DataFrame:
    """Per calendar month: rides, total duration and exact two-place mean duration."""
    return (rows.groupBy(trunc_ntz("month", ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("number_of_rides"),
                 F.sum(measure).alias("total_duration"))
            .withColumn("avg_duration",
                        mean_half_up(F.col("total_duration"), F.col("number_of_rides"))))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per trip month: delivering commits, their time span, rows and rows that came late.

    Two grouped aggregates: per (month, commit) first, which is tiny, then per month. A row is
    late when its commit is not the month's first delivering commit.
    """
    per_commit = (new_rows(log)
                  .groupBy(trunc_ntz("month", "starttime").alias("month"), "_commit_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("_commit_ts").alias("ts_lo"),
                       F.max("_commit_ts").alias("ts_hi")))
    first = F.min(F.struct(F.col("_commit_id").alias("c"), F.col("n").alias("n")))
    return (per_commit.groupBy("month")
            .agg(F.count(F.lit(1)).alias("commits"), F.min("ts_lo").alias("first_commit_ts"),
                 F.max("ts_hi").alias("last_commit_ts"), F.sum("n").alias("rows"),
                 first.alias("f"))
            .select("month", "commits", "first_commit_ts", "last_commit_ts", "rows",
                    (F.col("rows") - F.col("f.n")).alias("late_rows")))
