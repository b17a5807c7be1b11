"""Change-feed jobs over the trip change log: pending rows, one-shot consumption, appends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import in_buckets
from sparkmart.operators.changes import (change_actions, has_data, late_arrivals,
                                         monthly_facts, new_rows, pending)
from sparkmart.operators.history import insert_rows, next_commit_id
from sparkmart.plans.common import trips
from sparkmart.plans.history import DEFAULT_COMMIT_TS, TrackedTable, _log
from sparkmart.schemas import FACT_SCHEMA
from sparkmart.session import path_exists, run_dir
from sparkmart.sources.tables import append, conform

DEFAULT_OFFSET = 130


def pending_changes(spark: SparkSession, data_dir: str, offset: int = DEFAULT_OFFSET) -> DataFrame:
    """Log rows committed after the consumer's offset, without consuming them."""
    return pending(_log(spark, data_dir), offset)


def pending_change_actions(spark: SparkSession, data_dir: str,
                           offset: int = DEFAULT_OFFSET) -> DataFrame:
    """Kinds of pending change: action and whether it is half of an update."""
    return change_actions(_log(spark, data_dir), offset)


def has_pending_changes(spark: SparkSession, data_dir: str,
                        offset: int = DEFAULT_OFFSET) -> DataFrame:
    """Whether any change is pending for the consumer."""
    return has_data(_log(spark, data_dir), offset)


class Consumer:
    """A batch consumer of the log: its facts table and its recorded offsets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.facts = f"{root}/fact_rides"
        self.offsets = f"{root}/consumer_offsets"

    def offset(self, default: int) -> int:
        if not path_exists(self.spark, self.offsets):
            return default
        top = self.spark.read.parquet(self.offsets).agg(F.max("offset")).first()[0]
        return default if top is None else int(top)

    def consume(self, log: DataFrame, default_offset: int = 0) -> DataFrame:
        """Aggregate only the pending new trips by month, append the facts, then advance the
        offset to the greatest pending commit. Returns the fact rows appended by this run."""
        start = self.offset(default_offset)
        rows = pending(log, start)
        top = rows.agg(F.max("_commit_id")).first()[0]
        if top is None:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        facts = conform(monthly_facts(new_rows(rows.where(F.col("_commit_id") <= top))),
                        FACT_SCHEMA).withColumn("consumed_to", F.lit(int(top)))
        run = uuid.uuid4().hex
        append(facts.withColumn("run", F.lit(run)), self.facts)
        offsets = self.spark.range(1).select(
            F.lit(int(top)).cast("bigint").alias("offset"), F.lit(run).alias("run"))
        append(offsets, self.offsets)
        return self.recorded().where(F.col("run") == run).select(*FACT_SCHEMA.names)

    def recorded(self) -> DataFrame:
        """Facts of the runs whose offset was recorded. A run that failed before that left rows
        which do not count, as the next run consumes the same changes again."""
        runs = self.spark.read.parquet(self.offsets).select("run")
        return self.spark.read.parquet(self.facts).join(runs, "run", "left_semi")


def consume_monthly_facts(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """One consumption of the change log from ``offset``: append monthly facts of the new
    trips and advance the consumer's offset. A second run with nothing new appends nothing."""
    consumer = Consumer(spark, run_dir(spark, "monthly_facts_consumer"))
    return consumer.consume(_log(spark, data_dir), offset)


def late_month_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip month, how many load commits delivered it and how many rows came late."""
    return late_arrivals(_log(spark, data_dir))


def month_batch(trips_df: DataFrame, log: DataFrame, month="2018-06-01",
                commit_id: int | None = None, commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Change-log rows inserting every trip of one calendar month as a new commit."""
    top_row = log.agg(F.max("_row_id")).first()[0]
    commit_id = next_commit_id(log) if commit_id is None else commit_id
    rows = trips_df.where(in_buckets("starttime", "month", month))
    return insert_rows(rows, (top_row or 0) + 1, commit_id, commit_ts)


def append_month_batch(spark: SparkSession, data_dir: str, month="2018-06-01",
                       commit_id: int | None = None, commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Append one month of trips to the tracked table as a commit of inserts; returns the
    appended rows."""
    table = TrackedTable.over(spark, data_dir, "trips_month_batch")
    return table.commit(month_batch(trips(spark, data_dir), table.log(), month, commit_id,
                                    commit_ts))


# Expected-result SQL (DuckDB) for the change-feed jobs with their default offsets.
PENDING_CHANGES_SQL = "SELECT * FROM trip_changes WHERE _commit_id > 130"
PENDING_CHANGE_ACTIONS_SQL = (
    "SELECT DISTINCT _action, _is_update FROM trip_changes WHERE _commit_id > 130")
HAS_PENDING_CHANGES_SQL = (
    "SELECT count(*) > 0 AS has_data FROM trip_changes WHERE _commit_id > 130")
NEW_TRIPS_SQL = """(SELECT DISTINCT * FROM trip_changes
  WHERE _action = 'INSERT' AND NOT _is_update AND {cond})"""
MONTHLY_FACTS_SQL = """
SELECT date_trunc('month', starttime) AS month, count(*) AS number_of_rides,
       CAST(sum(tripduration) AS BIGINT) AS total_duration,
       CAST(CAST((sum(tripduration)::HUGEINT * 200 + count(*)) // (2 * count(*))
                 AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS avg_duration
FROM {rows} GROUP BY 1"""
CONSUME_MONTHLY_FACTS_SQL = MONTHLY_FACTS_SQL.format(
    rows=NEW_TRIPS_SQL.format(cond="_commit_id > 0"))
LATE_MONTH_ARRIVALS_SQL = """
WITH r AS {rows},
     m AS (SELECT date_trunc('month', starttime) AS month, _commit_id, _commit_ts FROM r),
     f AS (SELECT month, min(_commit_id) AS first_commit FROM m GROUP BY 1)
SELECT month, count(DISTINCT _commit_id) AS commits, min(_commit_ts) AS first_commit_ts,
       max(_commit_ts) AS last_commit_ts, count(*) AS rows,
       count(*) FILTER (WHERE _commit_id > first_commit) AS late_rows
FROM m JOIN f USING (month) GROUP BY 1""".format(rows=NEW_TRIPS_SQL.format(cond="true"))


def commit_summary(log: DataFrame) -> DataFrame:
    """Per commit: its time, new rows inserted, rows deleted, rows updated (each update is a
    DELETE and INSERT pair) and distinct start stations touched. Copies count once."""
    rows = log.dropDuplicates(["_row_id", "_commit_id", "_action"])
    c = F.col
    return (rows.groupBy("_commit_id")
            .agg(F.min("_commit_ts").alias("commit_ts"),
                 F.sum(((c("_action") == "INSERT") & ~c("_is_update")).cast("bigint"))
                 .alias("inserted"),
                 F.sum(((c("_action") == "DELETE") & ~c("_is_update")).cast("bigint"))
                 .alias("deleted"),
                 F.sum(((c("_action") == "INSERT") & c("_is_update")).cast("bigint"))
                 .alias("updated"),
                 F.count_distinct("start_station_id").alias("stations_touched"))
            .withColumnRenamed("_commit_id", "commit_id")
            .select("commit_id", "commit_ts", "inserted", "deleted", "updated",
                    "stations_touched"))


def change_log_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the tracked trip table: what each load, cleanup and fix commit did."""
    return commit_summary(_log(spark, data_dir))


CHANGE_LOG_COMMITS_SQL = """
SELECT _commit_id AS commit_id, min(_commit_ts) AS commit_ts,
       count(*) FILTER (WHERE _action = 'INSERT' AND NOT _is_update) AS inserted,
       count(*) FILTER (WHERE _action = 'DELETE' AND NOT _is_update) AS deleted,
       count(*) FILTER (WHERE _action = 'INSERT' AND _is_update) AS updated,
       count(DISTINCT start_station_id) AS stations_touched
FROM (SELECT DISTINCT * FROM trip_changes) GROUP BY 1"""
