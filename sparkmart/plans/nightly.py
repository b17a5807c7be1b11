"""The nightly load: staged trip files into the trips table, the monthly facts and the load log.

A run writes its rows under an id of its own and records that id last, in the load log. Only
recorded runs count, so a run that failed midway leaves nothing that does, and the next run
takes the same files again. Files of recorded runs are never loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import trunc_ntz
from sparkmart.functions.stats import mean_half_up
from sparkmart.schemas import TRIP_FIELDS, TRIPS_SCHEMA, schema_of, struct
from sparkmart.session import path_exists, read_table, run_dir
from sparkmart.sources.staged_csv import file_report, good_rows, staged_records
from sparkmart.sources.tables import append

TABLES = {
    "trips": struct([*TRIP_FIELDS, ("file_path", "string"), ("run", "string")]),
    "load_report": schema_of("file_path string, status string, rows_parsed bigint, rows_loaded bigint, "
                             "errors_seen bigint, first_error_line bigint, run string"),
    "month_facts": schema_of("month timestamp_ntz, number_of_rides bigint, total_duration bigint, "
                             "timed_rides bigint, files bigint, run string"),
    "load_log": schema_of("run string, latest_month timestamp_ntz, loaded_at timestamp"),
}


class NightlyLoad:
    """The tables of the load, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _all(self, table: str) -> DataFrame:
        path = f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], TABLES[table])
        return self.spark.read.schema(TABLES[table]).parquet(path)

    def rows(self, table: str) -> DataFrame:
        """The rows that recorded runs wrote to ``table``."""
        return self._all(table).join(self._all("load_log").select("run"), "run", "left_semi").select(
            *TABLES[table].names)

    def _add(self, df: DataFrame, table: str, run: str) -> DataFrame:
        """Append this run's rows and read them back."""
        append(df.withColumn("run", F.lit(run)).select(*TABLES[table].names), f"{self.root}/{table}")
        return self._all(table).where(F.col("run") == run)

    def run(self, lines: DataFrame) -> None:
        """Load the staged files that no recorded run has loaded.

        A file that holds a bad line is skipped and reported; the next run tries it again.
        """
        loaded = self.rows("load_report").where("status = 'LOADED'").select("file_path")
        pending = lines.join(loaded, "file_path", "left_anti")
        if pending.isEmpty():
            return
        run = uuid.uuid4().hex
        parsed = f"{self.root}/parsed/{run}"
        staged_records(pending, TRIPS_SCHEMA).write.parquet(parsed)
        records = self.spark.read.parquet(parsed)
        report = self._add(file_report(records), "load_report", run)
        trips = self._add(good_rows(records, report, TRIPS_SCHEMA, keep=["file_path"]), "trips", run)
        facts = trips.groupBy(trunc_ntz("month", "starttime").alias("month")).agg(
            F.count("*").alias("number_of_rides"), F.sum("tripduration").alias("total_duration"),
            F.count("tripduration").alias("timed_rides"), F.count_distinct("file_path").alias("files"))
        latest = self._add(facts, "month_facts", run).select("month").unionByName(
            self.rows("month_facts").select("month")).agg(F.max("month").alias("latest_month"))
        self._add(latest.withColumn("loaded_at", F.current_timestamp()), "load_log", run)

    def monthly_facts(self) -> DataFrame:
        """Rides, durations and files of each month. No file is in two runs, so theirs add up."""
        total = self.rows("month_facts").groupBy("month").agg(*[
            F.sum(c).alias(c) for c in ("number_of_rides", "total_duration", "timed_rides", "files")])
        return total.select("month", "number_of_rides", "total_duration", mean_half_up(
            F.col("total_duration"), F.col("timed_rides")).alias("avg_duration"), "files")


def nightly_trip_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the staged trip files that are new to ``target``; returns the monthly facts."""
    load = NightlyLoad(spark, target or run_dir(spark, "nightly_trip_load"))
    load.run(read_table(spark, data_dir, "trip_files"))
    return load.monthly_facts()


# Expected sums by month (DuckDB), for staged files without quotes in their numbers and times.
STAGED_MONTHS_SQL = """
WITH f AS (SELECT file_path, string_split(regexp_replace(line, '"([^"]|"")*"', 'q', 'g'), ',') AS p
           FROM trip_files WHERE line <> ''),
     t AS (SELECT *, len(p) = 16 AND (p[1] = '' OR TRY_CAST(p[1] AS BIGINT) IS NOT NULL)
             AND (p[2] = '' OR TRY_CAST(p[2] AS TIMESTAMP) IS NOT NULL)
             AND (p[3] = '' OR TRY_CAST(p[3] AS TIMESTAMP) IS NOT NULL)
             AND list_bool_and([x = '' OR TRY_CAST(x AS BIGINT) IS NOT NULL FOR x IN [p[4], p[8], p[12], p[15], p[16]]])
             AND list_bool_and([x = '' OR TRY_CAST(x AS DOUBLE) IS NOT NULL FOR x IN [p[6], p[7], p[10], p[11]]]) AS good
           FROM f),
     g AS (SELECT * FROM t WHERE file_path NOT IN (SELECT file_path FROM t WHERE NOT good))
SELECT date_trunc('month', TRY_CAST(p[2] AS TIMESTAMP)) AS month, count(*) AS n,
       CAST(sum(TRY_CAST(p[1] AS BIGINT)) AS BIGINT) AS total, count(DISTINCT file_path) AS files
FROM g GROUP BY 1"""
