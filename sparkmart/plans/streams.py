"""Streaming jobs over the given tables: each runs its stream until caught up, stops,
restarts from the checkpoint to show that nothing is applied twice, and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.plans.changes import MONTHLY_FACTS_SQL, month_batch
from sparkmart.plans.common import trips
from sparkmart.schemas import FACT_SCHEMA
from sparkmart.session import make_dirs, run_dir, table_path
from sparkmart.sources.tables import append
from sparkmart.streaming.csv_ingest import StagedCsvIngest
from sparkmart.streaming.departures import DepartureWindows
from sparkmart.streaming.facts import ONE_MINUTE, MonthlyFactRefresh, monthly_totals
from sparkmart.streaming.facts import run_history as _history
from sparkmart.streaming.live_facts import LiveMonthlyFacts
from sparkmart.streaming.replica import TripReplica


def _refresh(spark: SparkSession, data_dir: str, job: str) -> tuple[MonthlyFactRefresh, str]:
    root = run_dir(spark, job)
    commits = f"{root}/log_commits"
    make_dirs(spark, commits)
    sources = [table_path(data_dir, "trip_changes"), commits]
    pipeline = MonthlyFactRefresh(spark, sources, f"{root}/refresh")
    pipeline.run_until_caught_up(ONE_MINUTE)
    pipeline.run_until_caught_up(ONE_MINUTE)
    return pipeline, commits


def refresh_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ride totals after the refresh has consumed the whole change log."""
    pipeline, _ = _refresh(spark, data_dir, "fact_refresh")
    return monthly_totals(pipeline.fact_rows())


def log_loaded_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log written after each refresh batch that appended facts."""
    pipeline, _ = _refresh(spark, data_dir, "fact_refresh_log")
    return pipeline.log_rows().select("max_loaded_month", "inserted_date")


def run_history(spark: SparkSession, data_dir: str, step: str | None = None) -> DataFrame:
    """Runs of the refresh steps, newest first, optionally for one step."""
    pipeline, _ = _refresh(spark, data_dir, "fact_refresh_runs")
    return _history(pipeline.ledger_rows(), step)


def reset_and_continue(spark: SparkSession, data_dir: str, month="2018-06-01") -> DataFrame:
    """Consume the log, empty facts and log but keep the offset, append one month of trips as
    a new commit, refresh again: the facts then hold only that month."""
    pipeline, commits = _refresh(spark, data_dir, "fact_refresh_reset")
    pipeline.reset()
    append(month_batch(trips(spark, data_dir), pipeline.log(), month), commits)
    pipeline.run_until_caught_up()
    return pipeline.fact_rows().select(*FACT_SCHEMA.names)


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged trip files as a stream, skipping bad files whole."""
    ingest = StagedCsvIngest(spark, table_path(data_dir, "trip_files"),
                             run_dir(spark, "csv_stream"))
    ingest.run_until_caught_up()
    ingest.run_until_caught_up()
    return ingest.rows()


def streaming_departures_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and 15-minute window, counted as trip rows arrive."""
    windows = DepartureWindows(spark, table_path(data_dir, "trips"),
                               run_dir(spark, "departure_windows"))
    windows.run_until_caught_up()
    windows.run_until_caught_up()
    return windows.counts()


def sync_trips_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the tracked trip table, kept in step by applying its changes as they arrive."""
    replica = TripReplica(spark, table_path(data_dir, "trip_changes"), run_dir(spark, "trip_replica"))
    replica.run_until_caught_up()
    replica.run_until_caught_up()
    return replica.rows()


def live_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ride facts equal to the tracked trip table, corrections and deletes included."""
    live = LiveMonthlyFacts(spark, table_path(data_dir, "trip_changes"), run_dir(spark, "live_facts"))
    live.run_until_caught_up()
    live.run_until_caught_up()
    return live.facts()


# Expected-result SQL (DuckDB) for the results the streams reach once the log is consumed.
REFRESH_MONTHLY_FACTS_SQL = """
SELECT date_trunc('month', starttime) AS month, count(*) AS number_of_rides,
       CAST(sum(tripduration) AS BIGINT) AS total_duration
FROM (SELECT DISTINCT * FROM trip_changes WHERE _action = 'INSERT' AND NOT _is_update)
GROUP BY 1"""
RESET_AND_CONTINUE_SQL = """
SELECT TIMESTAMP '2018-06-01' AS month, count(*) AS number_of_rides,
       CAST(sum(tripduration) AS BIGINT) AS total_duration,
       CAST(CAST((sum(tripduration)::HUGEINT * 200 + count(*)) // (2 * count(*))
                 AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS avg_duration
FROM trips WHERE starttime >= TIMESTAMP '2018-06-01' AND starttime < TIMESTAMP '2018-07-01'"""
SYNC_TRIPS_REPLICA_SQL = """
SELECT _row_id, * EXCLUDE (_row_id, _commit_id, _commit_ts, _action, _is_update)
FROM (SELECT DISTINCT * FROM trip_changes)
QUALIFY row_number() OVER (PARTITION BY _row_id ORDER BY _commit_id DESC, _action DESC) = 1
    AND _action = 'INSERT'"""
LIVE_MONTHLY_FACTS_SQL = MONTHLY_FACTS_SQL.format(rows=f"({SYNC_TRIPS_REPLICA_SQL})")
STREAMING_DEPARTURES_WINDOWS_SQL = """
SELECT start_station_id, time_bucket(INTERVAL 15 MINUTE, starttime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, starttime) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS departures
FROM trips GROUP BY 1, 2, 3"""
