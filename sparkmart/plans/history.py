"""The tracked trip table: reading it as of a time, snapshots, updates, repair and restore.

The given change log is read in place and never rewritten; a job's own commits go to a
commit folder of its run, and the table is the union of both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import ntz
from sparkmart.operators.history import (change_log_columns, most_frequent, next_commit_id,
                                         original_names, renamings, restore_images, row_periods,
                                         state_at, update_images)
from sparkmart.operators.periods import RowPeriods
from sparkmart.plans.common import busiest_station
from sparkmart.schemas import CHANGE_SCHEMA, TRIP_COLUMNS
from sparkmart.session import run_dir, table_path
from sparkmart.sources.tables import append

DEFAULT_AS_OF = "2018-05-03 02:10:00"
DEFAULT_COMMIT_TS = "2019-02-01 00:00:00"


class TrackedTable:
    """A change-log table: the given log plus the commits this job appends."""

    def __init__(self, spark: SparkSession, base: str, commits: str):
        self.spark, self.base, self.commits, self._written = spark, base, commits, False

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, job: str) -> TrackedTable:
        return cls(spark, table_path(data_dir, "trip_changes"),
                   f"{run_dir(spark, job)}/commits")

    def log(self) -> DataFrame:
        paths = [self.base] + ([self.commits] if self._written else [])
        return change_log_columns(self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths))

    def commit(self, rows: DataFrame) -> DataFrame:
        """Append one commit's rows; returns them as written."""
        append(change_log_columns(rows), self.commits)
        self._written = True
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(self.commits)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_log_columns(spark.read.parquet(table_path(data_dir, "trip_changes")))


def trips_as_of(spark: SparkSession, data_dir: str, ts=DEFAULT_AS_OF) -> DataFrame:
    """The tracked trip table as it stood at ``ts``."""
    return state_at(_log(spark, data_dir), ts)


def _shift(now, seconds) -> str:
    base = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    return (base + dt.timedelta(seconds=seconds)).isoformat(sep=" ")


def trips_as_of_offset(spark: SparkSession, data_dir: str, now="2018-05-03 02:20:00",
                       offset_seconds: int = -600) -> DataFrame:
    """The tracked trip table ``offset_seconds`` (negative: back) from ``now``."""
    return state_at(_log(spark, data_dir), _shift(now, offset_seconds))


def snapshot_trips(spark: SparkSession, data_dir: str, ts=DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """Write the state at ``ts`` as an independent table and return it."""
    target = target or f"{run_dir(spark, 'trips_snapshot')}/trips_snapshot"
    state_at(_log(spark, data_dir), ts).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def station_rows(log: DataFrame, station_id) -> DataFrame:
    """Log rows of the row ids that ever carried ``station_id``: only those rows can belong
    to the station at any time, so per-station states need read no other rows."""
    ids = (log.where(F.col("start_station_id") == F.lit(station_id))
           .select("_row_id").distinct())
    return log.join(ids, "_row_id", "left_semi")


def rename_station(spark: SparkSession, data_dir: str, station_id=None,
                   new_name: str = "Renamed station TMP", commit_id: int | None = None,
                   commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Rename a start station on every current row as one commit of update images."""
    table = TrackedTable.over(spark, data_dir, "trips_rename")
    log = table.log()
    if station_id is None:
        station_id = busiest_station(log)
    commit_id = next_commit_id(log) if commit_id is None else commit_id
    at_station = F.col("start_station_id") == F.lit(station_id)
    images = update_images(state_at(station_rows(log, station_id)), at_station,
                           {"start_station_name": F.lit(new_name)}, commit_id, commit_ts)
    return table.commit(images)


def first_updated_station(log: DataFrame):
    """The start station of the first commit that holds update images."""
    row = (log.where(F.col("_is_update")).orderBy("_commit_id", "start_station_id")
           .select("start_station_id").first())
    return None if row is None else row[0]


def repair_station_name(spark: SparkSession, data_dir: str, station_id=None,
                        ts=DEFAULT_AS_OF, commit_id: int | None = None,
                        commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Reset one station's start station name to its most frequent value at ``ts``.

    The past name is joined on the station id (NULL when the station had no rows then) and
    the change is appended as update images; other columns are untouched. Both states are
    read only over the log rows of row ids that ever carried the station id.
    """
    table = TrackedTable.over(spark, data_dir, "trips_repair")
    log = table.log()
    if station_id is None:
        station_id = first_updated_station(log)
    commit_id = next_commit_id(log) if commit_id is None else commit_id
    rows = station_rows(log, station_id)
    at_station = F.col("start_station_id") == F.lit(station_id)
    past = most_frequent(state_at(rows, ts).where(at_station),
                         "start_station_id", "start_station_name", "__past_name")
    current = state_at(rows).where(at_station).join(past, "start_station_id", "left")
    images = update_images(current, F.col("start_station_id") == F.lit(station_id),
                           {"start_station_name": F.col("__past_name")}, commit_id, commit_ts,
                           payload=TRIP_COLUMNS, changed_only=True)
    table.commit(images)
    return state_at(table.log())


def repair_station_names(spark: SparkSession, data_dir: str, since=None,
                         commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Undo all renamings of start stations after ``since`` (``None``: ever) in one commit.

    A current row is damaged if it carries a name that an update wrote, also where a later load
    brought it. It gets the most frequent name that its station had just before its own first
    renaming; a station without any name then keeps what it has. Returns the table afterwards.
    """
    table = TrackedTable.over(spark, data_dir, "trips_repair_all")
    log = table.log()
    key, name = "start_station_id", "start_station_name"
    renamed = renamings(log if since is None else log.where(F.col("_commit_ts") > ntz(since)), key, name)
    ids = log.join(renamed, key, "left_semi").select("_row_id").distinct()
    periods = row_periods(log.join(ids, "_row_id", "left_semi"))
    written = renamed.select(F.col(key).alias("__key"), F.col(name).alias("__name"))
    damaged = periods.where("valid_to is null").join(
        written, (F.col(key) == F.col("__key")) & F.col(name).eqNullSafe(F.col("__name")), "left_semi")
    repaired = damaged.join(original_names(periods, renamed, key, name), key)
    table.commit(update_images(repaired, F.lit(True), {name: F.col("original_name")}, next_commit_id(log),
                               commit_ts, changed_only=True))
    return state_at(table.log())


def trip_row_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each tracked trip with its period of validity, as a stored table: all
    commits but the last are added first, then the last one."""
    log = _log(spark, data_dir)
    table = RowPeriods(spark, run_dir(spark, "trip_periods"))
    table.add(log.where(F.col("_commit_id") < next_commit_id(log) - 1))
    table.add(log)
    return table.rows()


def restore_trips(spark: SparkSession, data_dir: str, ts=DEFAULT_AS_OF,
                  commit_id: int | None = None, commit_ts=DEFAULT_COMMIT_TS) -> DataFrame:
    """Replace the whole table with its state at ``ts``, as one restoring commit."""
    table = TrackedTable.over(spark, data_dir, "trips_restore")
    log = table.log()
    commit_id = next_commit_id(log) if commit_id is None else commit_id
    table.commit(restore_images(log, ts, commit_id, commit_ts))
    return state_at(table.log())


# Expected-result SQL (DuckDB) for the state of the tracked table at a time.
STATE_AT_SQL = """
WITH l AS (SELECT DISTINCT * FROM trip_changes WHERE {cond}),
     r AS (SELECT *, row_number() OVER (PARTITION BY _row_id ORDER BY _commit_id DESC,
                  CASE WHEN _action = 'INSERT' THEN 1 ELSE 0 END DESC) AS rn FROM l)
SELECT _row_id, tripduration, starttime, stoptime, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bikeid, membership_type, usertype,
       birth_year, gender
FROM r WHERE rn = 1 AND _action = 'INSERT'"""
TRIP_ROW_PERIODS_SQL = """
WITH l AS (SELECT DISTINCT * FROM trip_changes),
     p AS (SELECT *, min(_commit_ts) OVER (PARTITION BY _row_id
                  ORDER BY _commit_id, CASE WHEN _action = 'INSERT' THEN 1 ELSE 0 END
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM l)
SELECT _row_id, tripduration, starttime, stoptime, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bikeid, membership_type, usertype,
       birth_year, gender, _commit_ts AS valid_from, valid_to
FROM p WHERE _action = 'INSERT' AND (valid_to IS NULL OR valid_to > _commit_ts)"""
TRIPS_AS_OF_SQL = STATE_AT_SQL.format(cond="_commit_ts <= TIMESTAMP '2018-05-03 02:10:00'")
CURRENT_TRIPS_SQL = STATE_AT_SQL.format(cond="true")
REPAIR_STATION_NAME_SQL = f"""
WITH cur AS ({CURRENT_TRIPS_SQL}),
     past AS ({TRIPS_AS_OF_SQL}),
     sid AS (SELECT start_station_id FROM trip_changes WHERE _is_update
             ORDER BY _commit_id, start_station_id LIMIT 1),
     name AS (SELECT start_station_name AS past_name FROM past
              WHERE start_station_id = (SELECT start_station_id FROM sid)
                AND start_station_name IS NOT NULL
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT * REPLACE (CASE WHEN start_station_id = (SELECT start_station_id FROM sid)
                       THEN (SELECT past_name FROM name) ELSE start_station_name END
                  AS start_station_name)
FROM cur"""
REPAIR_STATION_NAMES_SQL = f"""
WITH cur AS ({CURRENT_TRIPS_SQL}), v AS ({TRIP_ROW_PERIODS_SQL}),
     w AS (SELECT n.start_station_id AS sid, n.start_station_name AS name, min(n._commit_ts) AS ts
           FROM trip_changes o JOIN trip_changes n USING (_row_id, _commit_id)
           WHERE o._is_update AND n._is_update AND o._action = 'DELETE' AND n._action = 'INSERT'
             AND o.start_station_name IS DISTINCT FROM n.start_station_name GROUP BY 1, 2),
     f AS (SELECT sid, min(ts) AS ts FROM w GROUP BY 1),
     p AS (SELECT sid, start_station_name AS original FROM v JOIN f ON start_station_id = sid
           WHERE valid_from < ts AND (valid_to IS NULL OR valid_to >= ts) AND start_station_name IS NOT NULL
           GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY sid ORDER BY count(*) DESC, start_station_name) = 1)
SELECT cur.* REPLACE (CASE WHEN w.sid IS NOT NULL AND original IS NOT NULL THEN original
                           ELSE start_station_name END AS start_station_name)
FROM cur LEFT JOIN w ON w.sid = start_station_id AND w.name IS NOT DISTINCT FROM start_station_name
     LEFT JOIN p ON p.sid = start_station_id"""
RENAME_STATION_SQL = f"""
WITH cur AS ({CURRENT_TRIPS_SQL}),
     sid AS (SELECT start_station_id FROM trip_changes GROUP BY 1
             ORDER BY count(*) DESC, 1 LIMIT 1),
     hit AS (SELECT * FROM cur WHERE start_station_id = (SELECT start_station_id FROM sid)),
     nxt AS (SELECT max(_commit_id) + 1 AS c FROM trip_changes)
SELECT tripduration, starttime, stoptime, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bikeid, membership_type, usertype,
       birth_year, gender, _row_id, (SELECT c FROM nxt) AS _commit_id,
       TIMESTAMP '2019-02-01 00:00:00' AS _commit_ts, 'DELETE' AS _action, true AS _is_update
FROM hit
UNION ALL
SELECT tripduration, starttime, stoptime, start_station_id, 'Renamed station TMP',
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bikeid, membership_type, usertype,
       birth_year, gender, _row_id, (SELECT c FROM nxt), TIMESTAMP '2019-02-01 00:00:00',
       'INSERT', true
FROM hit"""
