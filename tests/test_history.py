"""Change-log history: as-of reads, update images, repair and restore agree with the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators.history import (insert_rows, restore_images, state_at, update_images)
from sparkmart.schemas import CHANGE_COLUMNS, TRIP_COLUMNS, TRIPS_SCHEMA

T0 = dt.datetime(2018, 5, 3, 10, 0)


def _trips(spark, n=6):
    rows = []
    for i in range(n):
        rows.append((60 + i, dt.datetime(2018, 5, 1, 8, i), None, 1 if i < 3 else 2,
                     "Old Name" if i < 3 else "Other", 40.7, -74.0, None, None, None, None,
                     10000 + i, None, "Subscriber", None, 1))
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def _log(spark):
    base = insert_rows(_trips(spark), 1, 1, T0)
    cur = state_at(base)
    renamed = update_images(cur, F.col("start_station_id") == 1,
                            {"start_station_name": F.lit("Old Name TMP")}, 2,
                            T0 + dt.timedelta(minutes=15))
    return base.unionByName(renamed).select(*CHANGE_COLUMNS)


def _names(df, station=1):
    return sorted({r[0] for r in df.where(F.col("start_station_id") == station)
                   .select("start_station_name").collect()})


def test_as_of_before_at_and_after_commits(spark):
    log = _log(spark)
    assert state_at(log, T0 - dt.timedelta(seconds=1)).count() == 0
    assert state_at(log, T0).count() == 6
    ten_back = T0 + dt.timedelta(minutes=20) - dt.timedelta(minutes=10)
    assert _names(state_at(log, ten_back)) == ["Old Name"]
    assert _names(state_at(log, T0 + dt.timedelta(minutes=15))) == ["Old Name TMP"]
    assert _names(state_at(log)) == ["Old Name TMP"]


def test_update_images_are_pairs_in_one_commit(spark):
    log = _log(spark)
    images = log.where("_commit_id = 2")
    assert images.count() == 6
    assert {tuple(r) for r in images.groupBy("_action", "_is_update").count().collect()} == {
        ("DELETE", True, 3), ("INSERT", True, 3)}


def test_copies_in_the_log_count_once(spark):
    log = _log(spark)
    doubled = log.unionByName(log.where("_commit_id = 2"))
    assert state_at(doubled).count() == 6
    assert _names(state_at(doubled)) == ["Old Name TMP"]


def test_restore_brings_back_the_past_state(spark, scratch):
    extra = insert_rows(_trips(spark, 2), 100, 3, T0 + dt.timedelta(minutes=30))
    _log(spark).unionByName(extra.select(*CHANGE_COLUMNS)).write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    past = state_at(log, T0 + dt.timedelta(minutes=10))
    fix = restore_images(log, T0 + dt.timedelta(minutes=10), 4, T0 + dt.timedelta(hours=1))
    after = state_at(log.unionByName(fix.select(*CHANGE_COLUMNS)))
    cols = ["_row_id"] + TRIP_COLUMNS
    assert sorted(map(tuple, after.select(*cols).collect())) == sorted(
        map(tuple, past.select(*cols).collect()))
    kinds = {tuple(r) for r in fix.groupBy("_action", "_is_update").count().collect()}
    assert kinds == {("DELETE", True, 3), ("INSERT", True, 3), ("DELETE", False, 2)}


def test_repair_leaves_other_columns_alone(spark):
    log = _log(spark)
    cur = state_at(log)
    fixed = update_images(cur, F.col("start_station_id") == 1,
                          {"start_station_name": F.lit("Old Name")}, 3,
                          T0 + dt.timedelta(hours=1), changed_only=True)
    after = state_at(log.unionByName(fixed.select(*CHANGE_COLUMNS)))
    before = state_at(log, T0)
    cols = ["_row_id"] + TRIP_COLUMNS
    assert sorted(map(tuple, after.select(*cols).collect())) == sorted(
        map(tuple, before.select(*cols).collect()))
    again = update_images(state_at(log.unionByName(fixed.select(*CHANGE_COLUMNS))),
                          F.col("start_station_id") == 1,
                          {"start_station_name": F.lit("Old Name")}, 4, T0, changed_only=True)
    assert again.count() == 0
