"""Events meet the metered intervals that hold them, whatever part of an hour these cover."""

from __future__ import annotations

import datetime as dt

from sparkmart.plans.usage import in_metered_time


def test_intervals_of_any_length(spark):
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2018, 6, 1, 8) + dt.timedelta(minutes=minute)

    intervals = [(0, 60), (60, 75), (75, 190), (200, 200), (230, 240), (30, 90)]
    metering = spark.createDataFrame([(at(a), at(b), i, "W") for i, (a, b) in enumerate(intervals)],
                                     "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_id long, warehouse_name string")
    minutes = [*range(0, 260, 5), 59, 74]
    events = spark.createDataFrame([(w, at(m), m) for m in minutes for w in ("W", "other", None)],
                                   "warehouse_name string, at timestamp_ntz, minute int")
    found = in_metered_time(events, metering, "at").select("minute", "metered.warehouse_id").collect()
    assert sorted(map(tuple, found)) == sorted(
        (m, i) for m in minutes for i, (a, b) in enumerate(intervals) if a <= m < b)
