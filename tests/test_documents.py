"""Nesting and flattening: round trips, per-row arrays, NULL fields left out of objects."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.functions import obj
from sparkmart.operators.documents import flatten, nest, nest_per_row
from sparkmart.plans.documents import flatten_documents, nested_trip_documents, trip_document_parts
from sparkmart.schemas import TRIPS_SCHEMA


def _trip(name, day, dur, end=None, member=None, user=None, year=None):
    return (dur, dt.datetime(2018, 6, day, 9), None, 1, name, 40.7, -74.0, None, end, None, None,
            10000, member, user, year, 1)


def test_obj_leaves_out_null_fields(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y bigint")
    got = [json.loads(r[0]) for r in
           df.select(F.to_json(obj(x=F.col("x"), y=F.col("y"), inner=obj(y=F.col("y"))))).collect()]
    assert got == [{"inner": {}, "x": "a"}, {"inner": {}}]


def test_nested_documents_flatten_back_to_trips(spark):
    rows = [_trip("S1", 1, 100, "E", "Annual", "Subscriber", 1980),
            _trip("S1", 1, 100, "E", "Annual", "Subscriber", 1980),
            _trip("S1", 2, 50), _trip(None, 3, 70, "E2"), _trip("S2", 8, 10)]
    trips = spark.createDataFrame(rows, TRIPS_SCHEMA)
    docs = nested_trip_documents(trips, "2018-06-01", "2018-06-07")
    assert docs.count() == 3
    flat = sorted(map(tuple, flatten_documents(docs).collect()), key=repr)
    assert flat == sorted([
        (dt.datetime(2018, 6, 1), "S1", 100, "E", "Annual", "Subscriber", "1980"),
        (dt.datetime(2018, 6, 1), "S1", 100, "E", "Annual", "Subscriber", "1980"),
        (dt.datetime(2018, 6, 2), "S1", 50, None, None, None, None),
        (dt.datetime(2018, 6, 3), None, 70, "E2", None, None, None)], key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3),
                          st.integers(-5, 5)), min_size=1, max_size=25))
def test_nest_then_flatten_is_the_identity(spark, rows):
    df = spark.createDataFrame(rows, "k string, g int, v int")
    nested = nest(df, ["k", "g"], F.struct("v"), "items", count_name="n")
    back = flatten(nested, "items", "e").select("k", "g", F.col("e.v").alias("v"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    per_row = nest_per_row(df, ["k", "g"], F.struct("v"), "items")
    assert per_row.count() == len(rows)
    sizes = {}
    for k, g, _ in rows:
        sizes[(k, g)] = sizes.get((k, g), 0) + 1
    assert flatten(per_row, "items").count() == sum(n * n for n in sizes.values())


def test_busy_days_come_in_parts_that_flatten_back(spark, tmp_path):
    rows = ([_trip("busy", 1, 100)] * 3000 + [_trip("busy", 1, i) for i in range(2000)]
            + [_trip("calm", 1, i) for i in range(9)] + [_trip(None, 2, i) for i in range(900)])
    spark.createDataFrame(rows, TRIPS_SCHEMA).repartition(5).write.parquet(f"{tmp_path}/trips.parquet")
    docs = trip_document_parts(spark, str(tmp_path), part_size=500).cache()
    sizes: dict = {}
    for r in docs.select("station_name", "part", "parts", "n_trips").collect():
        sizes.setdefault((r["station_name"], r["parts"]), {})[r["part"]] = r["n_trips"]
    assert {k: sorted(v) for k, v in sizes.items()} == {
        ("busy", 10): list(range(1, 11)), ("calm", 1): [1], (None, 2): [1, 2]}
    assert max(n for v in sizes.values() for n in v.values()) < 650
    flat = flatten_documents(docs).groupBy("start_station", "duration").count()
    want = spark.read.parquet(f"{tmp_path}/trips.parquet").groupBy("start_station_name", "tripduration").count()
    assert sorted(map(repr, map(tuple, flat.collect()))) == sorted(map(repr, map(tuple, want.collect())))
