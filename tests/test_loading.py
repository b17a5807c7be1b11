"""Loading jobs on the sf0.01 tables: streaming and bulk CSV loads agree, month commits get new
row ids, Parquet round trips keep rows and types, folders list their files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.plans import changes, loading, streams
from sparkmart.schemas import TRIP_COLUMNS, TRIPS_SCHEMA
from sparkmart.session import read_table
from sparkmart.sources.files import list_files
from sparkmart.sources.tables import conform, empty_like


def _rows(df):
    return sorted(map(tuple, df.select(*TRIP_COLUMNS).collect()), key=repr)


def test_streaming_ingest_equals_bulk_load(spark, sf001):
    bulk = loading.load_trips_csv(spark, sf001)
    stream = streams.streaming_csv_ingest(spark, sf001)
    assert bulk.count() > 0
    assert _rows(bulk) == _rows(stream)
    report = {r["file_path"]: r["status"] for r in loading.csv_load_report(spark, sf001).collect()}
    lines = read_table(spark, sf001, "trip_files")
    good = [p for p, s in report.items() if s == "LOADED"]
    expected = lines.where(F.col("file_path").isin(good) & (F.col("line") != "")).count()
    assert bulk.count() == expected


def test_month_commit_has_new_unique_row_ids(spark, sf001):
    log = read_table(spark, sf001, "trip_changes")
    top_row, top_commit = log.agg(F.max("_row_id"), F.max("_commit_id")).first()
    added = changes.append_month_batch(spark, sf001)
    june = read_table(spark, sf001, "trips").where(
        (F.col("starttime") >= "2018-06-01") & (F.col("starttime") < "2018-07-01")).count()
    assert added.count() == june
    assert added.select("_row_id").distinct().count() == june
    assert added.agg(F.min("_row_id")).first()[0] > top_row
    assert {tuple(r) for r in added.select("_commit_id", "_action", "_is_update").distinct()
            .collect()} == {(top_commit + 1, "INSERT", False)}


def test_parquet_round_trip_and_schema_report(spark, sf001):
    back = loading.reload_trips_parquet(spark, sf001)
    assert back.schema == TRIPS_SCHEMA or [f.dataType for f in back.schema] == [
        f.dataType for f in TRIPS_SCHEMA]
    layout = loading.infer_trip_schema(spark, sf001).orderBy("position").collect()
    assert [r["column_name"] for r in layout] == [c.upper() for c in TRIP_COLUMNS]
    assert layout[1]["type"] == "timestamp_ntz" and layout[0]["type"] == "bigint"


def test_list_files_of_a_folder(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/t")
    files = list_files(spark, f"{scratch}/t", glob="*.parquet").collect()
    assert len(files) == 3 and all(r["size_bytes"] > 0 for r in files)


def test_conform_by_name_and_by_position(spark):
    df = spark.createDataFrame([("5", "x", "extra")], "TRIPDURATION string, Usertype string, z string")
    by_name = conform(df, T.StructType([T.StructField("tripduration", T.LongType()),
                                        T.StructField("usertype", T.StringType()),
                                        T.StructField("gender", T.LongType())]))
    assert tuple(by_name.first()) == (5, "x", None)
    with pytest.raises(ValueError):
        conform(df, TRIPS_SCHEMA, by_name=False)
    assert empty_like(by_name).count() == 0 and empty_like(by_name).columns == by_name.columns


def test_save_replaces_by_new_version_without_deleting(spark, scratch):
    import os

    from sparkmart.sources.tables import read_saved, save

    first = save(spark.range(3), f"{scratch}/t")
    second = save(spark.range(5), f"{scratch}/t")
    assert read_saved(spark, f"{scratch}/t").count() == 5
    assert os.path.exists(first.replace("file:", "")) and first != second
