"""Jobs that fail midway or meet empty or wholly bad input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.governance import closure
from sparkmart.plans import changes, governance, loading, trips
from sparkmart.schemas import TRIPS_SCHEMA
from sparkmart.session import make_dirs
from sparkmart.sources.json_docs import parse_documents
from sparkmart.sources.staged_csv import load_staged, typed_value
from sparkmart.streaming.sinks import BatchTables


def test_marker_folder_without_a_row_is_no_commit(spark, scratch):
    batches = BatchTables(spark, scratch)
    make_dirs(spark, f"{batches.commits}/batch_id=0/attempt=lost/_temporary")
    assert not batches.is_committed(0)
    batches.commit(0, "second")
    assert batches.is_committed(0)
    assert not batches.is_committed(1)


def test_consumption_repeated_after_a_failure_counts_once(spark, sf001, scratch, monkeypatch):
    log = spark.read.parquet(f"{sf001}/trip_changes.parquet")
    consumer = changes.Consumer(spark, scratch)
    whole = changes.append

    def fail_on_offset(df, path, *rest):
        if path == consumer.offsets:
            raise OSError("made up for the test")
        whole(df, path, *rest)

    monkeypatch.setattr(changes, "append", fail_on_offset)
    with pytest.raises(OSError):
        consumer.consume(log)
    monkeypatch.setattr(changes, "append", whole)
    once = consumer.consume(log).agg(F.sum("number_of_rides")).first()[0]
    assert consumer.recorded().agg(F.sum("number_of_rides")).first()[0] == once > 0


def test_only_one_json_object_is_accepted(spark):
    # made-up broken texts
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}]', '{"a":1}] junk', '{"a":1}],[2', '{"a":1}}', '{"a":1},{"b":2}', "[1]"]
    rows = parse_documents(spark.createDataFrame([(t,) for t in texts], "raw string")).collect()
    assert [r["reason"] is None for r in rows] == [True, True, *[False] * 6]


def test_numbers_are_plain_decimals(spark):
    texts = ["40.7", "-1e3", ".5", "40.7f", "40.7d", "0x1p3", " 1"]
    value, ok = typed_value(F.col("t"), TRIPS_SCHEMA["start_station_latitude"].dataType)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ok.alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True] * 3 + [False] * 4


def test_stage_of_bad_files_loads_nothing(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 1, "x,y")], "file_path string, line_number long, line string")
    loaded, report = load_staged(lines, TRIPS_SCHEMA, f"{scratch}/t", f"{scratch}/r")
    assert loaded.count() == 0 and report.first()["status"] == "LOAD_FAILED"


def test_empty_trips_give_full_reports(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/trips.parquet").limit(0).write.parquet(f"{scratch}/trips.parquet")
    assert [r["failing_rows"] for r in trips.trip_quality_report(spark, scratch).collect()] == [0] * 10
    assert trips.quarantine_invalid_trips(spark, scratch, f"{scratch}/q").count() == 0
    assert trips.read_quarantine(spark, f"{scratch}/q").count() == 0


def test_shared_tables_hold_current_rows(spark, sf001):
    rows = governance.publish_share_extract(spark, sf001).where("exported").collect()
    assert len({r["path"] for r in rows}) == len({(r["table_catalog"], r["table_schema"], r["table_name"]) for r in rows})
    now = spark.read.parquet(f"{sf001}/trip_changes.parquet").groupBy("_row_id").agg(
        F.max_by("_action", F.struct("_commit_id", "_action")).alias("a")).where("a = 'INSERT'").count()
    assert {r["row_count"] for r in rows if r["table_name"] == "TRIPS_TRACKED"} <= {now}


def test_persons_merge_into_the_saved_table(spark, sf001, scratch):
    first = loading.person_current(spark, sf001, f"{scratch}/p")
    again = loading.person_current(spark, sf001, f"{scratch}/p")
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_long_role_chains_are_followed_to_the_end(spark):
    edges = spark.createDataFrame([(f"r{i}", f"r{i + 1}") for i in range(4)], "role string, inherited_role string")
    assert closure(edges).agg(F.max("depth")).first()[0] == 4
