"""Text files in a partner's format, and the nightly load of staged files."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import nightly
from sparkmart.schemas import TRIPS_SCHEMA, schema_of
from sparkmart.session import read_table
from sparkmart.sources.staged_csv import CsvFormat
from sparkmart.sources.text_exchange import export_text, load_text
from tests.compare import assert_same_rows
from tests.test_staged_csv import BAD_NUMBER, PLAIN, _lines

# Made-up texts that a careless format would damage.
ODD = [None, "", " ", " x ", "a;b,c|d", "O'Hara \"x\" ''", "\\", "\\'", "two\nlines\r\nthree\n", "\r", "é 你 \U0001f600", "NULL"]


@pytest.mark.parametrize("style", [CsvFormat(";", "'", 1), CsvFormat("|", '"', 3), CsvFormat("\t", "'", 0),
                                   CsvFormat("-", "1", 2)])
def test_text_exchange_loses_nothing(spark, scratch, style):
    schema = schema_of("n bigint, name string, x double, at timestamp_ntz")
    at = dt.datetime(2018, 1, 2, 3, 4, 5, 678901)
    rows = [(i if i % 3 else None, t, 0.1 + i / 3 if i % 2 else None, at if i % 4 else None) for i, t in enumerate(ODD)]
    rows += [(None,) * 4, rows[5], rows[5], (-(2**63), "x", 5e-324, dt.datetime(1900, 1, 1))]
    df = spark.createDataFrame(rows, schema).coalesce(2)
    export_text(df, f"{scratch}/out", style, rows_per_file=3)
    files = glob.glob(f"{scratch}/out/*.txt")
    assert len(files) > 4
    if style == CsvFormat(";", "'", 1):
        assert all(open(f, newline="").readline() == "'n';'name';'x';'at'\n" for f in files)
    key = lambda r: repr(tuple(r))
    assert sorted(map(key, load_text(spark, f"{scratch}/out", schema, style).collect())) == sorted(map(key, rows))


def test_record_that_does_not_fit_is_an_error(spark, scratch):
    style = CsvFormat(";", "'", 0)
    export_text(spark.range(3), f"{scratch}/out", style)
    with pytest.raises(Exception, match="does not fit"):
        load_text(spark, f"{scratch}/out", schema_of("a bigint, b bigint"), style).collect()


def test_nightly_load_in_one_run_or_several(spark, sf001, scratch):
    lines = read_table(spark, sf001, "trip_files")
    whole = nightly.nightly_trip_load(spark, sf001, f"{scratch}/whole")
    want = sorted(map(tuple, whole.collect()), key=repr)
    assert want and sorted(map(tuple, nightly.nightly_trip_load(spark, sf001, f"{scratch}/whole").collect()), key=repr) == want
    load = nightly.NightlyLoad(spark, f"{scratch}/parts")
    half = F.pmod(F.xxhash64("file_path"), F.lit(2)) == 0
    load.run(lines.where(half))
    load.run(lines)
    assert sorted(map(tuple, load.monthly_facts().collect()), key=repr) == want
    assert_same_rows(load.rows("trips").groupBy(F.date_trunc("month", "starttime").cast("timestamp_ntz").alias("month")).agg(
        F.count("*").alias("n"), F.sum("tripduration").alias("total"), F.count_distinct("file_path").alias("files")),
        sf001, nightly.STAGED_MONTHS_SQL)


def test_nightly_load_after_a_failed_run(spark, scratch, monkeypatch):
    lines = _lines(spark, [("a", 1, PLAIN), ("a", 2, PLAIN.replace("100,", ",", 1)), ("b", 1, PLAIN), ("b", 2, BAD_NUMBER)])
    load = nightly.NightlyLoad(spark, f"{scratch}/load")
    add = load._add

    def fail_at_log(df, table, run):
        if table == "load_log":
            raise OSError("made up for the test")
        return add(df, table, run)

    monkeypatch.setattr(load, "_add", fail_at_log)
    with pytest.raises(OSError):
        load.run(lines)
    assert load.monthly_facts().isEmpty()
    monkeypatch.setattr(load, "_add", add)
    load.run(lines)
    load.run(lines)
    row = load.monthly_facts().collect()
    assert [(r["number_of_rides"], r["total_duration"], str(r["avg_duration"]), r["files"]) for r in row] == [(2, 100, "100.00", 1)]
    assert load.rows("trips").select(*TRIPS_SCHEMA.names).count() == 2
    assert {r["status"] for r in load.rows("load_report").where("file_path = 'b'").collect()} == {"LOAD_FAILED"}
