"""Staged CSV lines: quoting, NULL against empty string, bad lines rejecting whole files."""

from __future__ import annotations

import datetime as dt

from sparkmart.schemas import TRIPS_SCHEMA
from sparkmart.sources.staged_csv import (CsvFormat, file_report, load_staged, parse_lines,
                                          staged_file_listing, staged_records)

# Made-up staged CSV lines for the tests (invented stations, bikes and riders).
GOOD = ('531,2018-01-01 08:58:03.060,2018-01-01 09:06:54.322,3332,"Moryar Rd, ""North""",'
        '40.78907498,-73.99378012,598,Plaza,40.80445916,-73.91147558,10063,,"",1998,1')
PLAIN = ('100,2018-01-02 10:00:00.000,2018-01-02 10:01:40.000,1,A St & B Ave,40.7,-74.0,'
         '2,C St,40.8,-73.9,10001,Annual Membership,Subscriber,,2')
BAD_NUMBER = PLAIN.replace("100,", "1956x,", 1)
SHORT = ",".join(PLAIN.split(",")[:15])
BAD_TIME = PLAIN.replace("2018-01-02 10:00:00.000", "2018-02-30 10:00:00.000", 1)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2018, 2, 1), n, line) for p, n, line in rows],
        "file_path string, file_modified timestamp_ntz, line_number bigint, line string")


def test_quotes_nulls_and_empty_strings(spark):
    parsed = parse_lines(_lines(spark, [("a/f.csv", 1, GOOD)]), TRIPS_SCHEMA).first()
    assert not parsed["bad"]
    assert parsed["start_station_name"] == 'Moryar Rd, "North"'
    assert parsed["membership_type"] is None
    assert parsed["usertype"] == ""
    assert parsed["starttime"] == dt.datetime(2018, 1, 1, 8, 58, 3, 60000)
    assert parsed["start_station_latitude"] == 40.78907498


def test_each_kind_of_bad_line(spark):
    rows = [("f", 1, BAD_NUMBER), ("f", 2, SHORT), ("f", 3, BAD_TIME), ("f", 4, PLAIN + ","),
            ("f", 5, PLAIN.replace("A St", 'A "St')), ("f", 6, PLAIN)]
    flags = {r["line_number"]: r["bad"] for r in
             parse_lines(_lines(spark, rows), TRIPS_SCHEMA).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False}


def test_one_bad_line_rejects_exactly_its_file(spark, scratch):
    rows = [("s/2018/01/data_0.csv", 1, PLAIN), ("s/2018/01/data_0.csv", 2, GOOD),
            ("s/2018/02/data_0.csv", 1, PLAIN), ("s/2018/02/data_0.csv", 2, BAD_NUMBER),
            ("s/2018/02/data_0.csv", 3, PLAIN),
            ("s/2018/03/data_0.csv", 1, ""),
            ("s/2018/04/data_1.csv", 1, PLAIN), ("s/2018/04/data_1.csv", 2, PLAIN),
            ("s/2018/04/data_1.csv", 3, "")]
    lines = _lines(spark, rows)
    table, report = load_staged(lines, TRIPS_SCHEMA, f"{scratch}/trips", f"{scratch}/report")
    assert table.count() == 4
    assert table.where("tripduration = 100").count() == 3
    got = {r["file_path"]: (r["status"], r["rows_parsed"], r["rows_loaded"], r["errors_seen"],
                            r["first_error_line"]) for r in report.collect()}
    assert got == {
        "s/2018/01/data_0.csv": ("LOADED", 2, 2, 0, None),
        "s/2018/02/data_0.csv": ("LOAD_FAILED", 3, 0, 1, 2),
        "s/2018/03/data_0.csv": ("LOADED", 0, 0, 0, None),
        "s/2018/04/data_1.csv": ("LOADED", 2, 2, 0, None),
    }


def test_report_without_writes_matches(spark):
    lines = _lines(spark, [("x", 1, PLAIN), ("x", 2, SHORT), ("x", 3, SHORT)])
    r = file_report(staged_records(lines, TRIPS_SCHEMA)).first()
    assert (r["status"], r["errors_seen"], r["first_error_line"]) == ("LOAD_FAILED", 2, 2)


def test_listing_counts_bytes_and_empty_lines(spark):
    lines = _lines(spark, [("x", 1, "ab"), ("x", 2, ""), ("y", 1, "é")])
    got = {r["file_path"]: (r["size_bytes"], r["line_count"])
           for r in staged_file_listing(lines).collect()}
    assert got == {"x": (4, 2), "y": (3, 1)}


def test_real_stage_folder_loads_like_staged_lines(spark, scratch):
    import os

    from sparkmart.sources.staged_csv import stage_lines

    # Made-up staged files: a clean one, one with a bad line, and one that is only a line end.
    os.makedirs(f"{scratch}/stage/2018/01")
    os.makedirs(f"{scratch}/stage/2018/02")
    with open(f"{scratch}/stage/2018/01/data_0.csv", "w") as f:
        f.write(PLAIN + "\n" + GOOD + "\n")
    with open(f"{scratch}/stage/2018/02/data_0.csv", "w") as f:
        f.write(PLAIN + "\r\n" + BAD_NUMBER + "\r\n")
    with open(f"{scratch}/stage/2018/02/empty.csv", "w") as f:
        f.write("\n")
    lines = stage_lines(spark, f"{scratch}/stage")
    table, report = load_staged(lines, TRIPS_SCHEMA, f"{scratch}/trips", f"{scratch}/report")
    assert table.count() == 2
    got = {r["file_path"].rsplit("/stage/", 1)[1]: (r["status"], r["rows_parsed"],
                                                    r["first_error_line"])
           for r in report.collect()}
    assert got == {"2018/01/data_0.csv": ("LOADED", 2, None),
                   "2018/02/data_0.csv": ("LOAD_FAILED", 2, 2),
                   "2018/02/empty.csv": ("LOADED", 0, None)}


def test_stage_folder_job_writes_table_and_report(spark, scratch):
    import os

    from sparkmart.plans.loading import load_stage_folder

    # Made-up staged file for the test.
    os.makedirs(f"{scratch}/stage/2018/06")
    with open(f"{scratch}/stage/2018/06/data_0.csv", "w") as f:
        f.write(PLAIN + "\n" + PLAIN + "\n")
    table, report = load_stage_folder(spark, f"{scratch}/stage", f"{scratch}/out")
    assert table.count() == 2 and table.columns == TRIPS_SCHEMA.names
    assert [r["status"] for r in report.collect()] == ["LOADED"]
    assert os.path.isdir(f"{scratch}/out/trips/start_month=2018-01")


def test_other_delimiter_quote_and_header_lines(spark):
    row = ("5|2018-01-02 10:00:00.000||7|'O''Hara | \"Sons\", Pier'|40.7|-74.0||''||||||1990|2")
    style = CsvFormat(delimiter="|", quote="'", header_lines=2)
    lines = _lines(spark, [("f", 1, "tripduration|..."), ("f", 2, "made up"), ("f", 3, row.replace("||||||", "|||9|||"))])
    got = parse_lines(lines, TRIPS_SCHEMA, style=style).collect()
    assert len(got) == 1 and not got[0]["bad"]
    assert got[0]["start_station_name"] == "O'Hara | \"Sons\", Pier"
    assert (got[0]["end_station_name"], got[0]["bikeid"], got[0]["gender"]) == ("", 9, 2)


def test_large_files_are_read_in_blocks_with_the_right_line_numbers(spark, scratch):
    from sparkmart.sources.staged_csv import stage_lines

    # Made-up staged files, cut into blocks far smaller than they are.
    texts = {"a.csv": [f"{i},{'x' * (i % 90)}" for i in range(3000)], "b.csv": ["", "é,1", "", "y" * 5000, "end"],
             "c.csv": [PLAIN] * 40 + [BAD_NUMBER] + [PLAIN] * 40 + [BAD_NUMBER]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("".join(line + ("\r\n" if name == "b.csv" else "\n") for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = stage_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 20
        found = {}
        for r in lines.collect():
            found.setdefault(r["file_path"].rsplit("/", 1)[1], []).append((r["line_number"], r["line"]))
        assert {n: sorted(rows) for n, rows in found.items()} == {
            n: list(enumerate(rows, 1)) for n, rows in texts.items()}
        report = file_report(staged_records(lines.where("file_path like '%c.csv'"), TRIPS_SCHEMA)).first()
        assert (report["errors_seen"], report["first_error_line"]) == (2, 41)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
