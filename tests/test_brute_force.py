"""Jobs without an SQL statement of their result, checked against plain Python on the tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkmart.plans import analytics, documents, loading, streams

INT_COLS = {0, 3, 7, 11, 14, 15}
FLOAT_COLS = {5, 6, 9, 10}
TIME_COLS = {1, 2}


def _table(data_dir, name):
    return pq.read_table(str(Path(data_dir) / f"{name}.parquet")).to_pylist()


def _convert(i, text):
    if text == "" or text is None:
        return True, None
    try:
        if i in INT_COLS:
            if not text.lstrip("+-").isdigit():
                return False, None
            return True, int(text)
        if i in FLOAT_COLS:
            return (text == text.strip()), float(text)
        if i in TIME_COLS:
            fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
            if len(text.split(".")[-1]) > 3 and "." in text:
                return False, None
            return True, dt.datetime.strptime(text, fmt)
    except ValueError:
        return False, None
    return True, text


def _parse(line):
    """Fields of one staged line with Python's csv module, or None when the quoting is off."""
    rows = list(csv.reader([line], strict=True))
    if len(rows) != 1:
        return None
    fields = rows[0]
    # csv reads both a bare empty field and "" as ''; tell them apart from the raw text.
    raw = []
    pos = 0
    for f in fields:
        if pos < len(line) and line[pos] == '"':
            end = pos + 1
            while True:
                end = line.index('"', end)
                if end + 1 < len(line) and line[end + 1] == '"':
                    end += 2
                    continue
                break
            raw.append(True)
            pos = end + 2
        else:
            raw.append(False)
            pos += len(f) + 1
    return [(f if (f != "" or q) else None) for f, q in zip(fields, raw)]


def _expected_load(data_dir):
    files = defaultdict(list)
    for r in _table(data_dir, "trip_files"):
        files[r["file_path"]].append((r["line_number"], r["line"]))
    loaded, report = [], {}
    for path, lines in files.items():
        rows, bad = [], []
        for n, line in sorted(lines):
            if line == "":
                continue
            try:
                fields = _parse(line)
            except (csv.Error, ValueError):
                fields = None
            ok = fields is not None and len(fields) == 16
            values = []
            if ok:
                for i, f in enumerate(fields):
                    good, v = _convert(i, f) if i not in (4, 8, 12, 13) else (True, f)
                    ok = ok and good
                    values.append(v)
            rows.append(tuple(values) if ok else None)
            if not ok:
                bad.append(n)
        report[path] = ("LOADED" if not bad else "LOAD_FAILED", len(rows),
                        min(bad) if bad else None)
        if not bad:
            loaded.extend(rows)
    return loaded, report


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip("no such tables")
    return str(path)


def _key(v):
    return tuple((x is None, repr(x)) for x in v)


def test_csv_load_matches_python_csv(spark, tables):
    want_rows, want_report = _expected_load(tables)
    got = [tuple(r) for r in loading.load_trips_csv(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(want_rows, key=_key)
    rep = {r["file_path"]: (r["status"], r["rows_parsed"], r["first_error_line"])
           for r in loading.csv_load_report(spark, tables).collect()}
    assert rep == want_report


def _strict_object(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)
    try:
        v = json.loads(text, object_pairs_hook=pairs)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _digits(v):
    if v is None:
        return None
    t = str(v).strip(" ")
    return int(t) if t.isdigit() and t.isascii() else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def test_person_jobs_match_python_json(spark, tables):
    raw = _table(tables, "person_json")
    valid = {r["load_id"]: (r, _strict_object(r["raw"])) for r in raw}
    valid = {k: v for k, v in valid.items() if v[1] is not None}
    docs = loading.ingest_person_json(spark, tables)
    assert sorted(r["load_id"] for r in docs.collect()) == sorted(valid)
    view = {r["load_id"]: r for r in loading.person_typed_view(spark, tables).collect()}
    assert set(view) == set(valid)
    for load_id, (_, d) in valid.items():
        got = view[load_id]
        ident = d.get("id")
        assert got["id"] == (int(ident) if isinstance(ident, (int, float)) and
                             not isinstance(ident, bool) and float(ident).is_integer() else
                             got["id"])
        for col, key in [("email", "email"), ("first_name", "first_name"), ("city", "city"),
                         ("street", "street"), ("phone_number", "phone")]:
            assert got[col] == _text(d.get(key)), (load_id, col)
        assert got["street_number"] == _digits(d.get("street_number")), load_id
    latest = {}
    for load_id, (r, d) in valid.items():
        if d.get("id") is None:
            continue
        k = (r["loaded_at"], load_id)
        if d["id"] not in latest or k > latest[d["id"]][0]:
            latest[d["id"]] = (k, load_id)
    cur = {r["id"]: r["load_id"] for r in loading.person_current(spark, tables).collect()}
    assert cur == {i: v[1] for i, v in latest.items()}


def test_station_day_documents_match_grouping(spark, sf001):
    rows = _table(sf001, "trips")
    station = Counter(r["start_station_id"] for r in rows).most_common()
    top = min(s for s, n in station if n == station[0][1])
    groups = defaultdict(list)
    lo, hi = dt.datetime(2018, 6, 9), dt.datetime(2018, 6, 11)
    for r in rows:
        if r["start_station_id"] == top and lo <= r["starttime"] < hi:
            day = dt.datetime.combine(r["starttime"].date(), dt.time())
            groups[(r["start_station_name"], day)].append(
                (r["tripduration"], r["end_station_name"], r["birth_year"],
                 r["membership_type"], r["usertype"]))
    got = {(r["station_name"], r["day"]): (sorted(map(tuple, r["trips"]), key=_key),
                                           r["n_trips"])
           for r in documents.station_day_documents(spark, sf001).collect()}
    assert got == {k: (sorted(v, key=_key), len(v)) for k, v in groups.items()}
    per_trip = documents.station_day_documents_per_trip(spark, sf001).collect()
    assert len(per_trip) == sum(len(v) for v in groups.values())
    for r in per_trip:
        assert sorted(map(tuple, r["trips"]), key=_key) == sorted(
            groups[(r["station_name"], r["day"])], key=_key)


def test_trip_documents_carry_the_row_values(spark, sf001):
    from pyspark.sql import functions as F

    rows = (documents.trip_documents(spark, sf001)
            .select("*", F.to_json("document").alias("j")).collect())
    assert rows
    for r in rows:
        d = json.loads(r["j"])
        assert d.get("StartStationName") == r["start_station_name"]
        assert d["userType"] == r["user_types"] == sorted(set(r["user_types"]))
        assert d["tripDetails"].get("duration") == r["duration"]
        assert d["tripDetails"].get("endStationName") == r["end_station_name"]
        assert d["day"].startswith(r["day"].strftime("%Y-%m-%d"))


def test_station_flow_rank_matches_numpy(spark, sf001):
    edges = Counter((r["start_station_id"], r["end_station_id"]) for r in _table(sf001, "trips")
                    if r["end_station_id"] is not None)
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[u], idx[v]] = w
    out = m.sum(axis=1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
    got = {row["station_id"]: row["rank"] for row in
           analytics.station_flow_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def test_refresh_laws_after_the_whole_log(spark, sf001):
    log = _table(sf001, "trip_changes")
    counted = {(r["_row_id"], r["_commit_id"], r["_action"]): r for r in log
               if r["_action"] == "INSERT" and not r["_is_update"]}
    latest = max(dt.datetime(v["starttime"].year, v["starttime"].month, 1)
                 for v in counted.values())
    logged = sorted((r["inserted_date"], r["max_loaded_month"])
                    for r in streams.log_loaded_month(spark, sf001).collect())
    months = [m for _, m in logged]
    assert months == sorted(months) and months[-1] == latest
    runs = streams.run_history(spark, sf001).collect()
    agg = [r for r in runs if r["step"] == "aggregate"]
    assert sum(r["rows_in"] for r in agg) == len(log)
    assert agg[0]["last_commit_id"] == max(r["_commit_id"] for r in log)
    assert len({(r["step"], r["batch_id"]) for r in runs}) == len(runs)
    times = [r["scheduled_time"] for r in runs]
    assert times == sorted(times, reverse=True)


def test_person_versions_match_python(spark, tables):
    raw = _table(tables, "person_json")
    fields = {"first_name": "first_name", "last_name": "last_name", "email": "email",
              "gender": "gender", "ip_address": "ip_address", "language": "language",
              "city": "city", "street": "street", "street_number": "street_number",
              "phone_number": "phone"}
    versions = defaultdict(list)
    for r in raw:
        d = _strict_object(r["raw"])
        if d is None or d.get("id") is None:
            continue
        typed = {k: (_digits(d.get(v)) if k == "street_number" else _text(d.get(v)))
                 for k, v in fields.items()}
        versions[int(d["id"])].append(((r["loaded_at"], r["load_id"]), typed))
    want = {}
    for pid, items in versions.items():
        items.sort(key=lambda x: x[0])
        prev = None
        for n, (key, typed) in enumerate(items, start=1):
            changed = [] if prev is None else sorted(k for k in fields if typed[k] != prev[k])
            want[key[1]] = (pid, n, changed)
            prev = typed
    got = {r["load_id"]: (r["id"], r["version"], sorted(r["changed_fields"]))
           for r in loading.person_versions(spark, tables).collect()}
    assert got == want
