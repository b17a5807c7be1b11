"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = ["trips", "trip_files", "trip_changes", "person_json", "query_history", "query_sessions",
          "warehouse_metering", "metering_history", "storage_usage", "role_grants", "places",
          "weather_daily", "station_stock"]


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view; (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.12g}")) if v != v.to_integral_value() else ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    return ("s", str(v))


def canon_rows(rows) -> list:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str, check_names: bool = True):
    cols, expected = duck(data_dir, sql)
    got = spark_df.collect()
    if check_names:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = canon_rows(got), canon_rows(expected)
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n  spark  {x}\n  duckdb {y}"
