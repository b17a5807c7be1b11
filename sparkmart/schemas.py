"""Declared table layouts.

The trips table is declared with 64-bit integers and double-precision coordinates, and
zone-less timestamps throughout.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Flat SQL type names used by the tables, mapped to Spark types.
_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def sql_type(name: str) -> T.DataType:
    """A Spark type from a flat SQL type name such as ``bigint`` or ``decimal(38,2)``."""
    name = name.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def parse_fields(ddl_text: str) -> list[tuple[str, str]]:
    """``'a bigint, b decimal(38,2)'`` as ``[('a', 'bigint'), ('b', 'decimal(38,2)')]``."""
    parts = re.split(r",(?![^(]*\))", ddl_text)
    return [tuple(p.strip().split(None, 1)) for p in parts if p.strip()]


def schema_of(ddl_text: str) -> T.StructType:
    """A ``StructType`` from a flat DDL string, without needing a running session."""
    return struct(parse_fields(ddl_text))

# The 16 trip columns in file order, with their declared types.
TRIP_FIELDS = [
    ("tripduration", "bigint"),
    ("starttime", "timestamp_ntz"),
    ("stoptime", "timestamp_ntz"),
    ("start_station_id", "bigint"),
    ("start_station_name", "string"),
    ("start_station_latitude", "double"),
    ("start_station_longitude", "double"),
    ("end_station_id", "bigint"),
    ("end_station_name", "string"),
    ("end_station_latitude", "double"),
    ("end_station_longitude", "double"),
    ("bikeid", "bigint"),
    ("membership_type", "string"),
    ("usertype", "string"),
    ("birth_year", "bigint"),
    ("gender", "bigint"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

# Bookkeeping columns of the change log, after the 16 trip columns.
CHANGE_FIELDS = [
    ("_row_id", "bigint"),
    ("_commit_id", "bigint"),
    ("_commit_ts", "timestamp_ntz"),
    ("_action", "string"),
    ("_is_update", "boolean"),
]
CHANGE_COLUMNS = TRIP_COLUMNS + [name for name, _ in CHANGE_FIELDS]

# Fact table filled by the monthly refresh.
FACT_FIELDS = [
    ("month", "timestamp_ntz"),
    ("number_of_rides", "bigint"),
    ("total_duration", "bigint"),
    ("avg_duration", "decimal(38,2)"),
]


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL string such as ``'a bigint, b string'``."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    """A ``StructType`` for a field list."""
    return T.StructType([T.StructField(n.strip("`"), sql_type(t), True) for n, t in fields])


TRIPS_SCHEMA = struct(TRIP_FIELDS)
CHANGE_SCHEMA = struct(TRIP_FIELDS + CHANGE_FIELDS)
FACT_SCHEMA = struct(FACT_FIELDS)
