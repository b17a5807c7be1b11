"""Trip documents: build JSON-like documents from trips and flatten them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import get, in_buckets, obj, trunc_ntz
from sparkmart.operators.documents import flatten, nest, nest_parts, nest_per_row, variant_array
from sparkmart.plans.common import busiest_station, trips
from sparkmart.session import run_dir
from sparkmart.sources.tables import read_saved, save

def trip_item():
    """The five-field trip object nested in station-day documents."""
    return F.struct(
        F.col("tripduration").alias("duration"),
        F.col("end_station_name").alias("endStation"),
        F.col("birth_year").alias("userbirthYear"),
        F.col("membership_type").alias("membershipType"),
        F.col("usertype").alias("userType"),
    )


def _station_days(trips_df: DataFrame, station_id, first_day: str, last_day: str) -> DataFrame:
    if station_id is None:
        station_id = busiest_station(trips_df)
    return (trips_df
            .where((F.col("start_station_id") == F.lit(station_id))
                   & in_buckets("starttime", "day", first_day, last_day))
            .withColumn("day", trunc_ntz("day", "starttime")))


def trip_document_rows(trips_df: DataFrame, station_id=None, first_day="2018-06-09",
                       last_day="2018-06-10") -> DataFrame:
    """One document per trip of a station over whole days, carrying the station-day's
    distinct user types and the trip's end station and duration."""
    rows = _station_days(trips_df, station_id, first_day, last_day)
    types = (rows.groupBy("start_station_id", "day")
             .agg(F.array_sort(F.collect_set("usertype")).alias("user_types")))
    joined = rows.join(types, ["start_station_id", "day"], "inner")
    document = obj(
        StartStationName=F.col("start_station_name"),
        day=F.col("day"),
        userType=F.col("user_types"),
        tripDetails=obj(endStationName=F.col("end_station_name"),
                        duration=F.col("tripduration")),
    )
    return joined.select(
        "start_station_name", "day", "user_types", "end_station_name",
        F.col("tripduration").alias("duration"), document.alias("document"))


def trip_documents(spark: SparkSession, data_dir: str, station_id=None,
                   first_day="2018-06-09", last_day="2018-06-10") -> DataFrame:
    """Per-trip documents for one station (default: the busiest) over two June days."""
    return trip_document_rows(trips(spark, data_dir), station_id, first_day, last_day)


def station_day_documents(spark: SparkSession, data_dir: str, station_id=None,
                          first_day="2018-06-09", last_day="2018-06-10") -> DataFrame:
    """One document per station name and day with the array of its trips."""
    rows = _station_days(trips(spark, data_dir), station_id, first_day, last_day)
    return (nest(rows, ["start_station_name", "day"], trip_item(), "trips", count_name="n_trips")
            .withColumnRenamed("start_station_name", "station_name")
            .select("station_name", "day", "trips", "n_trips"))


def station_day_documents_per_trip(spark: SparkSession, data_dir: str, station_id=None,
                                   first_day="2018-06-09",
                                   last_day="2018-06-10") -> DataFrame:
    """Every trip of the station with the array of all trips of its station-day."""
    rows = _station_days(trips(spark, data_dir), station_id, first_day, last_day)
    return (nest_per_row(rows, ["start_station_name", "day"], trip_item(), "trips")
            .select(F.col("start_station_name").alias("station_name"), "day", "trips"))


def _document_item():
    """The fields of a trip that two-level documents hold."""
    return F.struct(
        F.col("start_station_name").alias("startStation"),
        F.col("tripduration").alias("duration"),
        F.col("end_station_name").alias("endStation"),
        F.col("membership_type").alias("membershipType"),
        F.col("usertype").alias("userType"),
        F.col("birth_year").alias("userbirthYear"),
    )


def _station_day_json():
    """The document of a station-day from its name, day and ``items``."""
    as_doc = F.transform("items", lambda t: obj(
        startStation=t["startStation"], duration=t["duration"], endStation=t["endStation"],
        membershipType=t["membershipType"],
        userDetails=obj(userType=t["userType"], userbirthYear=t["userbirthYear"])))
    return obj(stationName=F.col("start_station_name"), day=F.col("day"), trips=as_doc)


def nested_trip_documents(trips_df: DataFrame, first_day="2018-06-01",
                          last_day="2018-06-07") -> DataFrame:
    """Two-level station-day documents over whole days: stationName, day and trips, each
    trip holding its user details as a nested object. NULL fields are left out."""
    rows = (trips_df.where(in_buckets("starttime", "day", first_day, last_day))
            .withColumn("day", trunc_ntz("day", "starttime")))
    grouped = nest(rows, ["start_station_name", "day"], _document_item(), "items")
    return grouped.select(F.col("start_station_name").alias("station_name"), "day",
                          _station_day_json().alias("json"))


def trip_document_parts(spark: SparkSession, data_dir: str, part_size: int = 1000) -> DataFrame:
    """Station-day documents of all trips, those of busy days in numbered parts.

    Each part is a whole document of about ``part_size`` trips at most, so a station-day of any
    size can be stored and read by many tasks. ``flatten_documents`` gives the trips back.
    """
    rows = trips(spark, data_dir).withColumn("day", trunc_ntz("day", "starttime"))
    grouped = nest_parts(rows, ["start_station_name", "day"], _document_item(), "items", part_size)
    return grouped.select(F.col("start_station_name").alias("station_name"), "day", "part", "parts",
                          F.col("n_items").alias("n_trips"), _station_day_json().alias("json"))


def build_trip_documents_table(spark: SparkSession, data_dir: str, target: str | None = None,
                               first_day="2018-06-01", last_day="2018-06-07") -> DataFrame:
    """Store the week's station-day documents as a document table (replaced on each run)
    and return the stored table."""
    target = target or f"{run_dir(spark, 'station_day_docs')}/station_day_docs"
    save(nested_trip_documents(trips(spark, data_dir), first_day, last_day), target)
    return read_saved(spark, target)


def flatten_documents(docs: DataFrame, json_col: str = "json") -> DataFrame:
    """One typed row per trip element of stored station-day documents."""
    elements = flatten(docs.select(json_col), variant_array(json_col, "trips"), "t")
    return elements.select(
        get(json_col, "day", "timestamp_ntz").alias("start_time"),
        get(json_col, "stationName", "string").alias("start_station"),
        get("t", "duration", "bigint").alias("duration"),
        get("t", "endStation", "string").alias("end_station"),
        get("t", "membershipType", "string").alias("membership_type"),
        get("t", "userDetails.userType", "string").alias("user_type"),
        get("t", "userDetails.userbirthYear", "string").alias("user_birth_year"),
    )


def flatten_trip_documents(spark: SparkSession, data_dir: str,
                           first_day="2018-06-01", last_day="2018-06-07") -> DataFrame:
    """Build the week's document table, then flatten it back into typed trip rows."""
    docs = build_trip_documents_table(spark, data_dir, first_day=first_day, last_day=last_day)
    return flatten_documents(docs)


# Expected-result SQL (DuckDB): flattening the stored week of documents gives back the week's trips
# projected onto the document fields, one row per trip.
FLATTEN_TRIP_DOCUMENTS_SQL = """
SELECT date_trunc('day', starttime) AS start_time, start_station_name AS start_station,
       tripduration AS duration, end_station_name AS end_station, membership_type,
       usertype AS user_type, CAST(birth_year AS VARCHAR) AS user_birth_year
FROM trips WHERE starttime >= TIMESTAMP '2018-06-01' AND starttime < TIMESTAMP '2018-06-08'"""
