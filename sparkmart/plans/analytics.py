"""Network analytics over trips: station importance, nearest stations to places, bike
relocations and demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.forecast import daily_forecast
from sparkmart.operators.graph import pagerank
from sparkmart.operators.nearest import nearest
from sparkmart.operators.sequences import consecutive_pairs
from sparkmart.plans.common import trips
from sparkmart.plans.trips import places_in_city, station_locations
from sparkmart.schemas import TRIP_COLUMNS


def station_flow_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of stations in the graph of trips weighted by trip counts."""
    edges = (trips(spark, data_dir).where(F.col("end_station_id").isNotNull())
             .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w")))
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("station_id"), "rank")


def nearest_station_to_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point of interest in the network's city, the nearest docking station."""
    places = places_in_city(spark, data_dir).select(
        F.col("place_id").alias("qid"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"))
    stations = station_locations(trips(spark, data_dir)).select(
        F.col("station_id").alias("pid"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"))
    return nearest(places, stations).select(
        F.col("qid").alias("place_id"), F.col("pid").alias("station_id"), "distance_km")


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive trips of a bike where the next starts away from where the last ended.

    Identical trip rows count once; the order key holds every column, so copies are
    adjacent and collapse inside the per-bike-day window.
    """
    t = trips(spark, data_dir)
    c = F.col
    order = F.struct(c("starttime"), c("stoptime").isNull().alias("n1"), c("stoptime"),
                     c("tripduration"), c("end_station_id").isNull().alias("n2"),
                     c("end_station_id"), *[c(x) for x in TRIP_COLUMNS])
    pairs = consecutive_pairs(t, "bikeid", order, F.to_date("starttime"),
                              ["start_station_id", "end_station_id", "starttime", "stoptime"],
                              collapse_copies=True)
    moved = pairs.where(c("prev.end_station_id").isNotNull()
                        & (c("prev.end_station_id") != c("cur.start_station_id")))
    return moved.select("bikeid", c("prev.end_station_id").alias("from_station"),
                        c("cur.start_station_id").alias("to_station"),
                        c("prev.stoptime").alias("left_at"), c("cur.starttime").alias("picked_at"))


def station_demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2018-12-01",
                            last_day: str = "2018-12-31") -> DataFrame:
    """Daily departures per station forecast for the days from ``cutoff`` to ``last_day``."""
    f = daily_forecast(trips(spark, data_dir), "start_station_id", "starttime", cutoff, last_day)
    return f.select(F.col("entity").alias("station_id"), "day",
                    F.col("predicted").alias("predicted_departures"))


# Expected-result SQL (DuckDB), brute force: every place against every station.
NEAREST_STATION_TO_PLACE_SQL = """
WITH locs AS (SELECT start_station_id, start_station_latitude AS la,
                     start_station_longitude AS lo, count(*) AS n FROM trips
              WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
                AND NOT (start_station_latitude = 0 AND start_station_longitude = 0)
              GROUP BY 1, 2, 3),
     st AS (SELECT start_station_id AS station_id, la, lo FROM (
        SELECT *, row_number() OVER (PARTITION BY start_station_id
                                     ORDER BY n DESC, la, lo) AS rn FROM locs) WHERE rn = 1),
     p AS (SELECT * FROM places WHERE lower(city) = 'port aldren'),
     d AS (SELECT p.place_id, st.station_id, 2 * 6371.0088 * asin(least(1, sqrt(
              pow(sin(radians(st.la - p.latitude) / 2), 2) + cos(radians(p.latitude))
              * cos(radians(st.la)) * pow(sin(radians(st.lo - p.longitude) / 2), 2))))
              AS distance_km FROM p, st)
SELECT place_id, station_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, station_id) AS rn
  FROM d) WHERE rn = 1"""
BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
     s AS (SELECT bikeid, start_station_id, end_station_id, starttime, stoptime,
                  lag(end_station_id) OVER w AS prev_end, lag(stoptime) OVER w AS prev_stop,
                  row_number() OVER w AS rn
           FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime NULLS LAST,
             tripduration, end_station_id NULLS LAST, tripduration, starttime NULLS FIRST,
             stoptime NULLS FIRST, start_station_id NULLS FIRST, start_station_name NULLS FIRST,
             start_station_latitude NULLS FIRST, start_station_longitude NULLS FIRST,
             end_station_id NULLS FIRST, end_station_name NULLS FIRST,
             end_station_latitude NULLS FIRST, end_station_longitude NULLS FIRST,
             bikeid NULLS FIRST, membership_type NULLS FIRST, usertype NULLS FIRST,
             birth_year NULLS FIRST, gender NULLS FIRST))
SELECT bikeid, prev_end AS from_station, start_station_id AS to_station,
       prev_stop AS left_at, starttime AS picked_at
FROM s WHERE rn > 1 AND prev_end IS NOT NULL AND prev_end <> start_station_id"""
