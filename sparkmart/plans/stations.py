"""Station planning: bikes to move, stations that run empty or full, use by weather, and
arrivals near points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.operators.nearest import within
from sparkmart.plans.common import trips
from sparkmart.plans.trips import (NETWORK_CITY, observed_weather, places_in_city, station_daily_flow,
                                   station_locations)
from sparkmart.session import read_table


def _stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning stock reports; rows that share (station_id, day) are copies."""
    return read_table(spark, data_dir, "station_stock").dropDuplicates(["station_id", "day"])


def station_day_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to bring in (above 0) or take out, per station and day, so that the next morning
    starts at the station's median opening stock.

    The day's closing stock is the opening stock and the day's net flow, kept between 0 and the
    number of docks.
    """
    stock = _stock(spark, data_dir)
    usual = stock.groupBy("station_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY bikes)").cast("bigint").alias("usual"))
    flow = station_daily_flow(spark, data_dir).select("station_id", "day", "net")
    opening, docks = F.col("bikes"), F.col("docks")
    joined = stock.join(flow, ["station_id", "day"], "left").join(usual, "station_id").withColumn(
        "net", F.coalesce("net", F.lit(0)))
    closing = F.when(opening.isNotNull(), F.least(docks, F.greatest(F.lit(0), opening + F.col("net"))))
    target = F.when(F.col("usual").isNotNull(), F.least("usual", docks))
    return joined.select("station_id", "day", opening.alias("opening"), "net", closing.alias("closing"),
                         target.alias("target"), (target - closing).alias("bikes_to_move"))


def station_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station first ran out of bikes or of free docks on a day, and its least and
    greatest stock.

    Changes are added up per instant before the running sum, which spans one station and day.
    """
    instant = lambda station, at: F.struct(
        F.col(station).alias("station_id"), F.to_date(at).alias("day"), F.col(at).alias("at"),
        F.lit(-1 if at == "starttime" else 1).cast("bigint").alias("change"), F.lit(None).cast("bigint").alias("docks"))
    moves = trips(spark, data_dir).select(F.inline(F.array(
        instant("start_station_id", "starttime"), instant("end_station_id", "stoptime"))))
    opening = _stock(spark, data_dir).where("bikes is not null").select(
        "station_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("bikes").alias("change"), "docks")
    steps = moves.where("station_id is not null and at is not null").union(opening).groupBy(
        "station_id", "day", "at").agg(F.sum("change").alias("change"), F.max("docks").alias("docks"))
    day = Window.partitionBy("station_id", "day")
    stock = steps.select("station_id", "day", "at", F.max("docks").over(day).alias("docks"),
                         F.sum("change").over(day.orderBy("at")).alias("stock")).where("docks is not null")
    return stock.groupBy("station_id", "day").agg(
        F.min(F.when(F.col("stock") <= 0, F.col("at"))).alias("empty_at"),
        F.min(F.when(F.col("stock") >= F.col("docks"), F.col("at"))).alias("full_at"),
        F.min("stock").alias("lowest"), F.max("stock").alias("highest"))


def station_utilisation_by_weather(spark: SparkSession, data_dir: str, city: str = NETWORK_CITY) -> DataFrame:
    """Daily departures of each station by temperature band (10 degrees) and precipitation band.

    Days without departures count from a station's first departure to its last.
    """
    rain = F.col("precip_in")
    weather = observed_weather(read_table(spark, data_dir, "weather_daily"), city).select(
        "day", (F.floor(F.col("temp_max_f") / 10) * 10).cast("int").alias("temp_band"),
        F.when(rain.isNull(), "unknown").when(rain <= 0, "none").when(rain < 0.25, "light")
        .otherwise("heavy").alias("precip_band"))
    daily = trips(spark, data_dir).groupBy(
        F.col("start_station_id").alias("station_id"), F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    active = daily.groupBy("station_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "station_id", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("bigint").alias("n"))
    days = daily.union(active).groupBy("station_id", "day").agg(F.sum("n").alias("n"))
    return days.join(weather, "day").groupBy("station_id", "temp_band", "precip_band").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("departures"),
        (F.sum("n") / F.count(F.lit(1))).alias("avg_departures"), F.max("n").alias("max_departures"))


def arrivals_near_places(spark: SparkSession, data_dir: str, radius_km: float = 0.3) -> DataFrame:
    """Per point of interest in the city, the stations within ``radius_km`` and the trips that
    end at them."""
    places = places_in_city(spark, data_dir)
    rides = trips(spark, data_dir)
    stations = station_locations(rides).select(
        F.col("station_id").alias("pid"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    arrivals = rides.where("end_station_id is not null").groupBy(
        F.col("end_station_id").alias("pid")).agg(F.count(F.lit(1)).alias("n"))
    near = within(places.select(F.col("place_id").alias("qid"), F.col("latitude").alias("lat"),
                                F.col("longitude").alias("lon")), stations, radius_km)
    counts = near.join(arrivals, "pid", "left").groupBy(F.col("qid").alias("place_id")).agg(
        F.count(F.lit(1)).alias("stations"), F.sum("n").alias("arrivals"))
    return places.join(counts, "place_id", "left").select(
        "place_id", "brand", "street_address", F.coalesce("stations", F.lit(0)).alias("stations"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


# Expected-result SQL (DuckDB).
STATION_DAY_REBALANCING_SQL = """
WITH s AS (SELECT DISTINCT * FROM station_stock),
     u AS (SELECT station_id, quantile_disc(bikes, 0.5) AS usual FROM s GROUP BY 1),
     f AS (SELECT station_id, day, sum(n) AS net FROM (
             SELECT start_station_id AS station_id, starttime::DATE AS day, -1 AS n FROM trips
             UNION ALL SELECT end_station_id, stoptime::DATE, 1 FROM trips) GROUP BY 1, 2),
     j AS (SELECT s.station_id, s.day, bikes, docks, usual, coalesce(net, 0)::BIGINT AS net
           FROM s JOIN u USING (station_id) LEFT JOIN f ON f.station_id = s.station_id AND f.day = s.day),
     c AS (SELECT *, CASE WHEN bikes + net < 0 THEN 0 WHEN bikes + net > docks THEN docks
                          ELSE bikes + net END AS closing,
                  CASE WHEN usual > docks THEN docks ELSE usual END AS target FROM j)
SELECT station_id, day, bikes AS opening, net, closing, target, target - closing AS bikes_to_move FROM c"""
STATION_STOCKOUTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM station_stock WHERE bikes IS NOT NULL),
     e AS (SELECT start_station_id AS station_id, starttime AS t, -1 AS n FROM trips
           UNION ALL SELECT end_station_id, stoptime, 1 FROM trips
           UNION ALL SELECT station_id, day::TIMESTAMP, bikes FROM s),
     r AS (SELECT station_id, t::DATE AS day, t,
                  sum(n) OVER (PARTITION BY station_id, t::DATE ORDER BY t) AS stock FROM e)
SELECT s.station_id, s.day, min(t) FILTER (WHERE stock <= 0) AS empty_at,
       min(t) FILTER (WHERE stock >= docks) AS full_at, min(stock) AS lowest, max(stock) AS highest
FROM s JOIN r ON r.station_id = s.station_id AND r.day = s.day GROUP BY 1, 2"""
STATION_UTILISATION_BY_WEATHER_SQL = """
WITH w AS (SELECT day, avg(temp_max_f) AS t, avg(precip_in) AS p FROM (
             SELECT DISTINCT * FROM weather_daily WHERE city_name = 'Port Aldren' AND issued_on IS NULL)
           GROUP BY 1),
     a AS (SELECT start_station_id AS station_id, min(starttime)::DATE AS lo, max(starttime)::DATE AS hi
           FROM trips GROUP BY 1),
     d AS (SELECT start_station_id AS station_id, starttime::DATE AS day, count(*) AS n FROM trips GROUP BY 1, 2),
     x AS (SELECT a.station_id, w.*, coalesce(n, 0) AS n FROM a JOIN w ON w.day BETWEEN lo AND hi
           LEFT JOIN d ON d.station_id = a.station_id AND d.day = w.day)
SELECT station_id, (floor(t / 10) * 10)::INT AS temp_band,
       CASE WHEN p IS NULL THEN 'unknown' WHEN p <= 0 THEN 'none' WHEN p < 0.25 THEN 'light'
            ELSE 'heavy' END AS precip_band,
       count(*) AS days, sum(n) AS departures, sum(n) / count(*) AS avg_departures, max(n) AS max_departures
FROM x GROUP BY 1, 2, 3"""
ARRIVALS_NEAR_PLACES_SQL = """
WITH locs AS (SELECT start_station_id AS station_id, start_station_latitude AS la,
                     start_station_longitude AS lo, count(*) AS n FROM trips
              WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
                AND NOT (start_station_latitude = 0 AND start_station_longitude = 0) GROUP BY 1, 2, 3),
     st AS (SELECT station_id, la, lo FROM locs QUALIFY row_number() OVER (
              PARTITION BY station_id ORDER BY n DESC, la, lo) = 1),
     arr AS (SELECT end_station_id AS station_id, count(*) AS n FROM trips GROUP BY 1),
     near AS (SELECT place_id, st.station_id, coalesce(n, 0) AS n FROM places p JOIN st ON
                2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(la - latitude) / 2), 2)
                + cos(radians(latitude)) * cos(radians(la)) * pow(sin(radians(lo - longitude) / 2), 2)))) <= 0.3
              LEFT JOIN arr ON arr.station_id = st.station_id)
SELECT p.place_id, brand, street_address, count(near.station_id) AS stations,
       coalesce(sum(near.n), 0)::BIGINT AS arrivals
FROM places p LEFT JOIN near ON near.place_id = p.place_id WHERE lower(city) = 'port aldren' GROUP BY 1, 2, 3"""
