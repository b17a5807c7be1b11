"""Reports over the trips table: lookups, counts, profiles, distances and quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import (PRIVILEGED_ROLES, closed_range, haversine_km,
                                 is_weekend, mask, mask_tagged, register_functions, rider_age,
                                 tag, trunc_ntz)
from sparkmart.functions.stats import mean_half_up
from sparkmart.plans.common import busiest_station, trips
from sparkmart.schemas import TRIP_COLUMNS, TRIPS_SCHEMA
from sparkmart.session import cut_lineage, read_table, run_dir

# The network's city as the weather and places tables write it.
NETWORK_CITY = "Port Aldren"


def trips_for_station(spark: SparkSession, data_dir: str, station_id=None) -> DataFrame:
    """Every trip that starts at one station (default: the busiest); repeats kept."""
    t = trips(spark, data_dir)
    if station_id is None:
        station_id = busiest_station(t)
    return t.where(F.col("start_station_id") == F.lit(station_id))


def destination_counts(spark: SparkSession, data_dir: str, station_id=None) -> DataFrame:
    """Trips from one station per destination id and name, busiest destination first."""
    return (trips_for_station(spark, data_dir, station_id)
            .groupBy("end_station_id", "end_station_name")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").desc(), F.col("end_station_id").asc_nulls_last(),
                     F.col("end_station_name").asc_nulls_last()))


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and total, mean and longest trip duration."""
    return trips(spark, data_dir).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tripduration").alias("total_duration"),
        F.avg("tripduration").alias("avg_duration"),
        F.max("tripduration").alias("max_duration"))


def distinct_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (start station id, name) pair with its trip count."""
    return (trips(spark, data_dir).groupBy("start_station_id", "start_station_name")
            .agg(F.count(F.lit(1)).alias("trips")))


def bucket_counts(df: DataFrame, ts: str, unit: str = "month", name: str = "trips") -> DataFrame:
    """Rows per time bucket, newest bucket first."""
    return (df.groupBy(trunc_ntz(unit, ts).alias(unit))
            .agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(unit).desc()))


def bucket_facts(df: DataFrame, ts: str, measure: str, unit: str = "month") -> DataFrame:
    """Per bucket: rows, total of ``measure`` and its exact mean rounded half up to 2 places."""
    return (df.groupBy(trunc_ntz(unit, ts).alias(unit))
            .agg(F.count(F.lit(1)).alias("number_of_rides"),
                 F.sum(measure).alias("total_duration"))
            .withColumn("avg_duration",
                        mean_half_up(F.col("total_duration"), F.col("number_of_rides"))))


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month, newest first."""
    return bucket_counts(trips(spark, data_dir), "starttime", "month", "trips")


def monthly_ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, total duration and two-place mean duration per calendar month."""
    return bucket_facts(trips(spark, data_dir), "starttime", "tripduration", "month")


def station_name_search(spark: SparkSession, data_dir: str, phrase: str = "park s &") -> DataFrame:
    """Distinct station names containing ``phrase`` (case ignored) with their coordinates."""
    needle = F.lower(F.lit(phrase))
    return (trips(spark, data_dir)
            .where(F.lower("start_station_name").contains(needle))
            .select("start_station_name", "start_station_latitude", "start_station_longitude")
            .distinct())


def preview_trips(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` rows of the trips table."""
    return trips(spark, data_dir).limit(n)


def rider_ages(spark: SparkSession, data_dir: str, now="2027-01-10 00:00:00") -> DataFrame:
    """Each trip's birth year and the rider's age in the year of ``now``."""
    return trips(spark, data_dir).select(
        "birth_year", rider_age("birth_year", now).alias("age"))


def weekend_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's start time flagged as a weekend ride (NULL start gives false)."""
    return trips(spark, data_dir).select("starttime",
                                         is_weekend("starttime").alias("weekend_ride"))


def register_trip_functions(spark: SparkSession, data_dir: str,
                            view: str = "trips") -> DataFrame:
    """Register the rider-age and weekend-ride SQL functions and query trips with them."""
    register_functions(spark)
    trips(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT starttime, birth_year, rider_age(birth_year) AS age, "
        f"weekend_ride(starttime) AS weekend_ride FROM {view}")


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct trip row."""
    return trips(spark, data_dir).distinct()


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day.

    One scan: each trip emits a departure and, when docked, an arrival, and a single grouped
    aggregate (partial counts map-side) adds them up.
    """
    t = trips(spark, data_dir)
    events = F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.to_date("starttime").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.when(F.col("end_station_id").isNotNull() & F.col("stoptime").isNotNull(),
               F.struct(F.col("end_station_id").alias("station_id"),
                        F.to_date("stoptime").alias("day"),
                        F.lit(0).alias("dep"), F.lit(1).alias("arr"))))
    flows = (t.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
             .select("e.*")
             .groupBy("station_id", "day")
             .agg(F.sum("dep").cast("bigint").alias("departures"),
                  F.sum("arr").cast("bigint").alias("arrivals")))
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station, weekday name and hour of day."""
    return (trips(spark, data_dir)
            .groupBy("start_station_id", F.dayname("starttime").alias("weekday"),
                     F.hour("starttime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures")))


def top_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most travelled (start, end) station pairs, ranked.

    The pair counts are aggregated with map-side partial counts; the top ``n`` is taken
    with a bounded per-partition heap (TakeOrderedAndProject), so only ``n`` rows per
    partition reach the final ranking.
    """
    order = [F.col("trips").desc(), F.col("start_station_id").asc(),
             F.col("end_station_id").asc()]
    top = (trips(spark, data_dir).where(F.col("end_station_id").isNotNull())
           .groupBy("start_station_id", "end_station_id")
           .agg(F.count(F.lit(1)).alias("trips"))
           .orderBy(*order).limit(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "start_station_id", "end_station_id",
                         "trips")


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between a trip's stations and its mean speed."""
    t = trips(spark, data_dir).where(
        F.col("end_station_latitude").isNotNull() & F.col("end_station_longitude").isNotNull()
        & ~F.coalesce((F.col("start_station_latitude") == 0)
                      & (F.col("start_station_longitude") == 0), F.lit(False)))
    dist = haversine_km("start_station_latitude", "start_station_longitude",
                        "end_station_latitude", "end_station_longitude")
    return t.select(
        "starttime", "bikeid", "start_station_id", "end_station_id",
        dist.alias("distance_km"),
        F.when(F.col("tripduration") > 0,
               dist / (F.col("tripduration") / F.lit(3600.0))).alias("speed_kmh"))


def duration_quantiles_approx(spark: SparkSession, data_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per month and user type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built map-side, so a
    large group never has to be sorted in one task. Its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    g = (trips(spark, data_dir)
         .groupBy(trunc_ntz("month", "starttime").alias("month"), "usertype")
         .agg(F.count(F.lit(1)).alias("trips"), q.alias("q")))
    return g.select("month", "usertype", "trips",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def distinct_bikes_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Trips per day and the distinct bikes ridden, estimated with a HyperLogLog sketch.

    The sketch is built map-side in a buffer of ``2 ** lg_k`` registers for each day.
    """
    return (trips(spark, data_dir).groupBy(F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("bikeid", F.lit(lg_k))).alias("bikes")))


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riding seconds per bike and day."""
    return (trips(spark, data_dir).groupBy("bikeid", F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("tripduration").alias("ride_seconds")))


def _usable_coordinates() -> Column:
    c = F.col
    return (c("start_station_latitude").isNotNull() & c("start_station_longitude").isNotNull()
            & ~((c("start_station_latitude") == 0) & (c("start_station_longitude") == 0)))


def _best_location(counts: DataFrame) -> DataFrame:
    """Most frequent coordinate pair per station from (station, lat, lon, n) counts."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("start_station_latitude").alias("lat"),
                          F.col("start_station_longitude").alias("lon")))
    return (counts.groupBy(F.col("start_station_id").alias("station_id")).agg(best.alias("b"))
            .select("station_id", F.col("b.lat").alias("latitude"),
                    F.col("b.lon").alias("longitude")))


def station_locations(trips_df: DataFrame) -> DataFrame:
    """Each start station's most frequent coordinate pair, ignoring (0, 0).

    Ties go to the smaller latitude, then longitude. Two grouped aggregates; the second runs
    over (station, coordinate) counts, which are tiny next to the trips.
    """
    pairs = (trips_df.where(_usable_coordinates())
             .groupBy("start_station_id", "start_station_latitude", "start_station_longitude")
             .agg(F.count(F.lit(1)).alias("n")))
    return _best_location(pairs)


def station_catalog_of(trips_df: DataFrame) -> DataFrame:
    """Station dimension from the start side of trips.

    Trips are read once, into counts per (station, name, coordinates) with their first and
    last start. Those counts are a few rows per station; they are checkpointed to the shared
    folder, and the name, location and period of each station are small aggregates of them.
    """
    base = cut_lineage(
        trips_df.groupBy("start_station_id", "start_station_name", "start_station_latitude",
                         "start_station_longitude")
        .agg(F.count(F.lit(1)).alias("n"), F.min("starttime").alias("first"),
             F.max("starttime").alias("last")))
    by_name = (base.groupBy("start_station_id", "start_station_name")
               .agg(F.sum("n").alias("n"), F.min("first").alias("first"),
                    F.max("last").alias("last")))
    best_name = F.min(F.when(F.col("start_station_name").isNotNull(),
                             F.struct((-F.col("n")).alias("neg"),
                                      F.col("start_station_name").alias("name"))))
    names = (by_name.groupBy(F.col("start_station_id").alias("station_id"))
             .agg(best_name["name"].alias("station_name"),
                  F.count("start_station_name").alias("names_seen"),
                  F.min("first").alias("first_trip"), F.max("last").alias("last_trip"),
                  F.sum("n").alias("trips")))
    coords = (base.where(_usable_coordinates())
              .groupBy("start_station_id", "start_station_latitude", "start_station_longitude")
              .agg(F.sum("n").alias("n")))
    return (names.join(_best_location(coords), "station_id", "left")
            .select("station_id", "station_name", "latitude", "longitude", "names_seen",
                    "first_trip", "last_trip", "trips"))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical name and location per station, with names seen and active period."""
    return station_catalog_of(trips(spark, data_dir))


PII_COLUMNS = ("birth_year", "gender")


def mask_pii_by_role(spark: SparkSession, data_dir: str, role: str = "DEVELOPER") -> DataFrame:
    """Trips with birth year and gender shown as 0 unless the role is privileged."""
    return mask(trips(spark, data_dir), PII_COLUMNS, role, PRIVILEGED_ROLES)


def mask_pii_by_tag(spark: SparkSession, data_dir: str, role: str = "DEVELOPER",
                    tags: dict | None = None) -> DataFrame:
    """Trips with every column tagged ``security_level`` masked unless the role is privileged.

    ``tags`` maps column to (key, value); the policy binds to the key whatever its value.
    """
    tags = tags or {c: ("security_level", "pii") for c in PII_COLUMNS}
    t = trips(spark, data_dir)
    for column, (key, value) in tags.items():
        t = tag(t, column, key, value)
    return mask_tagged(t, {"security_level": PRIVILEGED_ROLES}, role)


def _seconds_between(start, stop):
    return F.timestamp_diff("MICROSECOND", start, stop) / F.lit(1_000_000.0)


# Data-quality rules for trips, as (name, failing condition).
def quality_rules() -> list[tuple[str, object]]:
    c = F.col
    return [
        ("null_stoptime", c("stoptime").isNull()),
        ("null_end_station", c("end_station_id").isNull()),
        ("stop_before_start", c("stoptime") < c("starttime")),
        ("duration_mismatch", c("stoptime").isNotNull() & (F.abs(
            _seconds_between(c("starttime"), c("stoptime")) - c("tripduration")) >= 1)),
        ("zero_coordinates", (c("start_station_latitude") == 0)
         & (c("start_station_longitude") == 0)),
        ("birth_year_out_of_range", c("birth_year").isNotNull()
         & ((c("birth_year") < 1920) | (c("birth_year") > 2018))),
        ("null_birth_year", c("birth_year").isNull()),
        ("null_usertype", c("usertype").isNull()),
        ("untrimmed_station_name", c("start_station_name") != F.trim(c("start_station_name"))),
    ]


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check, with the table's row count.

    One shuffle: rows are first grouped on all 16 columns (copies collapse map-side), then
    every check is a count weighted by the copies of each distinct row.
    """
    distinct = trips(spark, data_dir).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_row")]
    names = ["duplicate_row"]
    for name, cond in quality_rules():
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(name))
        names.append(name)
    wide = distinct.agg(*aggs)
    stack = "stack({}, {}) as (check, failing_rows)".format(
        len(names), ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names))
    return wide.select(F.expr(stack), F.coalesce(F.col("total_rows"), F.lit(0))
                       .cast("bigint").alias("total_rows"))


# Rules that make a trip invalid for the clean table.
def invalid_rules() -> list[tuple[str, object]]:
    keep = {"null_stoptime", "null_end_station", "stop_before_start", "zero_coordinates",
            "birth_year_out_of_range"}
    return [(n, c) for n, c in quality_rules() if n in keep]


def split_invalid(trips_df: DataFrame) -> DataFrame:
    """Trips with ``reasons``: the invalid rules each row breaks (empty when valid)."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in invalid_rules()])
    return trips_df.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str,
                             target: str | None = None) -> DataFrame:
    """Write valid trips to a clean table and invalid ones, with reasons, to a quarantine.

    Both tables come out of one scan and one write, as two partitions of a single output
    (``valid=true`` is the clean table, ``valid=false`` the quarantine).
    """
    target = target or run_dir(spark, "trip_quarantine")
    tagged = split_invalid(trips(spark, data_dir)).withColumn(
        "valid", F.size("reasons") == 0)
    tagged.write.mode("errorifexists").partitionBy("valid").parquet(target)
    return _tagged_trips(spark, target).where("valid").select(*TRIP_COLUMNS)


def _tagged_trips(spark: SparkSession, target: str) -> DataFrame:
    """Both partitions; the declared layout holds where one or both have no rows."""
    schema = T.StructType([*TRIPS_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("valid", T.BooleanType())])
    return spark.read.schema(schema).parquet(target)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows written by ``quarantine_invalid_trips``."""
    return _tagged_trips(spark, target).where("not valid").drop("valid")


def observed_weather(weather: DataFrame, city: str = NETWORK_CITY) -> DataFrame:
    """One observation per day for ``city`` (matched exactly): exact copies count once, and
    a day reported with differing values takes the mean of each measure."""
    return (weather.where((F.col("city_name") == F.lit(city)) & F.col("issued_on").isNull())
            .distinct()
            .groupBy("day")
            .agg(F.avg("temp_max_f").alias("temp_max_f"), F.avg("temp_min_f").alias("temp_min_f"),
                 F.avg("precip_in").alias("precip_in")))


def rides_by_weather(spark: SparkSession, data_dir: str, city: str = NETWORK_CITY) -> DataFrame:
    """Daily trip count and mean duration beside that day's observed weather."""
    days = (trips(spark, data_dir).groupBy(F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("avg_duration")))
    weather = observed_weather(read_table(spark, data_dir, "weather_daily"), city)
    return days.join(weather, "day", "left").select(
        "day", "trips", "avg_duration", "temp_max_f", "temp_min_f", "precip_in")


def places_in_city(spark: SparkSession, data_dir: str, city: str = NETWORK_CITY) -> DataFrame:
    """Points of interest whose city equals ``city`` ignoring case (spaces count)."""
    return (read_table(spark, data_dir, "places")
            .where(F.lower("city") == F.lower(F.lit(city))))


def weather_for_city(spark: SparkSession, data_dir: str, city: str = NETWORK_CITY) -> DataFrame:
    """Observed and forecast weather rows for ``city``, matched exactly."""
    return read_table(spark, data_dir, "weather_daily").where(F.col("city_name") == F.lit(city))


def unload_window(trips_df: DataFrame, lo="2018-05-01", hi="2018-05-30") -> DataFrame:
    """Trips with ``lo <= starttime <= hi``, the bounds read as midnight timestamps."""
    return trips_df.where(closed_range("starttime", lo, hi))


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return with their default parameters; the test suite compares each job with it.
BUSIEST_STATION_SQL = ("(SELECT start_station_id FROM trips GROUP BY 1 "
                       "ORDER BY count(*) DESC, 1 LIMIT 1)")
TRIPS_FOR_STATION_SQL = f"SELECT * FROM trips WHERE start_station_id = {BUSIEST_STATION_SQL}"
DESTINATION_COUNTS_SQL = f"""
SELECT end_station_id, end_station_name, count(*) AS trips
FROM trips WHERE start_station_id = {BUSIEST_STATION_SQL} GROUP BY 1, 2"""
TRIP_TOTALS_SQL = """
SELECT count(*) AS trips, CAST(sum(tripduration) AS BIGINT) AS total_duration,
       avg(tripduration) AS avg_duration, max(tripduration) AS max_duration FROM trips"""
DISTINCT_STATION_NAMES_SQL = """
SELECT start_station_id, start_station_name, count(*) AS trips FROM trips GROUP BY 1, 2"""
MONTHLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('month', starttime) AS month, count(*) AS trips FROM trips GROUP BY 1"""
MONTHLY_RIDE_FACTS_SQL = """
SELECT date_trunc('month', starttime) AS month, count(*) AS number_of_rides,
       CAST(sum(tripduration) AS BIGINT) AS total_duration,
       CAST(CAST((sum(tripduration)::HUGEINT * 200 + count(*)) // (2 * count(*))
                 AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS avg_duration
FROM trips GROUP BY 1"""
STATION_NAME_SEARCH_SQL = """
SELECT DISTINCT start_station_name, start_station_latitude, start_station_longitude
FROM trips WHERE contains(lower(start_station_name), lower('park s &'))"""
RIDER_AGE_SQL = "SELECT birth_year, 2027 - birth_year AS age FROM trips"
WEEKEND_RIDES_SQL = """
SELECT starttime, coalesce(dayofweek(starttime) IN (0, 6), false) AS weekend_ride FROM trips"""
DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"
STATION_DAILY_FLOW_SQL = """
WITH d AS (SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day,
                  count(*) AS departures FROM trips GROUP BY 1, 2),
     a AS (SELECT end_station_id AS station_id, CAST(stoptime AS DATE) AS day,
                  count(*) AS arrivals FROM trips
           WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.day, a.day) AS day,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net
FROM d FULL OUTER JOIN a ON d.station_id = a.station_id AND d.day = a.day"""
STATION_HOURLY_PROFILE_SQL = """
SELECT start_station_id, strftime(starttime, '%a') AS weekday,
       CAST(hour(starttime) AS INTEGER) AS hour, count(*) AS departures
FROM trips GROUP BY 1, 2, 3"""
TOP_ROUTES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, start_station_id, end_station_id, trips FROM (
  SELECT row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS rank, *
  FROM (SELECT start_station_id, end_station_id, count(*) AS trips FROM trips
        WHERE end_station_id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 20"""
HAVERSINE_SQL = """2 * 6371.0088 * asin(least(1, sqrt(
  pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""
TRIP_DISTANCE_SPEED_SQL = """
SELECT starttime, bikeid, start_station_id, end_station_id, {d} AS distance_km,
       CASE WHEN tripduration > 0 THEN {d} / (tripduration / 3600.0) END AS speed_kmh
FROM trips
WHERE end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
  AND NOT coalesce(start_station_latitude = 0 AND start_station_longitude = 0, false)
""".format(d=HAVERSINE_SQL.format(lat1="start_station_latitude", lon1="start_station_longitude",
                                  lat2="end_station_latitude", lon2="end_station_longitude"))
BIKE_UTILIZATION_SQL = """
SELECT bikeid, CAST(starttime AS DATE) AS day, count(*) AS trips,
       CAST(sum(tripduration) AS BIGINT) AS ride_seconds FROM trips GROUP BY 1, 2"""
STATION_CATALOG_SQL = """
WITH names AS (SELECT start_station_id, start_station_name, count(*) AS n FROM trips
               WHERE start_station_name IS NOT NULL GROUP BY 1, 2),
     best_name AS (SELECT start_station_id, start_station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY start_station_id
                                     ORDER BY n DESC, start_station_name) AS rn FROM names)
        WHERE rn = 1),
     locs AS (SELECT start_station_id, start_station_latitude AS la,
                     start_station_longitude AS lo, count(*) AS n FROM trips
              WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
                AND NOT (start_station_latitude = 0 AND start_station_longitude = 0)
              GROUP BY 1, 2, 3),
     best_loc AS (SELECT start_station_id, la, lo FROM (
        SELECT *, row_number() OVER (PARTITION BY start_station_id
                                     ORDER BY n DESC, la, lo) AS rn FROM locs) WHERE rn = 1),
     base AS (SELECT start_station_id, count(DISTINCT start_station_name) AS names_seen,
                     min(starttime) AS first_trip, max(starttime) AS last_trip,
                     count(*) AS trips FROM trips GROUP BY 1)
SELECT b.start_station_id AS station_id, n.start_station_name AS station_name,
       l.la AS latitude, l.lo AS longitude, b.names_seen, b.first_trip, b.last_trip, b.trips
FROM base b LEFT JOIN best_name n USING (start_station_id)
LEFT JOIN best_loc l USING (start_station_id)"""
MASK_PII_SQL = "SELECT * REPLACE (0 AS birth_year, 0 AS gender) FROM trips"
TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM trips), n AS (SELECT count(*) AS total FROM t)
SELECT c AS "check", CAST(f AS BIGINT) AS failing_rows, (SELECT total FROM n) AS total_rows
FROM (
  SELECT 'duplicate_row' AS c, (SELECT total FROM n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS f
  UNION ALL SELECT 'null_stoptime', count(*) FILTER (WHERE stoptime IS NULL) FROM t
  UNION ALL SELECT 'null_end_station', count(*) FILTER (WHERE end_station_id IS NULL) FROM t
  UNION ALL SELECT 'stop_before_start', count(*) FILTER (WHERE stoptime < starttime) FROM t
  UNION ALL SELECT 'duration_mismatch', count(*) FILTER (WHERE stoptime IS NOT NULL AND
      abs(epoch_us(stoptime) - epoch_us(starttime) - tripduration * 1000000) >= 1000000) FROM t
  UNION ALL SELECT 'zero_coordinates', count(*) FILTER (
      WHERE start_station_latitude = 0 AND start_station_longitude = 0) FROM t
  UNION ALL SELECT 'birth_year_out_of_range', count(*) FILTER (
      WHERE birth_year IS NOT NULL AND (birth_year < 1920 OR birth_year > 2018)) FROM t
  UNION ALL SELECT 'null_birth_year', count(*) FILTER (WHERE birth_year IS NULL) FROM t
  UNION ALL SELECT 'null_usertype', count(*) FILTER (WHERE usertype IS NULL) FROM t
  UNION ALL SELECT 'untrimmed_station_name', count(*) FILTER (
      WHERE start_station_name <> trim(start_station_name, ' ')) FROM t)"""
QUARANTINE_INVALID_TRIPS_SQL = """
SELECT * FROM trips WHERE NOT (
  stoptime IS NULL OR end_station_id IS NULL OR coalesce(stoptime < starttime, false)
  OR coalesce(start_station_latitude = 0 AND start_station_longitude = 0, false)
  OR coalesce(birth_year < 1920 OR birth_year > 2018, false))"""
RIDES_BY_WEATHER_SQL = """
WITH d AS (SELECT CAST(starttime AS DATE) AS day, count(*) AS trips,
                  avg(tripduration) AS avg_duration FROM trips GROUP BY 1),
     w AS (SELECT day, avg(temp_max_f) AS temp_max_f, avg(temp_min_f) AS temp_min_f,
                  avg(precip_in) AS precip_in
           FROM (SELECT DISTINCT * FROM weather_daily
                 WHERE city_name = 'Port Aldren' AND issued_on IS NULL) GROUP BY 1)
SELECT d.day, d.trips, d.avg_duration, w.temp_max_f, w.temp_min_f, w.precip_in
FROM d LEFT JOIN w ON w.day = d.day"""
PLACES_IN_CITY_SQL = "SELECT * FROM places WHERE lower(city) = 'port aldren'"
WEATHER_FOR_CITY_SQL = "SELECT * FROM weather_daily WHERE city_name = 'Port Aldren'"


def route_duration_outliers(spark: SparkSession, data_dir: str, factor: float = 10.0,
                            min_trips: int = 5, accuracy: int = 10000) -> DataFrame:
    """Trips lasting more than ``factor`` times their route's median duration, on routes with
    at least ``min_trips`` trips: bikes kept out, lost or docked late.

    Route medians are mergeable approximate quantiles built map-side (one row per route). Only
    trips longer than ``factor`` times the least median can be outliers of any route, so only
    those few meet the medians in a join.
    """
    t = trips(spark, data_dir).where(F.col("end_station_id").isNotNull())
    routes = (t.groupBy("start_station_id", "end_station_id")
              .agg(F.count(F.lit(1)).alias("route_trips"),
                   F.percentile_approx("tripduration", 0.5, accuracy).alias("route_median"))
              .where(F.col("route_trips") >= min_trips))
    routes = cut_lineage(routes)
    least = routes.agg(F.min("route_median")).first()[0]
    long = t.where(F.col("tripduration") > F.lit(least).cast("double") * F.lit(factor))
    j = long.join(routes, ["start_station_id", "end_station_id"])
    return (j.where(F.col("tripduration") > F.col("route_median") * F.lit(factor))
            .select("starttime", "bikeid", "start_station_id", "end_station_id", "tripduration",
                    F.col("route_median").cast("bigint").alias("route_median"),
                    (F.col("tripduration") / F.col("route_median")).alias("ratio")))
