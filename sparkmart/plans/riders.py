"""Where the fleet is, and ride statistics that single out no small group of riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import ntz, trunc_ntz
from sparkmart.plans.common import trips


def fleet_positions(spark: SparkSession, data_dir: str, ts="2018-10-01 00:00:00") -> DataFrame:
    """Each bike at ``ts``: riding, docked or missing, where it was last seen and since when.

    Its last trip started by then decides. Of trips started at once, the later or unknown end counts.
    """
    known = trips(spark, data_dir).where(F.col("starttime") <= ntz(ts))
    order = [f(c) for c in ("stoptime", "end_station_id", "start_station_id")
             for f in (lambda c: F.col(c).isNull().alias(f"no_{c}"), F.col)]
    last = known.groupBy("bikeid").agg(F.max(F.struct("starttime", *order)).alias("t")).select("bikeid", "t.*")
    docked = (F.col("stoptime") <= ntz(ts)) & F.col("end_station_id").isNotNull()
    return last.select(
        "bikeid", F.when(F.col("stoptime") > ntz(ts), "riding").when(docked, "docked").otherwise("missing").alias("status"),
        F.when(docked, F.col("end_station_id")).otherwise(F.col("start_station_id")).alias("station_id"),
        F.when(docked, F.col("stoptime")).otherwise(F.col("starttime")).alias("since"))


def rider_statistics_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Trips and mean duration by station, month, riders' years of birth and gender, in groups of at
    least ``k`` trips.

    Trips in smaller groups are counted by decade of birth instead, then with both details masked
    as 0, and left out if even those groups are too small. The steps work on counts of the finest
    groups, so trips are read and shuffled once.
    """
    place, born = ["start_station_id", "month"], F.col("birth_year")
    finest = trips(spark, data_dir).distinct().groupBy(
        "start_station_id", trunc_ntz("month", "starttime").alias("month"), "birth_year", "gender").agg(
        F.count("*").alias("n"), F.sum("tripduration").alias("total"))
    decade = F.floor(born / 10) * 10
    small = finest.withColumn("decade", decade.cast("bigint")).withColumn("few", F.col("n") < k)
    by_decade = F.sum("n").over(Window.partitionBy(*place, "decade", "gender", "few"))
    step = F.when(~F.col("few"), 1).when(by_decade >= k, 2).otherwise(3)
    first, second = F.col("step") == 1, F.col("step") == 2
    return small.withColumn("step", step).groupBy(
        *place, "step", F.when(first, born).when(second, F.col("decade")).otherwise(0).alias("born_from"),
        F.when(first, born).when(second, F.col("decade") + 9).otherwise(0).alias("born_to"),
        F.when(first | second, F.col("gender")).otherwise(0).alias("gender")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).where(F.col("n") >= k).groupBy(
        *place, "born_from", "born_to", "gender").agg(
        F.sum("n").alias("trips"), (F.sum("total") / F.sum("n")).alias("avg_duration"))


# Expected-result SQL (DuckDB).
FLEET_POSITIONS_SQL = """
WITH t AS (SELECT * FROM trips WHERE starttime <= TIMESTAMP '2018-10-01'
           QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY starttime DESC, stoptime DESC NULLS FIRST,
                   end_station_id DESC NULLS FIRST, start_station_id DESC NULLS FIRST) = 1),
     s AS (SELECT *, CASE WHEN stoptime > TIMESTAMP '2018-10-01' THEN 'riding'
                          WHEN stoptime IS NOT NULL AND end_station_id IS NOT NULL THEN 'docked'
                          ELSE 'missing' END AS status FROM t)
SELECT bikeid, status, CASE status WHEN 'docked' THEN end_station_id ELSE start_station_id END AS station_id,
       CASE status WHEN 'docked' THEN stoptime ELSE starttime END AS since
FROM s"""
RIDER_STATISTICS_RELEASE_SQL = """
WITH t AS (SELECT start_station_id AS s, date_trunc('month', starttime) AS m, birth_year AS b, gender AS g, tripduration AS d
           FROM (SELECT DISTINCT * FROM trips)),
     a AS (SELECT *, count(*) OVER (PARTITION BY s, m, b, g) AS n FROM t),
     b AS (SELECT s, m, CAST(floor(b / 10) * 10 AS BIGINT) AS b, g, d,
                  count(*) OVER (PARTITION BY s, m, floor(b / 10), g) AS n FROM a WHERE n < 5),
     c AS (SELECT s, m, d, count(*) OVER (PARTITION BY s, m) AS n FROM b WHERE n < 5),
     r AS (SELECT s, m, b AS f, b AS u, g, d FROM a WHERE n >= 5
           UNION ALL SELECT s, m, b, b + 9, g, d FROM b WHERE n >= 5
           UNION ALL SELECT s, m, 0, 0, 0, d FROM c WHERE n >= 5)
SELECT s AS start_station_id, m AS month, f AS born_from, u AS born_to, g AS gender,
       count(*) AS trips, avg(d) AS avg_duration
FROM r GROUP BY ALL"""
