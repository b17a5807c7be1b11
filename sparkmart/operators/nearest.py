"""Nearest neighbours and neighbours within a radius, between two sets of places on the globe.

Points are keyed by latitude/longitude grid cells, so that no step pairs every point with every
other. The nearest-neighbour search goes from coarse to fine cells: at each level a query keeps
only the cells that can hold a point closer than the closest one known so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.geo import EARTH_RADIUS_KM, haversine_km
from sparkmart.session import cut_lineage

#: Finest cell in degrees; each coarser level has cells four times as wide.
FINEST = 0.01
#: Number of levels. Cells of the coarsest, 10.24 degrees wide, number 700 at most.
LEVELS = 6


def _cell(degrees: Column, level: int) -> Column:
    """Index of the cell of ``level`` (0 is the finest) that holds a coordinate."""
    return F.shiftright(F.floor(degrees / F.lit(FINEST)).cast("bigint"), 2 * level)


def _least_distance(box: str) -> Column:
    """A distance in km that no point of the bounding box in column ``box`` is nearer than."""
    lat, lon = F.col("qlat"), F.col("qlon")
    south, north, west, east = (F.col(f"{box}.{c}") for c in ("south", "north", "west", "east"))
    off_lat = F.greatest(F.lit(0.0), south - lat, lat - north)
    to_west, to_east = F.abs(lon - west), F.abs(lon - east)
    off_lon = F.when((lon >= west) & (lon <= east), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(to_west, to_east, F.lit(360.0) - to_west, F.lit(360.0) - to_east)))
    narrow = F.least(F.cos(F.radians(south)), F.cos(F.radians(north)))
    h = F.pow(F.sin(F.radians(off_lat) / 2), 2) + F.cos(F.radians(lat)) * F.greatest(
        F.lit(0.0), narrow) * F.pow(F.sin(F.radians(off_lon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _boxes(points: DataFrame, level: int) -> DataFrame:
    """The cells of a level that hold points: their bounding box and one of their points."""
    return points.groupBy(_cell(F.col("plat"), level).alias("i"), _cell(F.col("plon"), level).alias("j")).agg(
        F.struct(F.min("plat").alias("south"), F.max("plat").alias("north"),
                 F.min("plon").alias("west"), F.max("plon").alias("east"),
                 F.min(F.struct("plat", "plon")).alias("one")).alias("box"))


def _promising(met: DataFrame) -> DataFrame:
    """The cells that can still hold a query's nearest point, from its cells with ``box``."""
    known = F.min(haversine_km("qlat", "qlon", "box.one.plat", "box.one.plon")).over(
        Window.partitionBy("qid", "qlat", "qlon"))
    # the margin covers rounding of equal distances
    return met.withColumn("known", known).where(_least_distance("box") <= F.col("known") + 1e-6).select(
        "qid", "qlat", "qlon", "i", "j")


def cells_to_search(q: DataFrame, p: DataFrame) -> DataFrame:
    """The finest cells ``(i, j)`` that may hold the nearest of ``p`` (pid, plat, plon) to each
    of ``q`` (qid, qlat, qlon)."""
    top = _boxes(p, LEVELS - 1)
    cells = F.array(*[F.struct(*[F.lit(int(r[c])).cast("bigint").alias(c) for c in "ij"])
                      for r in top.select("i", "j").collect()]).cast("array<struct<i:bigint,j:bigint>>")
    found = _promising(q.select("*", F.inline(cells)).join(top, ["i", "j"]))
    for level in reversed(range(LEVELS - 1)):
        inner = _boxes(p, level).select(F.col("i").alias("ci"), F.col("j").alias("cj"), "box",
                                        F.shiftright("i", 2).alias("i"), F.shiftright("j", 2).alias("j"))
        found = _promising(found.join(inner, ["i", "j"]).select(
            "qid", "qlat", "qlon", F.col("ci").alias("i"), F.col("cj").alias("j"), "box"))
    return found


def nearest(queries: DataFrame, points: DataFrame, qid: str = "qid", pid: str = "pid",
            lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each query row, the nearest point by haversine distance; ties to the least id.

    ``queries`` has (qid, lat, lon), ``points`` (pid, lat, lon). Returns (qid, pid,
    distance_km). Queries without a position get no row, and none does if no point has one.
    """
    q = queries.select(F.col(qid).alias("qid"), F.col(lat).cast("double").alias("qlat"),
                       F.col(lon).cast("double").alias("qlon")).where("qlat is not null and qlon is not null")
    p = cut_lineage(points.select(F.col(pid).alias("pid"), F.col(lat).cast("double").alias("plat"),
                                  F.col(lon).cast("double").alias("plon"))
                    .where("plat is not null and plon is not null"))
    keyed = p.select("*", _cell(F.col("plat"), 0).alias("i"), _cell(F.col("plon"), 0).alias("j"))
    best = F.min(F.struct(haversine_km("qlat", "qlon", "plat", "plon").alias("d"), "pid"))
    return cells_to_search(q, p).join(keyed, ["i", "j"]).groupBy("qid", "qlat", "qlon").agg(best.alias("b")).select(
        "qid", F.col("b.pid").alias("pid"), F.col("b.d").alias("distance_km"))


def within(queries: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Pairs ``(qid, pid)`` at most ``radius_km`` apart, from (qid, lat, lon) and (pid, lat, lon).

    Each query looks up the cells that its circle touches. Cells are as high as the radius and
    divide the parallels evenly, so circles across the 180th meridian wrap around.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-12
    around = max(1, math.floor(360 / reach))
    wide = 360 / around
    row = lambda x: F.floor(x / F.lit(reach)).cast("bigint")
    column = lambda x: F.floor((x + 180) / F.lit(wide)).cast("bigint")
    lat, lon = F.col("qlat"), F.col("qlon")
    q = queries.select("qid", F.col("lat").alias("qlat"), F.col("lon").alias("qlon")).where(
        "qlat is not null and qlon is not null")
    # half the circle's width in longitude; a circle that holds a pole spans all of them
    ratio = F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat))
    half = F.when((F.abs(lat) + reach < 90) & (ratio < 1), F.degrees(F.asin(ratio)) + 1e-9).otherwise(180.0)
    touched = q.select("*", F.explode(F.sequence(row(lat - reach), row(lat + reach))).alias("i"), half.alias("half"))
    touched = touched.select("qid", "qlat", "qlon", "i", F.explode(F.array_distinct(F.transform(
        F.sequence(column(lon - F.col("half")), column(lon + F.col("half"))),
        lambda j: F.pmod(j, F.lit(around))))).alias("j"))
    keyed = points.select("pid", F.col("lat").alias("plat"), F.col("lon").alias("plon"),
                          row(F.col("lat")).alias("i"), F.pmod(column(F.col("lon")), F.lit(around)).alias("j"))
    return touched.join(keyed, ["i", "j"]).where(
        haversine_km("qlat", "qlon", "plat", "plon") <= radius_km).select("qid", "pid")
