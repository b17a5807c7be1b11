"""Analytics operators against brute force: PageRank, nearest neighbours, forecasts and the
error bounds of the approximate aggregates."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkmart.operators.graph import pagerank
from sparkmart.operators.nearest import cells_to_search, nearest
from sparkmart.plans import analytics, trips


def _pagerank_numpy(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
            else:
                flow += r[i] / n
        r = (1 - damping) / n + damping * flow
    return dict(zip(nodes, r))


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_dense_power_iteration(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randint(0, 9), rnd.randint(0, 14), rnd.randint(1, 5)) for _ in range(40)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _pagerank_numpy(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_forecast_beats_seven_day_baseline(spark, sf001):
    t = trips.trips(spark, sf001)
    pred = analytics.station_demand_forecast(spark, sf001)
    actual = (t.where("starttime >= '2018-11-24'")
              .groupBy(F.col("start_station_id").alias("station_id"),
                       F.to_date("starttime").alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = pred.join(actual, ["station_id", "day"], "left").fillna(0, ["n"])
    week_before = actual.select("station_id", F.date_add("day", 7).alias("day"),
                                F.col("n").alias("prev"))
    scored = grid.join(week_before, ["station_id", "day"], "left").fillna(0, ["prev"])
    row = scored.agg(F.avg(F.abs(F.col("n") - F.col("predicted_departures"))).alias("model"),
                     F.avg(F.abs(F.col("n") - F.col("prev"))).alias("baseline"),
                     F.min("predicted_departures").alias("lo"), F.count("*").alias("rows")).first()
    stations = t.where("starttime < '2018-12-01'").select("start_station_id").distinct().count()
    assert row["rows"] == stations * 31
    assert row["lo"] >= 0
    assert row["model"] <= row["baseline"]


def test_quantiles_within_rank_error_and_observed(spark, sf001):
    est = {(r["month"], r["usertype"]): r for r in
           trips.duration_quantiles_approx(spark, sf001).collect()}
    t = trips.trips(spark, sf001).select(
        F.date_trunc("month", "starttime").cast("timestamp_ntz").alias("month"), "usertype",
        "tripduration")
    groups = {}
    for r in t.collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(est)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert est[key]["trips"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = est[key][col]
            assert v in values
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01


def test_distinct_bikes_within_five_percent(spark, sf001):
    est = {r["day"]: (r["trips"], r["bikes"]) for r in
           trips.distinct_bikes_approx(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in trips.trips(spark, sf001)
             .groupBy(F.to_date("starttime")).agg(F.count(F.lit(1)), F.countDistinct("bikeid"))
             .collect()}
    assert set(est) == set(exact)
    for day, (n, bikes) in exact.items():
        assert est[day][0] == n
        assert abs(est[day][1] - bikes) <= 0.05 * bikes


def test_credit_anomalies_against_exact_median(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from sparkmart.plans import usage

    hours = [dt.datetime(2018, 6, 1, h) for h in range(7)]
    credits = ["1", "1.2", "0.9", "1.1", "5", "1", "2.5"]
    rows = [(h, h + dt.timedelta(hours=1), 1, "WH", Decimal(c), Decimal(c), Decimal(0))
            for h, c in zip(hours, credits)]
    rows.append(rows[4])
    (spark.createDataFrame(rows, "start_time timestamp_ntz, end_time timestamp_ntz, "
                           "warehouse_id bigint, warehouse_name string, "
                           "credits_used decimal(38,9), credits_used_compute decimal(38,9), "
                           "credits_used_cloud_services decimal(38,9)")
     .write.parquet(f"{scratch}/warehouse_metering.parquet"))
    got = {(r["hour"].hour, r["median_credits"], round(r["ratio"], 9)) for r in
           usage.warehouse_credit_anomalies(spark, scratch).collect()}
    # Distinct hourly credits sorted: 0.9, 1, 1, 1.1, 1.2, 2.5, 5; the median is 1.1.
    assert got == {(4, Decimal("1.1"), round(5 / 1.1, 9)), (6, Decimal("1.1"), round(2.5 / 1.1, 9))}


def test_route_outliers_against_exact_medians(spark, scratch):
    import datetime as dt

    from sparkmart.plans import trips as trip_jobs
    from sparkmart.schemas import TRIPS_SCHEMA

    def trip(start, end, dur, minute):
        return (dur, dt.datetime(2018, 6, 1, 8, minute), None, start, "S", 40.7, -74.0, end,
                "E", 40.8, -73.9, 1, None, None, None, 1)

    rows = [trip(1, 2, d, i) for i, d in enumerate([100, 110, 90, 120, 5000, 105])]
    rows += [trip(3, 4, d, i) for i, d in enumerate([100, 9000, 100])]
    rows += [trip(5, None, 99999, 0)]
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(f"{scratch}/trips.parquet")
    got = [(r["start_station_id"], r["tripduration"], r["route_median"])
           for r in trip_jobs.route_duration_outliers(spark, scratch).collect()]
    # Route 1->2 durations sorted: 90, 100, 105, 110, 120, 5000; its lower median is 105.
    assert got == [(1, 5000, 105)]


def test_distant_places_search_few_cells(spark):
    rnd = random.Random(3)
    pts = spark.createDataFrame([(i, rnd.uniform(40.6, 40.9), rnd.uniform(-74.1, -73.8)) for i in range(800)],
                                "pid long, plat double, plon double")
    far = spark.createDataFrame([(i, 42.0 + i / 1000, -73.9) for i in range(50)],
                                "qid long, qlat double, qlon double")
    inside = [F.floor(pts[c] / 0.01).alias(k) for c, k in (("plat", "i"), ("plon", "j"))]
    met = cells_to_search(far, pts).join(pts.select(*inside), ["i", "j"]).count()
    assert 50 <= met < 50 * 800 * 0.1
