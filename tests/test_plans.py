"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python runs."""

from __future__ import annotations

import contextlib
import io

from sparkmart.plans import analytics, documents, history, trips, usage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "FlatMapGroupsInArrow")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_bucket_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(documents.station_day_documents(spark, sf001, station_id=1))
    scan = plan[plan.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "starttime" in pushed and "start_station_id" in pushed


def test_as_of_filter_is_pushed(spark, sf001):
    plan = _plan(history.trips_as_of(spark, sf001))
    assert "LessThanOrEqual(_commit_ts" in plan


def test_report_range_filter_is_pushed(spark, sf001):
    plan = _plan(usage.credits_by_day(spark, sf001))
    assert "GreaterThanOrEqual(start_time" in plan and "LessThan(start_time" in plan


def test_totals_read_one_column(spark, sf001):
    plan = _plan(trips.trip_totals(spark, sf001))
    read = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    assert read.strip().endswith("struct<tripduration:bigint>")


def test_top_routes_uses_a_bounded_top_k(spark, sf001):
    plan = _plan(trips.top_routes(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_no_python_in_job_plans(spark, sf001):
    jobs = [documents.trip_documents, documents.flatten_trip_documents, history.trips_as_of,
            trips.station_daily_flow, trips.trip_quality_report, trips.station_catalog,
            analytics.bike_relocations, usage.credits_per_query, usage.idle_warehouse_credits,
            usage.repeated_queries, analytics.station_demand_forecast]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def _all_jobs():
    import inspect

    from sparkmart.plans import changes, governance, loading, streams, usage

    mods = [analytics, changes, documents, governance, history, loading, streams, trips, usage]
    jobs = []
    for mod in mods:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"]
                    and not name.startswith("_")):
                jobs.append(fn)
    return jobs


def test_no_job_pairs_every_row_with_every_other(spark, data_root):
    data = str(data_root / "sf0.001")
    jobs = _all_jobs()
    assert len(jobs) >= 80
    for job in jobs:
        plan = _plan(job(spark, data))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin") + PYTHON_NODES:
            assert node not in plan, (job.__name__, node)
