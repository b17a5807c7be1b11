"""Reports come back in the order they promise."""

from __future__ import annotations

import pytest

from sparkmart.plans import trips, usage

# each report with its leading sort column and whether it falls
ORDERS = [
    (trips.destination_counts, "trips", True),
    (trips.monthly_trip_counts, "month", True),
    (usage.credits_by_day, "warehouse_name", False),
    (usage.time_by_query_type, "average_execution_time", True),
    (usage.slowest_queries, "exec_time", True),
    (usage.credits_by_warehouse, "credits_used_cloud_services", True),
]


@pytest.mark.parametrize("job,column,falls", ORDERS, ids=[j.__name__ for j, _, _ in ORDERS])
def test_report_is_ordered(spark, sf001, job, column, falls):
    got = [r[column] for r in job(spark, sf001).collect()]
    assert len(set(got)) > 1
    assert got == sorted(got, reverse=falls)
