"""Each job against its expected-result SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from sparkmart.plans import (analytics, changes, documents, governance, history, loading,
                             riders, stations, streams, trips, usage, workloads)
from tests.compare import assert_same_rows

CASES = [
    (workloads.workload_credits, workloads.WORKLOAD_CREDITS_SQL),
    (workloads.failed_query_recovery, workloads.FAILED_QUERY_RECOVERY_SQL),
    (riders.fleet_positions, riders.FLEET_POSITIONS_SQL),
    (riders.rider_statistics_release, riders.RIDER_STATISTICS_RELEASE_SQL),
    (history.repair_station_names, history.REPAIR_STATION_NAMES_SQL),
    (stations.station_day_rebalancing, stations.STATION_DAY_REBALANCING_SQL),
    (stations.station_stockouts, stations.STATION_STOCKOUTS_SQL),
    (stations.station_utilisation_by_weather, stations.STATION_UTILISATION_BY_WEATHER_SQL),
    (stations.arrivals_near_places, stations.ARRIVALS_NEAR_PLACES_SQL),
    (usage.warehouse_peak_concurrency, usage.WAREHOUSE_PEAK_CONCURRENCY_SQL),
    (usage.reconcile_credits, usage.RECONCILE_CREDITS_SQL),
    (streams.sync_trips_replica, streams.SYNC_TRIPS_REPLICA_SQL),
    (streams.live_monthly_facts, streams.LIVE_MONTHLY_FACTS_SQL),
    (history.trip_row_periods, history.TRIP_ROW_PERIODS_SQL),
    (governance.publish_share_changes, governance.PUBLISH_SHARE_CHANGES_SQL),
    (documents.flatten_trip_documents, documents.FLATTEN_TRIP_DOCUMENTS_SQL),
    (history.trips_as_of, history.TRIPS_AS_OF_SQL),
    (history.trips_as_of_offset, history.TRIPS_AS_OF_SQL),
    (history.snapshot_trips, history.TRIPS_AS_OF_SQL),
    (history.restore_trips, history.TRIPS_AS_OF_SQL),
    (history.rename_station, history.RENAME_STATION_SQL),
    (history.repair_station_name, history.REPAIR_STATION_NAME_SQL),
    (trips.mask_pii_by_role, trips.MASK_PII_SQL),
    (trips.mask_pii_by_tag, trips.MASK_PII_SQL),
    (governance.effective_privileges, governance.EFFECTIVE_PRIVILEGES_SQL),
    (governance.role_hierarchy, governance.ROLE_HIERARCHY_SQL),
    (governance.share_contents, governance.SHARE_CONTENTS_SQL),
    (changes.pending_changes, changes.PENDING_CHANGES_SQL),
    (changes.pending_change_actions, changes.PENDING_CHANGE_ACTIONS_SQL),
    (changes.has_pending_changes, changes.HAS_PENDING_CHANGES_SQL),
    (changes.consume_monthly_facts, changes.CONSUME_MONTHLY_FACTS_SQL),
    (streams.refresh_monthly_facts, streams.REFRESH_MONTHLY_FACTS_SQL),
    (streams.reset_and_continue, streams.RESET_AND_CONTINUE_SQL),
    (changes.late_month_arrivals, changes.LATE_MONTH_ARRIVALS_SQL),
    (loading.list_staged_files, loading.LIST_STAGED_FILES_SQL),
    (loading.trips_text_exchange, loading.ALL_TRIPS_SQL),
    (loading.unload_trips_parquet, loading.UNLOAD_TRIPS_PARQUET_SQL),
    (loading.reload_trips_parquet, loading.RELOAD_TRIPS_PARQUET_SQL),
    (trips.station_daily_flow, trips.STATION_DAILY_FLOW_SQL),
    (trips.station_hourly_profile, trips.STATION_HOURLY_PROFILE_SQL),
    (trips.top_routes, trips.TOP_ROUTES_SQL),
    (trips.trip_distance_speed, trips.TRIP_DISTANCE_SPEED_SQL),
    (analytics.bike_relocations, analytics.BIKE_RELOCATIONS_SQL),
    (trips.bike_utilization, trips.BIKE_UTILIZATION_SQL),
    (trips.station_catalog, trips.STATION_CATALOG_SQL),
    (trips.trips_for_station, trips.TRIPS_FOR_STATION_SQL),
    (trips.destination_counts, trips.DESTINATION_COUNTS_SQL),
    (trips.trip_totals, trips.TRIP_TOTALS_SQL),
    (trips.distinct_station_names, trips.DISTINCT_STATION_NAMES_SQL),
    (trips.monthly_trip_counts, trips.MONTHLY_TRIP_COUNTS_SQL),
    (trips.monthly_ride_facts, trips.MONTHLY_RIDE_FACTS_SQL),
    (trips.station_name_search, trips.STATION_NAME_SEARCH_SQL),
    (trips.rider_ages, trips.RIDER_AGE_SQL),
    (trips.weekend_rides, trips.WEEKEND_RIDES_SQL),
    (trips.dedupe_trips, trips.DEDUPE_TRIPS_SQL),
    (trips.rides_by_weather, trips.RIDES_BY_WEATHER_SQL),
    (trips.places_in_city, trips.PLACES_IN_CITY_SQL),
    (trips.weather_for_city, trips.WEATHER_FOR_CITY_SQL),
    (analytics.nearest_station_to_place, analytics.NEAREST_STATION_TO_PLACE_SQL),
    (streams.streaming_departures_windows, streams.STREAMING_DEPARTURES_WINDOWS_SQL),
    (trips.trip_quality_report, trips.TRIP_QUALITY_REPORT_SQL),
    (trips.quarantine_invalid_trips, trips.QUARANTINE_INVALID_TRIPS_SQL),
    (usage.repeated_queries, usage.REPEATED_QUERIES_SQL),
    (usage.failed_query_rate, usage.FAILED_QUERY_RATE_SQL),
    (usage.warehouse_hour_usage, usage.WAREHOUSE_HOUR_USAGE_SQL),
    (usage.credits_per_query, usage.CREDITS_PER_QUERY_SQL),
    (usage.storage_growth, usage.STORAGE_GROWTH_SQL),
    (usage.idle_warehouse_credits, usage.IDLE_WAREHOUSE_CREDITS_SQL),
    (usage.credits_total, usage.CREDITS_TOTAL_SQL),
    (usage.jobs_total, usage.JOBS_TOTAL_SQL),
    (usage.billable_storage, usage.BILLABLE_STORAGE_SQL),
    (usage.credits_by_day, usage.CREDITS_BY_DAY_SQL),
    (usage.time_by_query_type, usage.TIME_BY_QUERY_TYPE_SQL),
    (usage.slowest_queries, usage.SLOWEST_QUERIES_SQL),
    (usage.credits_by_warehouse, usage.CREDITS_BY_WAREHOUSE_SQL),
    (usage.credits_by_service_type, usage.CREDITS_BY_SERVICE_TYPE_SQL),
    (usage.queries_by_id, usage.QUERIES_BY_ID_SQL),
    (changes.change_log_commits, changes.CHANGE_LOG_COMMITS_SQL),
    (usage.query_error_summary, usage.QUERY_ERROR_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_expected_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
