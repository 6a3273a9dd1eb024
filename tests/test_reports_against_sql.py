"""Every report that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duck_for
from triplake.jobs import facts
from triplake.plans import fleet, forhire, green, highvolume, services

CASES = [
    (green.trips_within_day, green.TRIPS_WITHIN_DAY_SQL),
    (green.max_distance_by_pickup, green.MAX_DISTANCE_BY_PICKUP_SQL),
    (green.trips_by_party_size, green.TRIPS_BY_PARTY_SIZE_SQL),
    (green.max_tip_by_route, green.MAX_TIP_BY_ROUTE_SQL),
    (green.max_tip_by_zone_pair, green.MAX_TIP_BY_ZONE_PAIR_SQL),
    (green.join_zone_pair, green.JOIN_ZONE_PAIR_SQL),
    (green.filter_equals, green.FILTER_EQUALS_SQL),
    (green.filter_on_day, green.FILTER_ON_DAY_SQL),
    (green.group_max, green.GROUP_MAX_SQL),
    (green.duration_seconds, green.DURATION_SECONDS_SQL),
    (green.duration_hours, green.DURATION_HOURS_SQL),
    (forhire.total_trips, forhire.TOTAL_TRIPS_SQL),
    (forhire.distinct_bases, forhire.DISTINCT_BASES_SQL),
    (forhire.trips_without_locations, forhire.TRIPS_WITHOUT_LOCATIONS_SQL),
    (forhire.active_bases, forhire.ACTIVE_BASES_SQL),
    (forhire.filter_all_null, forhire.FILTER_ALL_NULL_SQL),
    (forhire.filter_date_range, forhire.FILTER_DATE_RANGE_SQL),
    (forhire.count_distinct, forhire.COUNT_DISTINCT_SQL),
    (forhire.timestamp_to_date, forhire.TIMESTAMP_TO_DATE_SQL),
    (forhire.active_bases_by_day, forhire.ACTIVE_BASES_BY_DAY_SQL),
    (highvolume.trips_started_between, highvolume.TRIPS_STARTED_BETWEEN_SQL),
    (highvolume.filter_timestamp_range, highvolume.FILTER_TIMESTAMP_RANGE_SQL),
    (highvolume.longest_trip_hours, highvolume.LONGEST_TRIP_HOURS_SQL),
    (highvolume.busiest_pickup_zones, highvolume.BUSIEST_PICKUP_ZONES_SQL),
    (highvolume.join_zone, highvolume.JOIN_ZONE_SQL),
    (highvolume.group_count, highvolume.GROUP_COUNT_SQL),
    (highvolume.distinct_values, highvolume.DISTINCT_VALUES_SQL),
    (highvolume.sort_desc_by_base, highvolume.SORT_DESC_SQL),
    (highvolume.truncate_to_day, highvolume.TRUNCATE_TO_DAY_SQL),
    (highvolume.busiest_routes, highvolume.BUSIEST_ROUTES_SQL),
    (highvolume.borough_pickups_by_month, highvolume.BOROUGH_PICKUPS_BY_MONTH_SQL),
    (highvolume.base_affiliation_mismatch, highvolume.BASE_AFFILIATION_MISMATCH_SQL),
    (highvolume.longest_trip_by_day, highvolume.LONGEST_TRIP_BY_DAY_SQL),
    (highvolume.base_trips_by_day, highvolume.BASE_TRIPS_BY_DAY_SQL),
    (services.daily_trips_by_service, services.DAILY_TRIPS_BY_SERVICE_SQL),
    (services.repeated_trip_rows, services.REPEATED_TRIP_ROWS_SQL),
    (services.invalid_trip_times, services.INVALID_TRIP_TIMES_SQL),
    (services.zone_reference_check, services.ZONE_REFERENCE_CHECK_SQL),
    (services.global_max, services.GLOBAL_MAX_SQL),
    (services.table_shape, services.TABLE_SHAPE_SQL),
    (services.hourly_pickups_by_service, services.HOURLY_PICKUPS_BY_SERVICE_SQL),
    (highvolume.monthly_trips_by_base, highvolume.MONTHLY_TRIPS_BY_BASE_SQL),
    (highvolume.zone_pickups_by_hour, highvolume.ZONE_PICKUPS_BY_HOUR_SQL),
    (services.tip_share_by_payment, services.TIP_SHARE_BY_PAYMENT_SQL),
    (highvolume.count_rows, highvolume.COUNT_ROWS_SQL),
    (highvolume.parquet_scan, highvolume.PARQUET_SCAN_SQL),
    (highvolume.project_alias, highvolume.PROJECT_ALIAS_SQL),
    (highvolume.shared_ride_rate, highvolume.SHARED_RIDE_RATE_SQL),
    (highvolume.base_zone_coverage, highvolume.BASE_ZONE_COVERAGE_SQL),
    (services.trip_speed_outliers, services.TRIP_SPEED_OUTLIERS_SQL),
    (services.fare_components_check, services.FARE_COMPONENTS_CHECK_SQL),
    (highvolume.borough_flows_by_month, highvolume.BOROUGH_FLOWS_BY_MONTH_SQL),
    (highvolume.base_active_days, highvolume.BASE_ACTIVE_DAYS_SQL),
    (services.monthly_zone_revenue, services.MONTHLY_ZONE_REVENUE_SQL),
    (fleet.peak_trips_by_base, fleet.PEAK_TRIPS_BY_BASE_SQL),
    (fleet.zone_dwell_between_trips, fleet.ZONE_DWELL_BETWEEN_TRIPS_SQL),
    (fleet.poolable_trips_by_route, fleet.POOLABLE_TRIPS_BY_ROUTE_SQL),
    (forhire.active_bases_pruned, forhire.ACTIVE_BASES_PRUNED_SQL),
    (forhire.base_trip_history, forhire.BASE_TRIP_HISTORY_SQL),
    (forhire.rolling_active_bases, forhire.ROLLING_ACTIVE_BASES_SQL),
    (facts.build_trip_facts, facts.TRIP_FACTS_SQL),
]

ORDERED = {green.max_distance_by_pickup, green.group_max, highvolume.sort_desc_by_base,
           highvolume.busiest_pickup_zones}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    path = data_dir(folder)
    assert_same_rows(report(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("report,sql", [c for c in CASES if c[0] in ORDERED],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_order_is_part_of_the_result(spark, report, sql):
    path = data_dir("sf0.01")
    assert_same_rows(report(spark, path), duck_for(path), sql, ordered=True)


def test_sql_and_dataframe_forms_agree(spark):
    path = data_dir("sf0.01")
    assert (highvolume.trips_started_between(spark, path).collect()
            == highvolume.trips_started_between_sql(spark, path).collect())


def test_max_tip_by_route_is_ordered(spark):
    path = data_dir("sf0.01")
    assert_same_rows(green.max_tip_by_route(spark, path), duck_for(path), green.MAX_TIP_BY_ROUTE_SQL, ordered=True)
