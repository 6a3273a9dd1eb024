"""The twelve core reports on eight hand-made trips whose answers are worked out by hand.

The trips are made up for the test. They pin day boundaries (a pickup at
23:59:59.5), a null maximum, two zone ids sharing a name, a null zone name,
a repeated pickup instant, a negative duration, a trip without locations,
a base differing only in case, and an unknown zone id.
"""

from __future__ import annotations

import datetime as dt

import pytest

from triplake.plans import forhire, green, highvolume
from triplake.session import run_folder

T = dt.datetime
EDGE_TRIPS = [
    # pickup, drop-off, PU, DO, passengers, distance, tip, base
    (T(2024, 1, 15, 0, 0, 0), T(2024, 1, 15, 0, 30), 1, 2, 2, 3.0, 1.5, "B1"),
    (T(2024, 1, 15, 23, 59, 59), T(2024, 1, 16, 0, 10), 1, 3, 3, 4.0, 6.0, "B1"),
    (T(2024, 1, 15, 23, 59, 59, 500000), T(2024, 1, 15, 23, 59, 59, 900000), 1, 4, 1, None, None, None),
    (T(2024, 1, 1, 8, 0), T(2024, 1, 3, 9, 30), 2, 99, 2, 9.0, 2.0, "B2"),
    (T(2024, 1, 1, 8, 0), T(2024, 1, 1, 7, 0), 3, None, None, 5.0, 0.0, "B2"),
    (T(2024, 3, 1, 0, 0), None, None, None, 1, 1.0, 0.0, "B3"),
    (T(2024, 3, 31, 23, 59, 59), T(2024, 4, 1, 0, 20), None, 1, 1, 2.0, 0.0, "b3"),
    (T(2024, 4, 1, 0, 0), T(2024, 4, 1, 0, 5), 99, 1, 1, 0.5, 0.0, "B4"),
]
EDGE_ZONES = [(1, "North", "NATION_3", "core"), (2, "North", "Twin", "core"),
              (3, "South", "Twin", "outer"), (4, "South", None, "outer")]


@pytest.fixture(scope="module")
def edge_dir(spark):
    folder = run_folder(spark, "edge_rows")
    rows = EDGE_TRIPS
    spark.createDataFrame(
        [(p, d, pu, do, n, dist, tip) for p, d, pu, do, n, dist, tip, _ in rows],
        "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, PULocationID int, "
        "DOLocationID int, passenger_count int, trip_distance double, tip_amount double",
    ).coalesce(1).write.parquet(f"{folder}/green_trips.parquet")
    spark.createDataFrame(
        [("D", p, d, pu, do, None, base) for p, d, pu, do, _, _, _, base in rows],
        "dispatching_base_num string, pickup_datetime timestamp, dropOff_datetime timestamp, "
        "PUlocationID int, DOlocationID int, SR_Flag string, Affiliated_base_number string",
    ).coalesce(1).write.parquet(f"{folder}/fhv_trips.parquet")
    spark.createDataFrame(
        [("D", p, d, pu, do, None, base) for p, d, pu, do, _, _, _, base in rows],
        "dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
        "PULocationID int, DOLocationID int, SR_Flag string, Affiliated_base_number string",
    ).coalesce(1).write.parquet(f"{folder}/hv_trips.parquet")
    spark.createDataFrame(EDGE_ZONES, "LocationID int, Borough string, Zone string, service_zone string") \
        .coalesce(1).write.parquet(f"{folder}/taxi_zones.parquet")
    return folder


def one(df):
    return df.first()[0]


def test_trips_within_day(spark, edge_dir):
    assert one(green.trips_within_day(spark, edge_dir, "2024-01-15")) == 2


def test_max_distance_by_pickup(spark, edge_dir):
    rows = green.max_distance_by_pickup(spark, edge_dir).collect()
    assert len(rows) == 7
    assert [r["max_distance"] for r in rows].count(None) == 1
    assert rows[0]["max_distance"] is None
    assert rows[1]["max_distance"] == 9.0


def test_trips_by_party_size(spark, edge_dir):
    rows = green.trips_by_party_size(spark, edge_dir, "2024-01-01", [2, 3]).collect()
    assert [(r[0], r[1]) for r in rows] == [(2, 1), (3, 0)]


def test_max_tip_by_route(spark, edge_dir):
    rows = [tuple(r) for r in green.max_tip_by_route(spark, edge_dir, "NATION_3").collect()]
    assert rows == [("NATION_3", None, None), ("NATION_3", "Twin", 6.0)]


def test_year_counts_and_bases(spark, edge_dir):
    assert one(forhire.total_trips(spark, edge_dir, 2024)) == 8
    assert forhire.distinct_bases(spark, edge_dir, 2024).count() == 6
    assert one(forhire.trips_without_locations(spark, edge_dir, 2024)) == 1
    assert one(forhire.active_bases(spark, edge_dir, "2024-03-01", "2024-03-31")) == 2
    assert one(forhire.active_bases_pruned(spark, edge_dir, "2024-03-01", "2024-03-31")) == 2


def test_high_volume_core(spark, edge_dir):
    assert one(highvolume.trips_started_between(spark, edge_dir, "2024-01-15 00:00:00",
                                                "2024-01-15 23:59:59")) == 2
    assert one(highvolume.longest_trip_hours(spark, edge_dir)) == 49.5
    rows = [tuple(r) for r in highvolume.busiest_pickup_zones(spark, edge_dir).collect()]
    assert rows == [("NATION_3", 3), ("Twin", 2)]
