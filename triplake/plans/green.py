"""Reports over street-hail (green) taxi trips.

Each public function takes a session and the folder holding the trip tables,
plus the report's parameters, and returns a lazy DataFrame.  The ``*_SQL``
constants state the same answers in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp
from triplake.operators import filters, joins
from triplake.operators.ordering import sort_desc
from triplake.sources.tables import TripTables

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def trips_within_day(spark: SparkSession, tables_dir: str, day="2019-01-15") -> DataFrame:
    """Trips that both start and end on ``day`` (UTC)."""
    green = TripTables(spark, tables_dir).green_trips()
    return green.where(tp.on_day(PICKUP, day) & tp.on_day(DROPOFF, day)).agg(
        F.count(F.lit(1)).alias("trips"))


TRIPS_WITHIN_DAY_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2019-01-15 00:00:00+00'
  AND lpep_pickup_datetime <  TIMESTAMPTZ '2019-01-16 00:00:00+00'
  AND lpep_dropoff_datetime >= TIMESTAMPTZ '2019-01-15 00:00:00+00'
  AND lpep_dropoff_datetime <  TIMESTAMPTZ '2019-01-16 00:00:00+00'
"""


def max_distance_by_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest distance per exact pickup instant, largest first (nulls first)."""
    green = TripTables(spark, tables_dir).green_trips()
    per_pickup = green.groupBy(PICKUP).agg(F.max("trip_distance").alias("max_distance"))
    return sort_desc(per_pickup, "max_distance", PICKUP, nulls_first=True)


MAX_DISTANCE_BY_PICKUP_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
       max(trip_distance) AS max_distance
FROM green_trips GROUP BY lpep_pickup_datetime
ORDER BY max_distance DESC NULLS FIRST, lpep_pickup_datetime
"""


def trips_by_party_size(spark: SparkSession, tables_dir: str, day="2019-01-01",
                        sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Trips starting on ``day`` per requested passenger count; 0 when none.

    One pass with one conditional count per size, so a size without trips
    still yields its row.
    """
    green = TripTables(spark, tables_dir).green_trips()
    on_day = green.where(tp.on_day(PICKUP, day)).select("passenger_count")
    counts = on_day.agg(*[
        F.count_if(F.col("passenger_count") == F.lit(int(s))).alias(f"n{i}")
        for i, s in enumerate(sizes)
    ])
    rows = F.array(*[
        F.struct(F.lit(int(s)).cast("int").alias("passenger_count"), F.col(f"n{i}").alias("trips"))
        for i, s in enumerate(sizes)
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.passenger_count", "r.trips")


TRIPS_BY_PARTY_SIZE_SQL = """
SELECT s.passenger_count, count(g.passenger_count) AS trips
FROM (VALUES (2), (3)) AS s(passenger_count)
LEFT JOIN green_trips g
  ON g.passenger_count = s.passenger_count
 AND g.lpep_pickup_datetime >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
 AND g.lpep_pickup_datetime <  TIMESTAMPTZ '2019-01-02 00:00:00+00'
GROUP BY s.passenger_count
"""


def _max_tip_per_id_pair(green: DataFrame) -> DataFrame:
    """Largest tip per (pickup id, drop-off id): a small pre-aggregate.

    Max is decomposable, so joining zone names to this aggregate (a few
    thousand rows at most) gives the same answer as joining every trip.
    """
    return green.groupBy("PULocationID", "DOLocationID").agg(F.max("tip_amount").alias("__max_tip"))


def _max_tip_by_names(per_ids: DataFrame, zones: DataFrame) -> DataFrame:
    named = joins.join_zone_pair(per_ids, zones)
    return named.groupBy("pickup_zone", "dropoff_zone").agg(F.max("__max_tip").alias("max_tip"))


def max_tip_by_route(spark: SparkSession, tables_dir: str, pickup_zone: str = "Corwen Flats") -> DataFrame:
    """Largest tip per drop-off zone name for trips from one pickup zone name."""
    t = TripTables(spark, tables_dir)
    green, zones = t.green_trips(), t.zones()
    # Keep only trips from ids carrying the requested name before aggregating.
    ids = joins.broadcast_if_small(
        zones.where(F.col("Zone") == F.lit(pickup_zone)).select(F.col("LocationID").alias("__id")))
    from_zone = green.join(ids, green["PULocationID"] == ids["__id"], "left_semi")
    out = _max_tip_by_names(_max_tip_per_id_pair(from_zone), zones)
    out = out.where(F.col("pickup_zone") == F.lit(pickup_zone))
    return sort_desc(out, "max_tip", "dropoff_zone", nulls_first=True)


MAX_TIP_BY_ROUTE_SQL = """
SELECT pz."Zone" AS pickup_zone, dz."Zone" AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones pz ON g."PULocationID" = pz."LocationID"
JOIN taxi_zones dz ON g."DOLocationID" = dz."LocationID"
WHERE pz."Zone" = 'Corwen Flats'
GROUP BY 1, 2
ORDER BY max_tip DESC NULLS FIRST, dropoff_zone NULLS FIRST
"""


def max_tip_by_route_sql(spark: SparkSession, tables_dir: str, pickup_zone: str = "Corwen Flats") -> DataFrame:
    """``max_tip_by_route`` written as Spark SQL: a CTE names both zone roles, then filters and groups.

    The zone name is a bound parameter; Catalyst inlines the CTE and pushes
    the zone filter through the join to the zone table.
    """
    t = TripTables(spark, tables_dir)
    t.green_trips().createOrReplaceTempView("green_trips_view")
    t.zones().createOrReplaceTempView("zones_view")
    return spark.sql("""
        WITH routes AS (
          SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, g.tip_amount
          FROM green_trips_view g
          JOIN zones_view pz ON g.PULocationID = pz.LocationID
          JOIN zones_view dz ON g.DOLocationID = dz.LocationID)
        SELECT pickup_zone, dropoff_zone, max(tip_amount) AS max_tip
        FROM routes WHERE pickup_zone = :zone
        GROUP BY pickup_zone, dropoff_zone
        ORDER BY max_tip DESC NULLS FIRST, dropoff_zone
    """, args={"zone": pickup_zone})


def max_tip_by_zone_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest tip for every (pickup zone name, drop-off zone name) pair."""
    t = TripTables(spark, tables_dir)
    return _max_tip_by_names(_max_tip_per_id_pair(t.green_trips()), t.zones())


MAX_TIP_BY_ZONE_PAIR_SQL = """
SELECT pz."Zone" AS pickup_zone, dz."Zone" AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones pz ON g."PULocationID" = pz."LocationID"
JOIN taxi_zones dz ON g."DOLocationID" = dz."LocationID"
GROUP BY 1, 2
"""


def join_zone_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with the zone attributes of both their pickup and drop-off."""
    t = TripTables(spark, tables_dir)
    trips = t.green_trips().select(PICKUP, DROPOFF, "PULocationID", "DOLocationID", "tip_amount")
    out = joins.join_zone_pair(trips, t.zones())
    return out.select(PICKUP, DROPOFF, "PULocationID", "DOLocationID", "tip_amount",
                      "pickup_borough", "pickup_zone", "pickup_service_zone",
                      "dropoff_borough", "dropoff_zone", "dropoff_service_zone")


JOIN_ZONE_PAIR_SQL = """
SELECT timezone('UTC', g.lpep_pickup_datetime) AS lpep_pickup_datetime,
       timezone('UTC', g.lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       g."PULocationID", g."DOLocationID", g.tip_amount,
       pz."Borough" AS pickup_borough, pz."Zone" AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz."Borough" AS dropoff_borough, dz."Zone" AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM green_trips g
JOIN taxi_zones pz ON g."PULocationID" = pz."LocationID"
JOIN taxi_zones dz ON g."DOLocationID" = dz."LocationID"
"""


def filter_equals(spark: SparkSession, tables_dir: str,
                  pairs: Mapping[str, object] | None = None) -> DataFrame:
    """Green trips whose columns equal the given values, all conditions together."""
    pairs = {"PULocationID": 132, "passenger_count": 2} if pairs is None else pairs
    return filters.filter_equals(TripTables(spark, tables_dir).green_trips(), pairs)


FILTER_EQUALS_SQL = """
SELECT * REPLACE (timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
                  timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime)
FROM green_trips WHERE "PULocationID" = 132 AND passenger_count = 2
"""

FILTER_ON_DAY_COLUMNS = [PICKUP, DROPOFF, "PULocationID", "DOLocationID",
                         "passenger_count", "trip_distance", "tip_amount"]


def filter_on_day(spark: SparkSession, tables_dir: str, day="2019-01-15") -> DataFrame:
    """Green trips picked up on ``day`` (UTC), seven columns."""
    green = TripTables(spark, tables_dir).green_trips().select(*FILTER_ON_DAY_COLUMNS)
    return filters.filter_on_day(green, PICKUP, day)


FILTER_ON_DAY_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
       timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       "PULocationID", "DOLocationID", passenger_count, trip_distance, tip_amount
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2019-01-15 00:00:00+00'
  AND lpep_pickup_datetime <  TIMESTAMPTZ '2019-01-16 00:00:00+00'
"""


def group_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest tip per (pickup id, drop-off id); largest first, nulls first."""
    green = TripTables(spark, tables_dir).green_trips()
    out = green.groupBy("PULocationID", "DOLocationID").agg(F.max("tip_amount").alias("max_tip"))
    return sort_desc(out, "max_tip", "PULocationID", "DOLocationID", nulls_first=True)


GROUP_MAX_SQL = """
SELECT "PULocationID", "DOLocationID", max(tip_amount) AS max_tip
FROM green_trips GROUP BY 1, 2
ORDER BY max_tip DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST
"""


def duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each green trip's signed whole seconds from pickup to drop-off."""
    green = TripTables(spark, tables_dir).green_trips()
    return green.select(PICKUP, DROPOFF, tp.whole_seconds(PICKUP, DROPOFF).alias("duration_seconds"))


DURATION_SECONDS_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
       timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       CAST(trunc((epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1000000) AS BIGINT)
         AS duration_seconds
FROM green_trips
"""


def duration_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each green trip's duration in fractional hours (whole seconds / 3600)."""
    green = TripTables(spark, tables_dir).green_trips()
    return green.select(PICKUP, DROPOFF, tp.hours(tp.whole_seconds(PICKUP, DROPOFF)).alias("duration_hours"))


DURATION_HOURS_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
       timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       trunc((epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1000000) / 3600.0
         AS duration_hours
FROM green_trips
"""
