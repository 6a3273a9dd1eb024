"""Reports for sizing, placing and sharing the vehicles of high-volume trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp
from triplake.operators.joins import broadcast_if_small
from triplake.operators.timelines import chains, next_arrival, peak_overlap_by_day
from triplake.sources.tables import TripTables


def peak_trips_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most trips that each base had under way at once on each day, and since when.

    Repeated rows are one trip.
    """
    trips = TripTables(spark, tables_dir).hv_trips()
    peaks = peak_overlap_by_day(trips, "dispatching_base_num", "pickup_datetime", "dropoff_datetime", once=True)
    return peaks.select("dispatching_base_num", F.col("day").alias("service_date"), F.col("peak").alias("peak_trips"),
                        "peak_at")


PEAK_TRIPS_BY_BASE_SQL = """
WITH trips AS (SELECT DISTINCT * FROM hv_trips WHERE dropoff_datetime > pickup_datetime),
events AS (
    SELECT dispatching_base_num AS base, t AS ts, sum(d) AS change
    FROM (SELECT dispatching_base_num, pickup_datetime AS t, 1 AS d FROM trips
          UNION ALL SELECT dispatching_base_num, dropoff_datetime, -1 FROM trips) GROUP BY ALL),
touched AS (
    SELECT DISTINCT dispatching_base_num AS base, unnest(generate_series(
        CAST(timezone('UTC', pickup_datetime) AS DATE)::TIMESTAMP,
        CAST(timezone('UTC', dropoff_datetime - INTERVAL 1 MICROSECOND) AS DATE)::TIMESTAMP,
        INTERVAL 1 DAY)) AS day FROM trips),
points AS (
    SELECT base, ts, sum(change) AS change
    FROM (SELECT * FROM events UNION ALL SELECT base, timezone('UTC', day), 0 FROM touched) GROUP BY ALL),
running AS (SELECT base, ts, sum(change) OVER (PARTITION BY base ORDER BY ts) AS n FROM points)
SELECT r.base AS dispatching_base_num, CAST(t.day AS DATE) AS service_date, max(n)::BIGINT AS peak_trips,
       timezone('UTC', arg_min(ts, (-n, ts))) AS peak_at
FROM running r JOIN touched t ON r.base = t.base AND CAST(timezone('UTC', r.ts) AS DATE) = CAST(t.day AS DATE)
GROUP BY r.base, t.day
"""


def zone_dwell_between_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median time from a drop-off in a zone to the next pickup there, by zone name and UTC hour."""
    tables = TripTables(spark, tables_dir)
    trips = tables.hv_trips()
    zones = broadcast_if_small(tables.zones().select("LocationID", "Zone"))

    def events(zone_id: str, at: str) -> DataFrame:
        return trips.select(F.col(zone_id).alias("LocationID"), F.col(at).alias("at")).where(
            F.col("at").isNotNull()).join(zones, "LocationID").select("Zone", "at")

    found = next_arrival(events("DOLocationID", "dropoff_datetime"), events("PULocationID", "pickup_datetime"), "Zone")
    gaps = found.where("arrives_at IS NOT NULL").select(
        "Zone", F.hour("at").alias("hour"), tp.whole_seconds("at", "arrives_at").alias("gap"),
        F.col("departures").alias("n"))
    return gaps.groupBy("Zone", "hour").agg(
        F.sum("n").alias("gaps"), F.percentile("gap", 0.5, F.col("n")).alias("median_gap_seconds"))


ZONE_DWELL_BETWEEN_TRIPS_SQL = """
WITH pickups AS (
    SELECT DISTINCT coalesce("Zone", chr(1)) AS z, pickup_datetime AS ts
    FROM hv_trips JOIN taxi_zones ON "PULocationID" = "LocationID"),
dropoffs AS (
    SELECT "Zone", coalesce("Zone", chr(1)) AS z, dropoff_datetime AS ts
    FROM hv_trips JOIN taxi_zones ON "DOLocationID" = "LocationID" WHERE dropoff_datetime IS NOT NULL),
gaps AS (
    SELECT d."Zone", hour(timezone('UTC', d.ts)) AS hour, (epoch_us(p.ts) - epoch_us(d.ts)) // 1000000 AS gap
    FROM dropoffs d ASOF JOIN pickups p ON d.z = p.z AND p.ts >= d.ts)
SELECT "Zone", hour::INT AS hour, count(*) AS gaps, median(gap)::DOUBLE AS median_gap_seconds FROM gaps GROUP BY ALL
"""


def poolable_trips_by_route(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """How many pairs of trips on the same route started within ``minutes`` of each other.

    Each trip is in one pair at most, and repeated rows are one trip.  Trips
    that follow each other closely form a chain, and a chain pairs up all of
    its trips but an odd one.
    """
    tables = TripTables(spark, tables_dir)
    known = broadcast_if_small(tables.zones().where("Borough != 'Unknown'").select("LocationID"))
    trips = tables.hv_trips().where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    for column in ("PULocationID", "DOLocationID"):
        trips = trips.join(known, trips[column] == known["LocationID"], "left_semi")
    route = ["PULocationID", "DOLocationID"]
    sizes = chains(trips, route, "pickup_datetime", dt.timedelta(minutes=minutes), once=True)
    return sizes.groupBy(*route).agg(F.sum("size").alias("trips"), F.sum(F.floor(F.col("size") / 2)).alias("shared_pairs"))


POOLABLE_TRIPS_BY_ROUTE_SQL = """
WITH known AS (SELECT "LocationID" FROM taxi_zones WHERE "Borough" <> 'Unknown'),
trips AS (SELECT DISTINCT * FROM hv_trips WHERE "PULocationID" IN (FROM known) AND "DOLocationID" IN (FROM known)),
steps AS (
    SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 5 MINUTE, true) AS opens
    FROM trips WINDOW w AS (PARTITION BY "PULocationID", "DOLocationID" ORDER BY pickup_datetime)),
chained AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY "PULocationID", "DOLocationID" ORDER BY pickup_datetime
                                    ROWS UNBOUNDED PRECEDING) AS chain FROM steps),
sizes AS (SELECT "PULocationID", "DOLocationID", count(*) AS n FROM chained GROUP BY "PULocationID", "DOLocationID", chain)
SELECT "PULocationID", "DOLocationID", sum(n)::BIGINT AS trips, sum(n // 2)::BIGINT AS shared_pairs FROM sizes GROUP BY ALL
"""


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median travel time between every two zones, through other zones where no trip was seen.

    The zone pairs number at most the square of the zones, whatever the trips.
    Ways through other zones double in length with each step until none gets
    shorter.
    """
    tables = TripTables(spark, tables_dir)
    known = broadcast_if_small(tables.zones().where("Borough != 'Unknown'").select("LocationID"))
    trips = tables.hv_trips().where("dropoff_datetime > pickup_datetime").select(
        F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b"),
        tp.whole_seconds("pickup_datetime", "dropoff_datetime").alias("s"))
    counted = trips.groupBy("a", "b", "s").agg(F.count(F.lit(1)).alias("n"))
    for column in ("a", "b"):
        counted = counted.join(known, counted[column] == known["LocationID"], "left_semi")
    direct = tables.staged(counted.groupBy("a", "b").agg(
        F.sum("n").alias("trips"), F.percentile("s", 0.5, F.col("n")).alias("seconds")), "travel-times")

    ways, known_sum = direct.select("a", "b", "seconds"), None
    while True:
        onward = ways.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("seconds").alias("more"))
        longer = ways.join(onward, "b").groupBy("a", F.col("c").alias("b")).agg(
            F.min(F.col("seconds") + F.col("more")).alias("seconds"))
        ways = tables.staged(ways.union(longer).groupBy("a", "b").agg(F.min("seconds").alias("seconds")), "travel-times")
        total = ways.agg(F.count(F.lit(1)), F.sum(F.col("seconds").cast("decimal(30,1)"))).first()
        if total == known_sum:
            break
        known_sum = total
    best = ways.join(direct.withColumnRenamed("seconds", "seen"), ["a", "b"], "left")
    return best.select(F.col("a").alias("pickup_location_id"), F.col("b").alias("dropoff_location_id"),
                       F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("seen", "seconds").alias("seconds"))


HISTORY_DAYS = 28
PSEUDO_TRIPS = 100
"""Trips that a weekday's share is pulled towards the average with, so that few trips say little."""


def forecast_zone_demand(spark: SparkSession, tables_dir: str, start: str = "2021-12-01 00:00:00",
                         days: int = 7) -> DataFrame:
    """Expected pickups for every zone and hour of the ``days`` from ``start``, and those that came.

    A zone's mean in that hour of the day over the four weeks before ``start``,
    times how busy the weekday is in the whole city.  Later trips play no part
    in a forecast.
    """
    tables = TripTables(spark, tables_dir)
    first = dt.datetime.fromisoformat(start)
    hour, hours = dt.timedelta(hours=1), int(dt.timedelta(days=days) / dt.timedelta(hours=1))

    def instant(at: dt.datetime):
        return tp.text_instant(at.strftime("%Y-%m-%d %H:%M:%S"))

    def pickups(low: dt.datetime, high: dt.datetime) -> DataFrame:
        at = F.col("pickup_datetime")
        return tables.hv_trips().where((at >= instant(low)) & (at < instant(high))).groupBy(
            F.col("PULocationID").alias("LocationID"), F.date_trunc("hour", at).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("n"))

    past = pickups(first - dt.timedelta(days=HISTORY_DAYS), first)
    usual = past.groupBy("LocationID", F.hour("hour_start").alias("hour")).agg((F.sum("n") / HISTORY_DAYS).alias("mean"))
    # weekdays begin at the forecast's first hour, so each has four whole days of history
    weekday = F.pmod(F.floor((F.unix_seconds("hour_start") - F.unix_seconds(instant(first))) / 86_400), F.lit(7))
    trips = {r["weekday"]: r["n"] for r in past.groupBy(weekday.alias("weekday")).agg(F.sum("n").alias("n")).collect()}
    average = sum(trips.values()) / 7
    busy = F.array(*(F.lit((trips.get(day, 0) + PSEUDO_TRIPS) / (average + PSEUDO_TRIPS)) for day in range(7)))

    ahead = F.sequence(instant(first), instant(first + (hours - 1) * hour), F.expr("INTERVAL 1 HOUR"))
    grid = tables.zones().select("LocationID", F.explode(ahead).alias("hour_start")).withColumn("hour", F.hour("hour_start"))
    expected = F.coalesce(F.col("mean"), F.lit(0.0)) * F.get(busy, weekday.cast("int"))
    return grid.join(usual, ["LocationID", "hour"], "left").join(
        pickups(first, first + hours * hour), ["LocationID", "hour_start"], "left").select(
        "LocationID", "hour_start", expected.alias("expected_trips"), F.coalesce("n", F.lit(0)).alias("actual_trips"))
