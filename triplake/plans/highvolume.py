"""Reports over high-volume for-hire trips (the largest trip table).

Aggregations that need zone names first aggregate per zone id - a partial
aggregate that collapses the hot zones inside each task - and join the
size-checked, broadcast zone lookup to those few rows, not to every trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp
from triplake.operators import aggregates as agg
from triplake.operators import filters, joins
from triplake.operators.ordering import sort_desc, top_k, top_k_with_ties
from triplake.sources.tables import TripTables

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
BASE = "dispatching_base_num"
AFFILIATED = "Affiliated_base_number"


def _hv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripTables(spark, tables_dir).hv_trips()


def trips_started_between(spark: SparkSession, tables_dir: str,
                          low: str = "2021-06-15 00:00:00", high: str = "2021-06-15 23:59:59") -> DataFrame:
    """Trips whose pickup lies in the closed range ``[low, high]`` (DataFrame form)."""
    hv = _hv(spark, tables_dir)
    return agg.count_rows(filters.filter_timestamp_range(hv, PICKUP, low, high))


def trips_started_between_sql(spark: SparkSession, tables_dir: str,
                              low: str = "2021-06-15 00:00:00", high: str = "2021-06-15 23:59:59") -> DataFrame:
    """The same count written in Spark SQL over a temporary view, with bound values."""
    _hv(spark, tables_dir).createOrReplaceTempView("hv_trips_view")
    return spark.sql(
        "SELECT count(1) AS trips FROM hv_trips_view "
        "WHERE pickup_datetime BETWEEN to_timestamp(:low) AND to_timestamp(:high)",
        args={"low": low, "high": high},
    )


TRIPS_STARTED_BETWEEN_SQL = """
SELECT count(*) AS trips FROM hv_trips
WHERE pickup_datetime BETWEEN TIMESTAMPTZ '2021-06-15 00:00:00+00' AND TIMESTAMPTZ '2021-06-15 23:59:59+00'
"""


def filter_timestamp_range(spark: SparkSession, tables_dir: str,
                           low: str = "2021-06-15 00:00:00", high: str = "2021-06-15 23:59:59") -> DataFrame:
    """High-volume trips whose pickup lies in ``[low, high]``, all columns."""
    return filters.filter_timestamp_range(_hv(spark, tables_dir), PICKUP, low, high)


_HV_TIMES_UTC = ("* REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime, "
                 "timezone('UTC', dropoff_datetime) AS dropoff_datetime)")

FILTER_TIMESTAMP_RANGE_SQL = f"""
SELECT {_HV_TIMES_UTC} FROM hv_trips
WHERE pickup_datetime BETWEEN TIMESTAMPTZ '2021-06-15 00:00:00+00' AND TIMESTAMPTZ '2021-06-15 23:59:59+00'
"""

_DUCK_SECONDS = "trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000)"


def longest_trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest signed duration in fractional hours, no outlier filter."""
    hv = _hv(spark, tables_dir)
    longest = hv.agg(F.max(tp.whole_seconds(PICKUP, DROPOFF)).alias("__s"))
    return longest.select(tp.hours("__s").alias("difference"))


LONGEST_TRIP_HOURS_SQL = f"SELECT max({_DUCK_SECONDS}) / 3600.0 AS difference FROM hv_trips"


def pickups_per_zone_name(trips: DataFrame, zones: DataFrame, pickup_col: str = "PULocationID") -> DataFrame:
    """Trips per pickup zone name: aggregate per id, then name the ids."""
    per_id = trips.groupBy(pickup_col).agg(F.count(F.lit(1)).alias("__n"))
    named = joins.join_pickup_zone(per_id, zones, pickup_col)
    return named.groupBy("Zone").agg(F.sum("__n").cast("long").alias("trips"))


def busiest_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone name, most frequent first, then by name."""
    t = TripTables(spark, tables_dir)
    return sort_desc(pickups_per_zone_name(t.hv_trips(), t.zones()), "trips", "Zone")


BUSIEST_PICKUP_ZONES_SQL = """
SELECT z."Zone" AS "Zone", count(*) AS trips
FROM hv_trips t JOIN taxi_zones z ON t."PULocationID" = z."LocationID"
GROUP BY z."Zone" ORDER BY trips DESC, "Zone" NULLS FIRST
"""


def join_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume trips with the attributes of their pickup zone."""
    t = TripTables(spark, tables_dir)
    return joins.join_pickup_zone(t.hv_trips(), t.zones(), "PULocationID")


JOIN_ZONE_SQL = """
SELECT t.dispatching_base_num, timezone('UTC', t.pickup_datetime) AS pickup_datetime,
       timezone('UTC', t.dropoff_datetime) AS dropoff_datetime, t."PULocationID", t."DOLocationID",
       t."SR_Flag", t."Affiliated_base_number", z."Borough", z."Zone", z.service_zone
FROM hv_trips t JOIN taxi_zones z ON t."PULocationID" = z."LocationID"
"""


def group_count(spark: SparkSession, tables_dir: str, key: str = BASE, counted: str = AFFILIATED) -> DataFrame:
    """Rows and non-null ``counted`` values per ``key``."""
    return agg.group_count(_hv(spark, tables_dir), [key], counted, "trips", "affiliated")


GROUP_COUNT_SQL = """
SELECT dispatching_base_num, count(*) AS trips, count("Affiliated_base_number") AS affiliated
FROM hv_trips GROUP BY 1
"""


def distinct_values(spark: SparkSession, tables_dir: str, column: str = AFFILIATED) -> DataFrame:
    """Distinct values of one column, null included."""
    return agg.distinct_values(_hv(spark, tables_dir), column)


DISTINCT_VALUES_SQL = 'SELECT DISTINCT "Affiliated_base_number" FROM hv_trips'


def sort_desc_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per dispatching base, ordered by count descending, then base."""
    per_base = agg.group_count(_hv(spark, tables_dir), [BASE], None, "trips")
    return sort_desc(per_base, "trips", BASE)


SORT_DESC_SQL = """
SELECT dispatching_base_num, count(*) AS trips FROM hv_trips
GROUP BY 1 ORDER BY trips DESC, dispatching_base_num
"""


def limit_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest trips by signed whole-second duration."""
    hv = _hv(spark, tables_dir)
    with_duration = hv.withColumn("duration_seconds", tp.whole_seconds(PICKUP, DROPOFF)).where(
        F.col("duration_seconds").isNotNull())
    return top_k(with_duration, "duration_seconds", k)


def truncate_to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup with the UTC midnight starting its day."""
    return _hv(spark, tables_dir).select(PICKUP, tp.day_start(PICKUP).alias("pickup_day"))


TRUNCATE_TO_DAY_SQL = """
SELECT timezone('UTC', pickup_datetime) AS pickup_datetime,
       date_trunc('day', timezone('UTC', pickup_datetime)) AS pickup_day
FROM hv_trips
"""


def busiest_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Most frequent (pickup zone name, drop-off zone name) pairs, ties at the cut kept."""
    t = TripTables(spark, tables_dir)
    per_ids = t.hv_trips().groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("__n"))
    named = joins.join_zone_pair(per_ids, t.zones())
    pairs = named.groupBy("pickup_zone", "dropoff_zone").agg(F.sum("__n").cast("long").alias("trips"))
    return top_k_with_ties(pairs, "trips", k, "pickup_zone", "dropoff_zone")


BUSIEST_ROUTES_SQL = """
WITH pairs AS (
  SELECT pz."Zone" AS pickup_zone, dz."Zone" AS dropoff_zone, count(*) AS trips
  FROM hv_trips t
  JOIN taxi_zones pz ON t."PULocationID" = pz."LocationID"
  JOIN taxi_zones dz ON t."DOLocationID" = dz."LocationID"
  GROUP BY 1, 2)
SELECT * FROM pairs
WHERE trips >= (SELECT min(trips) FROM (SELECT trips FROM pairs ORDER BY trips DESC LIMIT 20))
ORDER BY trips DESC
"""


def borough_pickups_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per borough and UTC calendar month."""
    t = TripTables(spark, tables_dir)
    per_id = t.hv_trips().groupBy(
        "PULocationID", tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month"),
    ).agg(F.count(F.lit(1)).alias("__n"))
    named = joins.join_pickup_zone(per_id, t.zones(), "PULocationID")
    return named.groupBy("Borough", "year", "month").agg(F.sum("__n").cast("long").alias("trips"))


BOROUGH_PICKUPS_BY_MONTH_SQL = """
SELECT z."Borough", CAST(year(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS month, count(*) AS trips
FROM hv_trips t JOIN taxi_zones z ON t."PULocationID" = z."LocationID"
GROUP BY 1, 2, 3
"""


def base_affiliation_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base: affiliated base same, loosely same, other, or missing."""
    hv = _hv(spark, tables_dir)
    base, aff = F.col(BASE), F.col(AFFILIATED)
    loose_equal = F.lower(F.trim(aff)) == F.lower(F.trim(base))
    return hv.groupBy(BASE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(aff == base).alias("same"),
        F.count_if((aff != base) & loose_equal).alias("loose"),
        F.count_if(aff.isNotNull() & ~loose_equal).alias("other"),
        F.count_if(aff.isNull()).alias("missing"),
    )


BASE_AFFILIATION_MISMATCH_SQL = """
SELECT dispatching_base_num, count(*) AS trips,
  count(*) FILTER (WHERE "Affiliated_base_number" = dispatching_base_num) AS same,
  count(*) FILTER (WHERE "Affiliated_base_number" <> dispatching_base_num
     AND lower(trim("Affiliated_base_number", ' ')) = lower(trim(dispatching_base_num, ' '))) AS loose,
  count(*) FILTER (WHERE "Affiliated_base_number" IS NOT NULL
     AND lower(trim("Affiliated_base_number", ' ')) <> lower(trim(dispatching_base_num, ' '))) AS other,
  count(*) FILTER (WHERE "Affiliated_base_number" IS NULL) AS missing
FROM hv_trips GROUP BY 1
"""


def longest_trip_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and longest signed whole-second duration per UTC pickup date."""
    hv = _hv(spark, tables_dir)
    return hv.groupBy(tp.calendar_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(tp.whole_seconds(PICKUP, DROPOFF)).alias("max_seconds"),
    )


LONGEST_TRIP_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips,
       CAST(max({_DUCK_SECONDS}) AS BIGINT) AS max_seconds
FROM hv_trips GROUP BY 1
"""


def approx_active_bases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and an estimate of distinct affiliated bases per UTC pickup date."""
    hv = _hv(spark, tables_dir)
    return hv.groupBy(tp.calendar_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        agg.approx_distinct(AFFILIATED).alias("bases_estimate"),
    )


def base_trips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (dispatching base, UTC pickup date).

    The hot base is no problem here: the partial aggregate leaves at most one
    row per (base, day) per task before the shuffle.
    """
    hv = _hv(spark, tables_dir)
    return hv.groupBy(BASE, tp.calendar_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))


BASE_TRIPS_BY_DAY_SQL = """
SELECT dispatching_base_num, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips
FROM hv_trips GROUP BY 1, 2
"""


def monthly_trips_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per dispatching base and UTC pickup month, with the change from the base's previous month.

    Trips are first aggregated per (base, month) - a partial aggregate, so the
    hot base collapses inside each task - and the window then runs over those
    few rows per base (one per month), never over raw trips.
    ``previous_trips`` and ``change`` are null for a base's first month; a
    month without trips has no row, so the previous row may be earlier.
    """
    hv = _hv(spark, tables_dir)
    monthly = hv.groupBy(BASE, tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"))
    by_base = Window.partitionBy(BASE).orderBy("year", "month")
    previous = F.lag("trips").over(by_base)
    return monthly.select(BASE, "year", "month", "trips", previous.alias("previous_trips"),
                          (F.col("trips") - previous).alias("change"))


MONTHLY_TRIPS_BY_BASE_SQL = """
WITH m AS (
  SELECT dispatching_base_num, CAST(year(timezone('UTC', pickup_datetime)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS month, count(*) AS trips
  FROM hv_trips GROUP BY 1, 2, 3)
SELECT *, lag(trips) OVER w AS previous_trips, trips - lag(trips) OVER w AS change
FROM m WINDOW w AS (PARTITION BY dispatching_base_num ORDER BY year, month)
"""


def zone_pickups_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone name and UTC hour of day (0-23), to place vehicles by zone at peak hours.

    Trips are counted per (zone id, hour) first; only those rows (at most
    zones x 24) meet the broadcast zone lookup.
    """
    t = TripTables(spark, tables_dir)
    per_id = t.hv_trips().groupBy("PULocationID", F.hour(PICKUP).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("__n"))
    named = joins.join_pickup_zone(per_id, t.zones(), "PULocationID")
    return named.groupBy("Zone", "pickup_hour").agg(F.sum("__n").cast("long").alias("trips"))


ZONE_PICKUPS_BY_HOUR_SQL = """
SELECT z."Zone" AS "Zone", CAST(hour(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS pickup_hour,
       count(*) AS trips
FROM hv_trips t JOIN taxi_zones z ON t."PULocationID" = z."LocationID"
GROUP BY 1, 2
"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of high-volume trips (repeated rows counted); answered from Parquet footers."""
    return agg.count_rows(_hv(spark, tables_dir), "rows")


COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM hv_trips"


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every high-volume trip as stored in Parquet, all columns."""
    return _hv(spark, tables_dir)


PARQUET_SCAN_SQL = f"SELECT {_HV_TIMES_UTC} FROM hv_trips"


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume trips reduced to base, pickup, drop-off and zone ids under short names."""
    return _hv(spark, tables_dir).select(
        F.col(BASE).alias("base"), F.col(PICKUP).alias("pickup"), F.col(DROPOFF).alias("dropoff"),
        F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id"))


PROJECT_ALIAS_SQL = """
SELECT dispatching_base_num AS base, timezone('UTC', pickup_datetime) AS pickup,
       timezone('UTC', dropoff_datetime) AS dropoff, "PULocationID" AS pickup_zone_id,
       "DOLocationID" AS dropoff_zone_id
FROM hv_trips
"""


# Accuracy of the percentile sketch: rank error at most 1/PERCENTILE_ACCURACY of the group.
PERCENTILE_ACCURACY = 10_000


def airport_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips to and from airport zones per UTC pickup month, with median and 90th-percentile duration.

    ``direction`` is ``from_airport`` when the pickup zone is an airport zone
    (``service_zone`` = Airports) and ``to_airport`` when the drop-off zone is
    (a trip between airports counts in both). Durations are signed whole
    seconds; trips without a drop-off are left out. Percentiles come from a
    mergeable sketch, so each month is summarised without gathering its trips.
    """
    t = TripTables(spark, tables_dir)
    airports = joins.broadcast_if_small(
        t.zones().where(F.col("service_zone") == "Airports").select(F.col("LocationID").alias("__airport")))
    hv = t.hv_trips().where(F.col(DROPOFF).isNotNull()).select(
        "PULocationID", "DOLocationID", tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month"),
        tp.whole_seconds(PICKUP, DROPOFF).alias("seconds"))
    legs = [
        hv.join(airports, hv["PULocationID"] == airports["__airport"], "left_semi")
          .withColumn("direction", F.lit("from_airport")),
        hv.join(airports, hv["DOLocationID"] == airports["__airport"], "left_semi")
          .withColumn("direction", F.lit("to_airport")),
    ]
    trips = agg.union_all(legs)
    q = F.percentile_approx("seconds", [0.5, 0.9], PERCENTILE_ACCURACY)
    return trips.groupBy("direction", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("__q")).select(
        "direction", "year", "month", "trips",
        F.col("__q")[0].alias("median_seconds"), F.col("__q")[1].alias("p90_seconds"))


def shared_ride_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base and UTC pickup month: trips, shared-ride trips (``SR_Flag`` = 1) and their share."""
    hv = _hv(spark, tables_dir)
    counts = hv.groupBy(BASE, tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == "1").alias("shared_trips"))
    return counts.withColumn("shared_share", F.col("shared_trips").cast("double") / F.col("trips"))


SHARED_RIDE_RATE_SQL = """
SELECT dispatching_base_num, CAST(year(timezone('UTC', pickup_datetime)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE "SR_Flag" = '1') AS shared_trips,
       CAST(count(*) FILTER (WHERE "SR_Flag" = '1') AS DOUBLE) / count(*) AS shared_share
FROM hv_trips GROUP BY 1, 2, 3
"""


def base_zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base and UTC pickup month: trips and distinct pickup zone ids served.

    A base serving far more zones than usual may be working outside its
    area. Distinct zones are counted in two aggregation steps over
    (base, month, zone) pairs, so the busiest base collapses map-side.
    """
    hv = _hv(spark, tables_dir).withColumns({"year": tp.year_of(PICKUP), "month": tp.month_of(PICKUP)})
    return agg.rows_and_distinct(hv, [BASE, "year", "month"], "PULocationID", "trips", "pickup_zones")


BASE_ZONE_COVERAGE_SQL = """
SELECT dispatching_base_num, CAST(year(timezone('UTC', pickup_datetime)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS month, count(*) AS trips,
       count(DISTINCT "PULocationID") AS pickup_zones
FROM hv_trips GROUP BY 1, 2, 3
"""


def borough_flows_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-volume trips between pickup and drop-off boroughs per UTC month.

    Both ids must match a zone. Trips are counted per (pickup id, drop-off
    id, month) first, so only those rows meet the broadcast zone lookup.
    """
    t = TripTables(spark, tables_dir)
    per_ids = t.hv_trips().groupBy(
        "PULocationID", "DOLocationID", tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month"),
    ).agg(F.count(F.lit(1)).alias("__n"))
    named = joins.join_zone_pair(per_ids, t.zones())
    return named.groupBy("pickup_borough", "dropoff_borough", "year", "month").agg(
        F.sum("__n").cast("long").alias("trips"))


BOROUGH_FLOWS_BY_MONTH_SQL = """
SELECT pz."Borough" AS pickup_borough, dz."Borough" AS dropoff_borough,
       CAST(year(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', t.pickup_datetime)) AS INTEGER) AS month, count(*) AS trips
FROM hv_trips t
JOIN taxi_zones pz ON t."PULocationID" = pz."LocationID"
JOIN taxi_zones dz ON t."DOLocationID" = dz."LocationID"
GROUP BY 1, 2, 3, 4
"""


def base_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base and UTC month: trips and the number of days with at least one pickup."""
    hv = _hv(spark, tables_dir).withColumns({
        "year": tp.year_of(PICKUP), "month": tp.month_of(PICKUP), "pickup_date": tp.calendar_date(PICKUP)})
    return agg.rows_and_distinct(hv, [BASE, "year", "month"], "pickup_date", "trips", "active_days")


BASE_ACTIVE_DAYS_SQL = """
SELECT dispatching_base_num, CAST(year(timezone('UTC', pickup_datetime)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS month, count(*) AS trips,
       count(DISTINCT CAST(timezone('UTC', pickup_datetime) AS DATE)) AS active_days
FROM hv_trips GROUP BY 1, 2, 3
"""
