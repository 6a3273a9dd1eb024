"""Reports that cover all four trip services at once.

Each service is read and aggregated on its own (their schemas differ) and
the small per-service results are unioned.  Nothing here shuffles raw trips:
every aggregate is partial inside each task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import timeparts as tp
from triplake.operators import aggregates as agg
from triplake.operators import joins
from triplake.sources.tables import TripTables

TRIP_TABLES = ["hv_trips", "fhv_trips", "green_trips", "yellow_trips"]

# Start of the service period and the first instant after it (UTC).
PERIOD_START = "2019-01-01 00:00:00"
PERIOD_END = "2022-01-01 00:00:00"


def _services(spark: SparkSession, tables_dir: str):
    t = TripTables(spark, tables_dir)
    for name in schemas.SERVICE_ORDER:
        yield schemas.service(name), t.service(name)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each trip table."""
    t = TripTables(spark, tables_dir)
    return agg.union_all(agg.table_shape(t.table(name), name) for name in TRIP_TABLES)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column of each trip table."""
    t = TripTables(spark, tables_dir)
    names = TRIP_TABLES + ["taxi_zones"]
    return agg.union_all(agg.column_profile(t.table(name), name) for name in names)


def daily_trips_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per UTC pickup date for each service."""
    parts = []
    for svc, df in _services(spark, tables_dir):
        parts.append(df.groupBy(tp.calendar_date(svc.pickup).alias("pickup_date"))
                     .agg(F.count(F.lit(1)).alias("trips"))
                     .select(F.lit(svc.name).alias("service"), "pickup_date", "trips"))
    return agg.union_all(parts)


DAILY_TRIPS_BY_SERVICE_SQL = """
SELECT 'fhvhv' AS service, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips
FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'fhv', CAST(timezone('UTC', pickup_datetime) AS DATE), count(*) FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'green', CAST(timezone('UTC', lpep_pickup_datetime) AS DATE), count(*) FROM green_trips GROUP BY 2
UNION ALL
SELECT 'yellow', CAST(timezone('UTC', tpep_pickup_datetime) AS DATE), count(*) FROM yellow_trips GROUP BY 2
"""


def repeated_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies of each trip table."""
    t = TripTables(spark, tables_dir)
    return agg.union_all(agg.repeated_rows(t.table(name), name) for name in TRIP_TABLES)


REPEATED_TRIP_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS extra_copies"
    for name in TRIP_TABLES
)


def invalid_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: rows with a missing, reversed, empty, overlong or out-of-period time."""
    parts = []
    for svc, df in _services(spark, tables_dir):
        p, d = F.col(svc.pickup), F.col(svc.dropoff)
        span = F.unix_micros(d) - F.unix_micros(p)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(d.isNull()).alias("null_dropoff"),
            F.count_if(d < p).alias("reversed"),
            F.count_if(d == p).alias("zero_length"),
            F.count_if(span > F.lit(86_400 * 1_000_000)).alias("over_day"),
            F.count_if((p < tp.text_instant(PERIOD_START)) | (p >= tp.text_instant(PERIOD_END)))
            .alias("outside_period"),
        ).select(F.lit(svc.name).alias("service"), "*"))
    return agg.union_all(parts)


def _invalid_sql(service: str, table: str, p: str, d: str) -> str:
    return (f"SELECT '{service}' AS service, count(*) AS rows, "
            f"count(*) FILTER (WHERE {d} IS NULL) AS null_dropoff, "
            f"count(*) FILTER (WHERE {d} < {p}) AS reversed, "
            f"count(*) FILTER (WHERE {d} = {p}) AS zero_length, "
            f"count(*) FILTER (WHERE epoch_us({d}) - epoch_us({p}) > 86400000000) AS over_day, "
            f"count(*) FILTER (WHERE {p} < TIMESTAMPTZ '2019-01-01 00:00:00+00' "
            f"OR {p} >= TIMESTAMPTZ '2022-01-01 00:00:00+00') AS outside_period FROM {table}")


INVALID_TRIP_TIMES_SQL = "\nUNION ALL\n".join([
    _invalid_sql("fhvhv", "hv_trips", "pickup_datetime", "dropoff_datetime"),
    _invalid_sql("fhv", "fhv_trips", "pickup_datetime", '"dropOff_datetime"'),
    _invalid_sql("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    _invalid_sql("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
])


def zone_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and role: null, unmatched, matched and unknown-borough zone ids.

    Trips are first counted per id (a partial aggregate), and only those few
    rows meet the broadcast zone lookup.
    """
    zones = TripTables(spark, tables_dir).zones()
    dim = joins.broadcast_if_small(
        zones.select(F.col("LocationID").cast("long").alias("__zid"),
                     (F.col("Borough") == F.lit("Unknown")).alias("__unknown"))
        .groupBy("__zid").agg(F.count(F.lit(1)).alias("__copies"), F.max("__unknown").alias("__unknown")))
    parts = []
    for svc, df in _services(spark, tables_dir):
        # One scan per service: each trip yields its (role, id) pairs, counted per pair.
        roles = F.array(
            F.struct(F.lit("pickup").alias("role"), F.col(svc.pickup_zone).cast("long").alias("id")),
            F.struct(F.lit("dropoff").alias("role"), F.col(svc.dropoff_zone).cast("long").alias("id")))
        per_id = (df.select(F.explode(roles).alias("r"))
                  .groupBy(F.col("r.role").alias("role"), F.col("r.id").alias("__id"))
                  .agg(F.count(F.lit(1)).alias("__n")))
        j = per_id.join(dim, per_id["__id"] == dim["__zid"], "left")
        # A global aggregate with one set of counters per role, so both roles
        # get a row even when the table is empty.
        counters = {}
        for role in ("pickup", "dropoff"):
            n = F.when(F.col("role") == role, F.col("__n"))
            counters[role] = [
                F.sum(n).alias(f"{role}_rows"),
                F.sum(F.when(F.col("__id").isNull(), n)).alias(f"{role}_null"),
                F.sum(F.when(F.col("__id").isNotNull() & F.col("__zid").isNull(), n)).alias(f"{role}_unmatched"),
                F.sum(F.when(F.col("__unknown"), n)).alias(f"{role}_unknown"),
                F.sum(F.when(F.col("__zid").isNotNull(), n)).alias(f"{role}_matched"),
            ]
        totals = j.agg(*counters["pickup"], *counters["dropoff"])
        as_long = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        rows = F.array(*[F.struct(
            F.lit(role).alias("role"), as_long(f"{role}_rows").alias("rows"),
            as_long(f"{role}_null").alias("null_ids"), as_long(f"{role}_unmatched").alias("unmatched_ids"),
            as_long(f"{role}_unknown").alias("unknown_borough"), as_long(f"{role}_matched").alias("matched"))
            for role in ("pickup", "dropoff")])
        parts.append(totals.select(F.explode(rows).alias("r")).select(
            F.lit(svc.name).alias("service"), "r.role", "r.rows", "r.null_ids", "r.unmatched_ids",
            "r.unknown_borough", "r.matched"))
    return agg.union_all(parts)


def _zone_check_sql(service: str, table: str, role: str, col: str) -> str:
    return (f"SELECT '{service}' AS service, '{role}' AS role, count(*) AS rows, "
            f"count(*) FILTER (WHERE t.{col} IS NULL) AS null_ids, "
            f"count(*) FILTER (WHERE t.{col} IS NOT NULL AND z.\"LocationID\" IS NULL) AS unmatched_ids, "
            f"count(*) FILTER (WHERE z.\"Borough\" = 'Unknown') AS unknown_borough, "
            f"count(*) FILTER (WHERE z.\"LocationID\" IS NOT NULL) AS matched "
            f"FROM {table} t LEFT JOIN taxi_zones z ON t.{col} = z.\"LocationID\"")


ZONE_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join([
    _zone_check_sql("fhvhv", "hv_trips", "pickup", '"PULocationID"'),
    _zone_check_sql("fhvhv", "hv_trips", "dropoff", '"DOLocationID"'),
    _zone_check_sql("fhv", "fhv_trips", "pickup", '"PUlocationID"'),
    _zone_check_sql("fhv", "fhv_trips", "dropoff", '"DOlocationID"'),
    _zone_check_sql("green", "green_trips", "pickup", '"PULocationID"'),
    _zone_check_sql("green", "green_trips", "dropoff", '"DOLocationID"'),
    _zone_check_sql("yellow", "yellow_trips", "pickup", '"PULocationID"'),
    _zone_check_sql("yellow", "yellow_trips", "dropoff", '"DOLocationID"'),
])


def global_max(spark: SparkSession, tables_dir: str, expression: str = "trip_distance") -> DataFrame:
    """Largest value of an expression over all yellow trips (null when none)."""
    yellow = TripTables(spark, tables_dir).yellow_trips()
    return agg.global_max(yellow, F.expr(expression), "max_distance")


GLOBAL_MAX_SQL = "SELECT max(trip_distance) AS max_distance FROM yellow_trips"

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS column_count FROM {name}"
    for name in TRIP_TABLES
)


def hourly_pickups_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service and UTC hour of day of pickup (0-23), for sizing peak capacity."""
    parts = []
    for svc, df in _services(spark, tables_dir):
        parts.append(df.groupBy(F.hour(svc.pickup).alias("pickup_hour"))
                     .agg(F.count(F.lit(1)).alias("trips"))
                     .select(F.lit(svc.name).alias("service"), "pickup_hour", "trips"))
    return agg.union_all(parts)


HOURLY_PICKUPS_BY_SERVICE_SQL = """
SELECT 'fhvhv' AS service, CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM hv_trips GROUP BY 2
UNION ALL
SELECT 'fhv', CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER), count(*) FROM fhv_trips GROUP BY 2
UNION ALL
SELECT 'green', CAST(hour(timezone('UTC', lpep_pickup_datetime)) AS INTEGER), count(*) FROM green_trips GROUP BY 2
UNION ALL
SELECT 'yellow', CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER), count(*) FROM yellow_trips GROUP BY 2
"""


# Money columns are dollars with cents: summed as decimals, so totals are exact.
MONEY = "decimal(20,2)"


def tip_share_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi service, payment type and UTC pickup month: trips, fares, tips and tips per fare dollar.

    ``tip_share`` is total tips over total fares, null when fares sum to zero.
    """
    parts = []
    for name in ("green", "yellow"):
        svc = schemas.service(name)
        df = TripTables(spark, tables_dir).service(name)
        sums = df.groupBy(F.col("payment_type").cast("long").alias("payment_type"),
                          tp.year_of(svc.pickup).alias("year"), tp.month_of(svc.pickup).alias("month")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("fare_amount").cast(MONEY)).alias("fare_total"),
            F.sum(F.col("tip_amount").cast(MONEY)).alias("tip_total"))
        parts.append(sums.select(
            F.lit(name).alias("service"), "payment_type", "year", "month", "trips", "fare_total", "tip_total",
            F.when(F.col("fare_total") != 0,
                   F.col("tip_total").cast("double") / F.col("fare_total").cast("double"))
            .alias("tip_share")))
    return agg.union_all(parts)


def _tip_share_sql(service: str, table: str, pickup: str) -> str:
    return (f"SELECT '{service}' AS service, CAST(payment_type AS BIGINT) AS payment_type, "
            f"CAST(year(timezone('UTC', {pickup})) AS INTEGER) AS year, "
            f"CAST(month(timezone('UTC', {pickup})) AS INTEGER) AS month, count(*) AS trips, "
            f"sum(CAST(fare_amount AS DECIMAL(20,2))) AS fare_total, "
            f"sum(CAST(tip_amount AS DECIMAL(20,2))) AS tip_total, "
            f"CASE WHEN sum(CAST(fare_amount AS DECIMAL(20,2))) <> 0 THEN "
            f"CAST(sum(CAST(tip_amount AS DECIMAL(20,2))) AS DOUBLE) / "
            f"CAST(sum(CAST(fare_amount AS DECIMAL(20,2))) AS DOUBLE) END AS tip_share "
            f"FROM {table} GROUP BY 2, 3, 4")


TIP_SHARE_BY_PAYMENT_SQL = "\nUNION ALL\n".join([
    _tip_share_sql("green", "green_trips", "lpep_pickup_datetime"),
    _tip_share_sql("yellow", "yellow_trips", "tpep_pickup_datetime"),
])


def trip_speed_outliers(spark: SparkSession, tables_dir: str, max_mph: float = 100.0) -> DataFrame:
    """Per taxi service and UTC pickup month: trips, and trips whose average speed exceeds ``max_mph``.

    Speed is distance (miles) over the signed whole-second duration; only
    trips with a positive duration and a distance are judged.
    """
    parts = []
    for name in ("green", "yellow"):
        svc = schemas.service(name)
        df = TripTables(spark, tables_dir).service(name)
        seconds = tp.whole_seconds(svc.pickup, svc.dropoff)
        too_fast = (seconds > 0) & (F.col("trip_distance") * F.lit(3600.0) / seconds > F.lit(float(max_mph)))
        parts.append(df.groupBy(tp.year_of(svc.pickup).alias("year"), tp.month_of(svc.pickup).alias("month"))
                     .agg(F.count(F.lit(1)).alias("trips"), F.count_if(too_fast).alias("too_fast"))
                     .select(F.lit(name).alias("service"), "year", "month", "trips", "too_fast"))
    return agg.union_all(parts)


def _speed_sql(service: str, table: str, p: str, d: str) -> str:
    secs = f"trunc((epoch_us({d}) - epoch_us({p})) / 1000000)"
    return (f"SELECT '{service}' AS service, CAST(year(timezone('UTC', {p})) AS INTEGER) AS year, "
            f"CAST(month(timezone('UTC', {p})) AS INTEGER) AS month, count(*) AS trips, "
            f"count(*) FILTER (WHERE {secs} > 0 AND trip_distance * 3600.0 / {secs} > 100.0) AS too_fast "
            f"FROM {table} GROUP BY 2, 3")


TRIP_SPEED_OUTLIERS_SQL = "\nUNION ALL\n".join([
    _speed_sql("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    _speed_sql("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
])


# Charge columns whose sum should equal total_amount, per taxi service (tip included).
CHARGE_COLUMNS = {
    "green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "congestion_surcharge"],
    "yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee"],
}


def fare_components_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi service and UTC pickup month: trips, and trips whose total is off by more than a cent.

    Charges are summed as exact decimals with missing charges taken as zero,
    and compared with ``total_amount``.
    """
    parts = []
    for name, charges in CHARGE_COLUMNS.items():
        svc = schemas.service(name)
        df = TripTables(spark, tables_dir).service(name)
        summed = None
        for c in charges:
            v = F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))
            summed = v if summed is None else summed + v
        off = F.abs(F.col("total_amount").cast(MONEY) - summed) > F.lit(0.01).cast(MONEY)
        parts.append(df.groupBy(tp.year_of(svc.pickup).alias("year"), tp.month_of(svc.pickup).alias("month"))
                     .agg(F.count(F.lit(1)).alias("trips"), F.count_if(off).alias("mismatched"))
                     .select(F.lit(name).alias("service"), "year", "month", "trips", "mismatched"))
    return agg.union_all(parts)


def _fare_sql(service: str, table: str, pickup: str) -> str:
    summed = " + ".join(f"coalesce(CAST({c} AS DECIMAL(20,2)), 0)" for c in CHARGE_COLUMNS[service])
    return (f"SELECT '{service}' AS service, CAST(year(timezone('UTC', {pickup})) AS INTEGER) AS year, "
            f"CAST(month(timezone('UTC', {pickup})) AS INTEGER) AS month, count(*) AS trips, "
            f"count(*) FILTER (WHERE abs(CAST(total_amount AS DECIMAL(20,2)) - ({summed})) > 0.01) AS mismatched "
            f"FROM {table} GROUP BY 2, 3")


FARE_COMPONENTS_CHECK_SQL = "\nUNION ALL\n".join([
    _fare_sql("green", "green_trips", "lpep_pickup_datetime"),
    _fare_sql("yellow", "yellow_trips", "tpep_pickup_datetime"),
])


REVENUE_COLUMNS = {"fares": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "total": "total_amount"}


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi service, UTC pickup month and pickup zone name: trips, fares, tips, tolls and totals in dollars.

    Amounts are added as decimals and rounded once, at the end.  Rows are
    summed per zone id first, so only those sums meet the zone lookup.
    """
    tables, parts = TripTables(spark, tables_dir), []
    for name in ("green", "yellow"):
        svc = schemas.service(name)
        keys = [F.lit(name).alias("service"), tp.year_of(svc.pickup).alias("year"), tp.month_of(svc.pickup).alias("month"),
                F.col(svc.pickup_zone).cast("long").alias("PULocationID")]
        parts.append(tables.service(name).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("trips"),
            *(F.sum(F.col(column).cast("decimal(26,6)")).alias(out) for out, column in REVENUE_COLUMNS.items())))
    named = joins.join_pickup_zone(agg.union_all(parts), tables.zones())
    return named.groupBy("service", "year", "month", "Zone").agg(
        F.sum("trips").alias("trips"), *(F.round(F.sum(out), 2).cast("double").alias(out) for out in REVENUE_COLUMNS))


MONTHLY_ZONE_REVENUE_SQL = """
WITH trips AS (
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, "PULocationID", fare_amount, tip_amount, tolls_amount,
           total_amount FROM green_trips
    UNION ALL SELECT 'yellow', tpep_pickup_datetime, "PULocationID", fare_amount, tip_amount, tolls_amount, total_amount
    FROM yellow_trips)
SELECT service, year(timezone('UTC', pickup))::INT AS year, month(timezone('UTC', pickup))::INT AS month, "Zone",
       count(*) AS trips, sum(fare_amount::DECIMAL(18,2))::DOUBLE AS fares, sum(tip_amount::DECIMAL(18,2))::DOUBLE AS tips,
       sum(tolls_amount::DECIMAL(18,2))::DOUBLE AS tolls, sum(total_amount::DECIMAL(18,2))::DOUBLE AS total
FROM trips JOIN taxi_zones ON "PULocationID" = "LocationID" GROUP BY 1, 2, 3, 4
"""
