"""Reports over the other for-hire trips (affiliated bases and locations).

The year and date-range reports filter on half-open pickup ranges, which
reach the Parquet scan as pushed filters; ``active_bases_pruned`` answers the
same question from a copy laid out by pickup date, where the range becomes a
partition filter and only the range's folders are listed and read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp
from triplake.operators import aggregates as agg
from triplake.operators import filters
from triplake.operators.joins import broadcast_if_small
from triplake.session import checkpoint_root, configure, run_folder
from triplake.sinks.datedcopy import DatedCopy
from triplake.sinks.tables import save_partitioned_clustered
from triplake.sources.filesystem import FileSystem
from triplake.sources.tables import TripTables, table_path

PICKUP = "pickup_datetime"
DROPOFF = "dropOff_datetime"
AFFILIATED = "Affiliated_base_number"


def _fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripTables(spark, tables_dir).fhv_trips()


def total_trips(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """For-hire trips picked up in ``year`` (UTC)."""
    return agg.count_rows(_fhv(spark, tables_dir).where(tp.in_year(PICKUP, year)), "trips")


TOTAL_TRIPS_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""


def distinct_bases(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Distinct affiliated bases of ``year``'s trips, null included, exact."""
    return agg.distinct_values(_fhv(spark, tables_dir).where(tp.in_year(PICKUP, year)), AFFILIATED)


DISTINCT_BASES_SQL = """
SELECT DISTINCT "Affiliated_base_number" FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""


def trips_without_locations(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Trips of ``year`` with neither a pickup nor a drop-off zone id."""
    fhv = _fhv(spark, tables_dir).where(tp.in_year(PICKUP, year))
    return agg.count_rows(filters.filter_all_null(fhv, ["PUlocationID", "DOlocationID"]), "trips")


TRIPS_WITHOUT_LOCATIONS_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND "PUlocationID" IS NULL AND "DOlocationID" IS NULL
"""


def active_bases(spark: SparkSession, tables_dir: str, first_day="2019-03-01",
                 last_day="2019-03-31") -> DataFrame:
    """Distinct affiliated bases with a pickup on a day in the closed range."""
    fhv = filters.filter_date_range(_fhv(spark, tables_dir), PICKUP, first_day, last_day)
    return agg.count_distinct(fhv, AFFILIATED, "distinct_aff_base_num")


ACTIVE_BASES_SQL = """
SELECT count(DISTINCT "Affiliated_base_number") AS distinct_aff_base_num FROM fhv_trips
WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""


def build_date_partitioned(trips: DataFrame, table: str, ts_col: str = PICKUP,
                           cluster_col: str | None = AFFILIATED, date_col: str = "pickup_date") -> None:
    """Save ``trips`` as a catalog table partitioned by the UTC date of ``ts_col``.

    The catalog records every partition, so a filter on the date column is
    answered by listing only the matching partition folders.
    """
    dated = trips.withColumn(date_col, tp.calendar_date(ts_col))
    save_partitioned_clustered(dated, table, date_col, cluster_col)


def read_date_range(spark: SparkSession, table: str, first_day, last_day,
                    date_col: str = "pickup_date") -> DataFrame:
    """Rows of a date-partitioned table in ``[first_day, last_day]`` (a partition filter)."""
    first = dt.date.fromisoformat(str(first_day))
    last = dt.date.fromisoformat(str(last_day))
    return spark.table(table).where(F.col(date_col).between(F.lit(first), F.lit(last)))


def dated_copy(spark: SparkSession, tables_dir: str, root: str | None = None) -> DatedCopy:
    """The copy of the for-hire trips by pickup date, up to date with the table's files.

    It stays under ``root`` (default: one place for each table below the shared
    work folder), so a call that finds no new files writes nothing.
    """
    path = table_path(tables_dir, "fhv_trips")
    root = root or f"{checkpoint_root(configure(spark))}/triplake/dated/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    copy = DatedCopy(spark, root, _fhv(spark, tables_dir).schema, PICKUP, AFFILIATED)
    files = {version: file for file, version in FileSystem(spark).versions(path).items()}
    copy.refresh(files, lambda new: spark.read.parquet(*(files[version] for version in new)))
    return copy


def active_bases_pruned(spark: SparkSession, tables_dir: str, first_day="2019-03-01", last_day="2019-03-31",
                        root: str | None = None) -> DataFrame:
    """``active_bases`` answered from the copy by pickup date, reading only the range's partitions."""
    in_range = dated_copy(spark, tables_dir, root).trips().where(
        F.col("pickup_date").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")))
    return agg.count_distinct(in_range, AFFILIATED, "distinct_aff_base_num")


def base_trip_history(spark: SparkSession, tables_dir: str, base: str = "B93901", year: int = 2019,
                      root: str | None = None) -> DataFrame:
    """One affiliated base's trips in a year, from the copy: other years and most other bases' files are skipped."""
    copy = dated_copy(spark, tables_dir, root)
    days = F.col("pickup_date").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))
    return copy.trips().where(days & (F.col(AFFILIATED) == base)).select(*copy.schema.names)


BASE_TRIP_HISTORY_SQL = """
SELECT * REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime,
                  timezone('UTC', "dropOff_datetime") AS "dropOff_datetime")
FROM fhv_trips
WHERE "Affiliated_base_number" = 'B93901' AND year(timezone('UTC', pickup_datetime)) = 2019
"""


def store_daily_bases(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write which affiliated bases had a pickup on each day, as bitmaps over numbered bases.

    Bases are numbered within buckets of at most 32,768, the size of a bitmap.
    """
    daily = _fhv(spark, tables_dir).select(tp.calendar_date(PICKUP).alias("pickup_date"), AFFILIATED).distinct()
    bases = _fhv(spark, tables_dir).select(AFFILIATED).where(F.col(AFFILIATED).isNotNull()).distinct()
    buckets = bases.count() // 16_384 + 1
    number = F.row_number().over(Window.partitionBy("bucket").orderBy(AFFILIATED)) - 1
    numbered = bases.withColumn("bucket", F.pmod(F.xxhash64(AFFILIATED), F.lit(buckets))).withColumn("place", number)
    (daily.join(broadcast_if_small(numbered), AFFILIATED, "left").groupBy("pickup_date", "bucket")
          .agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("bases")).write.parquet(path))


def bases_up_to_each_day(daily: DataFrame, days: int, name: str) -> DataFrame:
    """Distinct bases of the ``days`` days up to each stored day, from the stored bitmaps alone."""
    seen = daily.select("pickup_date").distinct()
    reach = daily.select("bucket", "bases", F.explode(F.sequence(
        F.col("pickup_date"), F.date_add("pickup_date", days - 1))).alias("pickup_date"))
    merged = reach.join(seen, "pickup_date", "left_semi").groupBy("pickup_date", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bases")).alias("n"))
    return merged.groupBy("pickup_date").agg(F.sum("n").alias(name))


def rolling_active_bases(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct affiliated bases of the week and the four weeks up to each day with trips."""
    path = path or run_folder(configure(spark), "daily_bases")
    store_daily_bases(spark, tables_dir, path)
    daily = spark.read.parquet(path)
    return bases_up_to_each_day(daily, 7, "bases_7_days").join(
        bases_up_to_each_day(daily, 28, "bases_28_days"), "pickup_date")


ROLLING_ACTIVE_BASES_SQL = """
WITH daily AS (SELECT DISTINCT CAST(timezone('UTC', pickup_datetime) AS DATE) AS day, "Affiliated_base_number" AS base
               FROM fhv_trips)
SELECT d.day AS pickup_date, count(DISTINCT b.base) FILTER (b.day > d.day - 7) AS bases_7_days,
       count(DISTINCT b.base) AS bases_28_days
FROM (SELECT DISTINCT day FROM daily) d JOIN daily b ON b.day BETWEEN d.day - 27 AND d.day GROUP BY 1
"""


ACTIVE_BASES_PRUNED_SQL = ACTIVE_BASES_SQL


def filter_all_null(spark: SparkSession, tables_dir: str,
                    columns: Sequence[str] = ("PUlocationID", "DOlocationID")) -> DataFrame:
    """For-hire trips in which every listed column is null, all columns."""
    return filters.filter_all_null(_fhv(spark, tables_dir), columns)


_FHV_TIMES_UTC = ("* REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime, "
                  "timezone('UTC', \"dropOff_datetime\") AS \"dropOff_datetime\")")

FILTER_ALL_NULL_SQL = f"""
SELECT {_FHV_TIMES_UTC} FROM fhv_trips WHERE "PUlocationID" IS NULL AND "DOlocationID" IS NULL
"""


def filter_date_range(spark: SparkSession, tables_dir: str, first_day="2019-03-01",
                      last_day="2019-03-31") -> DataFrame:
    """For-hire trips picked up on a day in the closed range, all columns."""
    return filters.filter_date_range(_fhv(spark, tables_dir), PICKUP, first_day, last_day)


FILTER_DATE_RANGE_SQL = f"""
SELECT {_FHV_TIMES_UTC} FROM fhv_trips
WHERE CAST(timezone('UTC', pickup_datetime) AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""


def count_distinct(spark: SparkSession, tables_dir: str, column: str = "dispatching_base_num") -> DataFrame:
    """Exact number of distinct non-null values of one column."""
    return agg.count_distinct(_fhv(spark, tables_dir), column, "distinct_values")


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT dispatching_base_num) AS distinct_values FROM fhv_trips"


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup with its UTC pickup date and drop-off date."""
    return _fhv(spark, tables_dir).select(
        PICKUP, tp.calendar_date(PICKUP).alias("pickup_date"),
        tp.calendar_date(DROPOFF).alias("dropoff_date"))


TIMESTAMP_TO_DATE_SQL = """
SELECT timezone('UTC', pickup_datetime) AS pickup_datetime,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', "dropOff_datetime") AS DATE) AS dropoff_date
FROM fhv_trips
"""


def active_bases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct affiliated bases and trips per UTC pickup date."""
    fhv = _fhv(spark, tables_dir).withColumn("pickup_date", tp.calendar_date(PICKUP))
    return agg.rows_and_distinct(fhv, ["pickup_date"], AFFILIATED, "trips", "bases").select(
        "pickup_date", "bases", "trips")


ACTIVE_BASES_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       count(DISTINCT "Affiliated_base_number") AS bases, count(*) AS trips
FROM fhv_trips GROUP BY 1
"""


def approx_distinct_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct affiliated bases per UTC pickup year and month."""
    fhv = _fhv(spark, tables_dir)
    return fhv.groupBy(tp.year_of(PICKUP).alias("year"), tp.month_of(PICKUP).alias("month")).agg(
        agg.approx_distinct(AFFILIATED).alias("bases_estimate"))
