"""Keep a copy of the landed for-hire trips, by pickup date, up to date with the files that land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.session import configure, run_folder
from triplake.sinks.datedcopy import DatedCopy
from triplake.sources.landed import LandedFiles, typed_fields, with_field_texts
from triplake.sources.tables import TripTables

FILE_PATTERN = r"(^|/)fhv_tripdata_(\d{4}-\d{2})\.csv\.gz$"


def landed_files(raw_lines: DataFrame, last_month: str | None = None) -> list[str]:
    """For-hire files with the for-hire layout, whatever its case, up to a month (``yyyy-mm``) if one is given."""
    headers = LandedFiles(raw_lines.where(F.col("file_path").rlike(FILE_PATTERN))).headers()
    layout = [name.lower() for name in schemas.service("fhv").columns]
    fits = F.transform("header", F.lower) == F.array(*map(F.lit, layout))
    if last_month:
        fits &= F.regexp_extract("file_path", FILE_PATTERN, 2) <= last_month
    return [r.file_path for r in headers.where(fits).select("file_path").collect()]


def landed_trips(raw_lines: DataFrame, files: list[str]) -> DataFrame:
    """The typed trips of landed files: their data lines with a field for each column."""
    schema = schemas.schema_by_name("fhv")
    lines = LandedFiles(raw_lines.where(F.col("file_path").isin(files))).data_lines()
    return typed_fields(with_field_texts(lines.where(F.size("fields") == len(schema)), len(schema)), schema)


def refresh_dated_trip_copy(spark: SparkSession, tables_dir: str, first_until: str = "2019-03",
                            root: str | None = None) -> DataFrame:
    """Refresh the copy with the files up to a month, then twice with all files; report each date.

    Returns ``pickup_date``, its ``trips``, the ``first_trips`` among them that
    the first refresh wrote, and ``times_written``, how many refreshes wrote it.
    """
    raw = TripTables(configure(spark), tables_dir).raw_csv_lines()
    copy = DatedCopy(spark, root or run_folder(spark, "dated_trips"), schemas.schema_by_name("fhv"),
                     "pickup_datetime", "Affiliated_base_number")
    for files in (landed_files(raw, first_until), landed_files(raw), landed_files(raw)):
        copy.refresh(files, lambda new: landed_trips(raw, new))
    by_refresh = copy.trips().groupBy("pickup_date", "refresh").agg(F.count(F.lit(1)).alias("n"))
    first = F.sum(F.when(F.col("refresh") == 1, F.col("n")).otherwise(0)) if landed_files(raw, first_until) else F.lit(0)
    return by_refresh.groupBy("pickup_date").agg(
        F.sum("n").alias("trips"), first.cast("long").alias("first_trips"),
        F.count(F.lit(1)).cast("int").alias("times_written"))
