"""Land one service-month of landed CSV files in the lake as plain CSV.

Files whose header (after dropping an unnamed row-index column) matches the
service's layout are copied - every non-empty data line, bad values
included, minus the index field - to ``<lake>/<service>/<service>_tripdata_
<yyyy>-<mm>.csv``; other files are rejected.  Lines are written in parallel
and every part file starts with the header.  A rerun overwrites the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.session import run_folder
from triplake.sinks.files import write_csv_lines
from triplake.sources.landed import LandedFiles, layout_array
from triplake.sources.tables import TripTables

# The first field of a CSV line: a quoted field or anything up to a comma.
_FIRST_FIELD = r'^("([^"]|"")*"|[^,]*),'


def month_file_name(service: str, year: int, month: int) -> str:
    """``<service>_tripdata_<yyyy>-<mm>.csv.gz`` with the month padded to two digits."""
    return f"{service}_tripdata_{year:04d}-{month:02d}.csv.gz"


def land_month(raw_lines: DataFrame, service: str, year: int, month: int, lake_root: str) -> DataFrame:
    """Copy one service-month to the lake; return one status row per source file."""
    schemas.service(service)
    name = month_file_name(service, year, month)
    # Only the month's files are read past this filter.
    month_lines = raw_lines.where((F.col("file_path") == F.lit(name)) | F.col("file_path").endswith("/" + name))
    files = LandedFiles(month_lines)
    headers = files.headers().withColumn("__ok", F.col("columns") == layout_array(service))
    good = headers.where("__ok").select("file_path", "has_index")
    lines = files.data_with_headers(good)
    text = F.when(F.col("has_index"), F.regexp_replace("text", _FIRST_FIELD, "")).otherwise(F.col("text"))
    target = f"{lake_root.rstrip('/')}/{service}/{name[:-len('.gz')]}"
    header = ",".join(schemas.service(service).columns)
    write_csv_lines(lines.select(text.alias("line")), "line", header, target)
    copied = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("__rows"))
    out = headers.join(copied, "file_path", "left").select(
        "file_path",
        F.when(F.col("__ok"), F.lit("landed")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("__ok"), F.coalesce(F.col("__rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("__ok"), F.size("columns")).cast("int").alias("columns"),
    )
    return out


def land_service_month(spark: SparkSession, tables_dir: str, service: str = "green", year: int = 2019,
                       month: int = 1, lake_root: str | None = None) -> DataFrame:
    """Land one service-month from the landed-lines table into a lake folder."""
    lake = lake_root or run_folder(spark, "lake")
    raw = TripTables(spark, tables_dir).raw_csv_lines()
    return land_month(raw, service, year, month, lake)
