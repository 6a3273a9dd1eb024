"""Write every trip service into one lake laid out as service=/year=/month=.

Each service keeps its own columns and types under its own ``service=``
folder.  Year and month come from the UTC pickup time.  Rows are first
rebalanced by month: the number of files follows the amount of data, not the
number of input splits, and a busy month is written by many tasks in
parallel.  Every file is ordered by pickup time (tight row-group statistics
for time filters) and capped at ``max_records_per_file`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import timeparts as tp
from triplake.operators.aggregates import union_all
from triplake.session import configure, run_folder
from triplake.sources.tables import TripTables

MAX_RECORDS_PER_FILE = 5_000_000


def write_service(trips: DataFrame, service: str, lake_root: str,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Write one service's trips under ``<lake>/service=<service>/year=/month=``."""
    pickup = schemas.service(service).pickup
    path = f"{lake_root.rstrip('/')}/service={service}"
    out = trips.withColumns({"year": tp.year_of(pickup), "month": tp.month_of(pickup)})
    (out.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", pickup).write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year", "month").parquet(path))
    return path


def read_service(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """All rows of a service in the lake; none when it has no month yet."""
    return spark.read.schema(schemas.lake_schema(service)).parquet(f"{lake_root.rstrip('/')}/service={service}")


def rows_per_partition(spark: SparkSession, lake_root: str, services) -> DataFrame:
    """Rows stored under each (service, year, month) folder of the lake."""
    parts = []
    for name in services:
        df = read_service(spark, lake_root, name)
        parts.append(df.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("service"), "year", "month", "rows"))
    return union_all(parts)


def write_trip_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write all four services into one lake and report rows per partition."""
    configure(spark)
    lake = lake_root or run_folder(spark, "trip_lake")
    tables = TripTables(spark, tables_dir)
    for name in schemas.SERVICE_ORDER:
        write_service(tables.service(name), name, lake)
    return rows_per_partition(spark, lake, schemas.SERVICE_ORDER)
