"""Export and layout jobs over whole trip tables.

``csv_round_trip`` writes a table as CSV with a header (values as they are,
nulls empty, timestamps to the microsecond) and reads it back under the
service's declared schema.  ``rewrite_even_files`` rewrites a table as a
fixed number of evenly filled Parquet files and reports their balance.
``rows_per_date_partition`` builds a copy partitioned by pickup date with
files ordered by the affiliated base, and reports rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.jobs.tables import read_csv_typed
from triplake.plans.forhire import build_date_partitioned
from triplake.session import configure, run_database, run_folder
from triplake.sinks.files import export_csv, write_parquet_files
from triplake.sources.tables import TripTables


def csv_round_trip(spark: SparkSession, trips: DataFrame, schema_name: str, path: str) -> DataFrame:
    """Export ``trips`` as CSV at ``path``, then read it back under ``schema_name``."""
    export_csv(trips, path)
    return read_csv_typed(spark, path, schema_name, mode="FAILFAST")


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips exported as CSV and read back: equal to the table."""
    configure(spark)
    green = TripTables(spark, tables_dir).green_trips()
    return csv_round_trip(spark, green, "green", run_folder(spark, "green_csv"))


CSV_EXPORT_SQL = """
SELECT * REPLACE (timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
                  timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime)
FROM green_trips
"""


def rewrite_even_files(spark: SparkSession, trips: DataFrame, path: str, files: int = 12) -> DataFrame:
    """Rewrite ``trips`` as ``files`` Parquet files; one row on the files written."""
    write_parquet_files(trips, path, files)
    per_file = spark.read.parquet(path).groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.min("n").alias("min_file_rows"),
        F.max("n").alias("max_file_rows"),
    )


def parquet_repartition(spark: SparkSession, tables_dir: str, files: int = 12) -> DataFrame:
    """High-volume trips rewritten as twelve even Parquet files; file count and balance."""
    configure(spark)
    hv = TripTables(spark, tables_dir).hv_trips()
    return rewrite_even_files(spark, hv, run_folder(spark, "hv_even"), files)


def rows_per_date_partition(spark: SparkSession, table: str) -> DataFrame:
    """Rows in each pickup-date partition of a date-partitioned table."""
    return spark.table(table).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def ctas_partition_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips copied into a table partitioned by pickup date, clustered by base; rows per date."""
    configure(spark)
    table = f"{run_database(spark, 'tables')}.fhv_by_pickup_date"
    build_date_partitioned(TripTables(spark, tables_dir).fhv_trips(), table)
    return rows_per_date_partition(spark, table)


CTAS_PARTITION_CLUSTER_SQL = """
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips
FROM fhv_trips GROUP BY 1
"""

