"""Readers for the trip tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import schemas
from triplake.session import configure, run_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet files or folders (a plain scan, pruned lazily)."""
    return spark.read.parquet(*paths)


class TripTables:
    """The trip tables of one folder: ``<tables_dir>/<name>.parquet``.

    Scans are lazy, so a query that needs two columns reads two columns.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.tables_dir, name))

    def staged(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result to the shared work folder and read it back."""
        path = run_folder(self.spark, label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def service(self, name: str) -> DataFrame:
        return self.table(schemas.service(name).table)

    def hv_trips(self) -> DataFrame:
        return self.table("hv_trips")

    def fhv_trips(self) -> DataFrame:
        return self.table("fhv_trips")

    def green_trips(self) -> DataFrame:
        return self.table("green_trips")

    def yellow_trips(self) -> DataFrame:
        return self.table("yellow_trips")

    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    def raw_csv_lines(self) -> DataFrame:
        return self.table("raw_csv_lines")

    def file_listing(self) -> DataFrame:
        return self.table("file_listing")
