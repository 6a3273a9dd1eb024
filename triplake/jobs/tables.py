"""Table builds from CSV: typed conversion to Parquet, year tables, zone lookup.

CSV files are read under a schema looked up by name; with header checking
on, Spark verifies each file's header against the schema (names in order,
case ignored) and fails the job on a mismatch.  Conversions write a fixed
number of evenly filled Parquet files; year tables come as an external
table over the files, a materialised copy, and a copy partitioned by pickup
date with files ordered by the affiliated base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake import schemas
from triplake.functions import timeparts as tp
from triplake.operators.aggregates import rows_and_distinct, union_all
from triplake.session import configure
from triplake.sinks.files import CSV_QUOTING, IMPORT_TIMESTAMP_FORMAT, write_parquet_files
from triplake.sinks.tables import create_table_as, save_partitioned_clustered

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": IMPORT_TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
    **CSV_QUOTING,
}


def read_csv_typed(spark: SparkSession, paths, schema_name: str, **options) -> DataFrame:
    """Read CSV files under the named schema, checking each file's header."""
    schema = schemas.schema_by_name(schema_name)
    opts = dict(CSV_READ_OPTIONS, **options)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).options(**opts).csv(paths)


def convert_csv_to_parquet(spark: SparkSession, csv_paths, schema_name: str, out_path: str,
                           files: int = 12) -> DataFrame:
    """Rewrite typed CSV as ``files`` even Parquet files at ``out_path``; read them back."""
    configure(spark)
    df = read_csv_typed(spark, csv_paths, schema_name, mode="FAILFAST")
    write_parquet_files(df, out_path, files)
    return spark.read.parquet(out_path)


def load_zone_lookup(spark: SparkSession, csv_path: str, table_path: str, schema_name: str = "zones") -> DataFrame:
    """Replace the zone table at ``table_path`` with the zone CSV read under its schema."""
    configure(spark)
    zones = read_csv_typed(spark, csv_path, schema_name, mode="FAILFAST")
    zones.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def create_external_csv_table(spark: SparkSession, table: str, pattern: str, schema_name: str) -> DataFrame:
    """(Re)create an unmanaged table over CSV files matching ``pattern``; no data is copied.

    Dropping an unmanaged table removes only its definition, never the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    schema: T.StructType = schemas.schema_by_name(schema_name)
    spark.catalog.createTable(table, path=pattern, source="csv", schema=schema,
                              **CSV_READ_OPTIONS)
    return spark.table(table)


def table_summary(spark: SparkSession, kind: str, table: str, distinct_col: str) -> DataFrame:
    counts = rows_and_distinct(spark.table(table), [], distinct_col, "row_count", "distinct_bases")
    return counts.select(F.lit(kind).alias("table_kind"), "row_count", "distinct_bases")


def build_year_tables(spark: SparkSession, database: str, pattern: str, schema_name: str = "fhv",
                      pickup_col: str = "pickup_datetime", cluster_col: str = "Affiliated_base_number",
                      prefix: str = "fhv_2019") -> DataFrame:
    """External, materialised and date-partitioned tables over a year of CSV files.

    Returns one summary row per table: rows and exact distinct ``cluster_col``.
    """
    configure(spark)
    external = f"{database}.{prefix}_external"
    plain = f"{database}.{prefix}"
    partitioned = f"{database}.{prefix}_partitioned"
    create_external_csv_table(spark, external, pattern, schema_name)
    create_table_as(spark, plain, external)
    dated = spark.table(plain).withColumn("pickup_date", tp.calendar_date(pickup_col))
    save_partitioned_clustered(dated, partitioned, "pickup_date", cluster_col)
    return union_all([
        table_summary(spark, "external", external, cluster_col),
        table_summary(spark, "materialised", plain, cluster_col),
        table_summary(spark, "partitioned", partitioned, cluster_col),
    ])
