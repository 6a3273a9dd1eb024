"""Append chosen months of trips to one warehouse table.

Months are loaded in the order given, each as one append to the same named
table (created by the first append when absent).  Rows are counted while
they are written, and the table size is read after each month, as a load
report.  Appending is not idempotent: a rerun appends the months again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from triplake import schemas
from triplake.functions import timeparts as tp
from triplake.session import configure, run_database
from triplake.sinks.tables import append_counted
from triplake.sources.tables import TripTables

LOAD_REPORT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("table_rows", T.LongType()),
])


def append_months(spark: SparkSession, trips: DataFrame, pickup_col: str, table: str, year: int,
                  months: Sequence[int]) -> DataFrame:
    """Append each month's trips to ``table``; one report row per month."""
    report = []
    for month in months:
        added = append_counted(trips.where(tp.in_month(pickup_col, year, month)), table)
        total = spark.table(table).count()
        report.append((int(year), int(month), added, total))
    return spark.createDataFrame(report, LOAD_REPORT)


def load_yellow_months(spark: SparkSession, tables_dir: str, year: int = 2019,
                       months: Sequence[int] = (2, 3), table: str | None = None) -> DataFrame:
    """Load yellow trips of the chosen months into one table (new by default)."""
    configure(spark)
    target = table or f"{run_database(spark, 'warehouse')}.yellow_trips"
    yellow = TripTables(spark, tables_dir).yellow_trips()
    return append_months(spark, yellow, schemas.service("yellow").pickup, target, year, months)
