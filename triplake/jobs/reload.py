"""Reload months into a table partitioned by pickup year and month.

Writing with dynamic partition overwrite replaces exactly the partitions a
load touches: reloading a month replaces that month only, and the others
stay as they were, so reruns never duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions import timeparts as tp
from triplake.session import configure, run_folder
from triplake.sources.tables import TripTables

PARTITION_COLUMNS = ["pickup_year", "pickup_month"]


def load_months(trips: DataFrame, pickup_col: str, path: str, months: Iterable[tuple[int, int]]) -> None:
    """Write the trips of the given (year, month) pairs, replacing only those partitions."""
    months = list(months)
    cond = None
    for year, month in months:
        c = tp.in_month(pickup_col, year, month)
        cond = c if cond is None else cond | c
    chosen = trips.where(cond if cond is not None else F.lit(False))
    out = chosen.withColumns({"pickup_year": tp.year_of(pickup_col), "pickup_month": tp.month_of(pickup_col)})
    (out.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS).parquet(path))


def replace_months_reload(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load green trips of 2019-01..06, reload 2019-03 and 2019-04, return the table."""
    configure(spark)
    target = path or run_folder(spark, "green_by_month")
    green = TripTables(spark, tables_dir).green_trips()
    pickup = "lpep_pickup_datetime"
    load_months(green, pickup, target, [(2019, m) for m in range(1, 7)])
    load_months(green, pickup, target, [(2019, 3), (2019, 4)])
    schema = T.StructType([*green.schema.fields, *(T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS)])
    return spark.read.schema(schema).parquet(target)
