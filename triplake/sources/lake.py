"""Read months of one service from the lake laid out as service=/year=/month=.

The selection names only partition columns, so Spark lists and reads just
the chosen month folders; absent months contribute nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.session import configure


def scan_months(spark: SparkSession, lake_root: str, service: str, year: int,
                months: Sequence[int]) -> DataFrame:
    """Rows stored under the chosen months, with ``year`` and ``month`` from their folders."""
    configure(spark)
    df = spark.read.schema(schemas.lake_schema(service)).parquet(f"{lake_root.rstrip('/')}/service={service}")
    chosen = df.where((F.col("year") == F.lit(int(year))) & F.col("month").isin([int(m) for m in months]))
    data_cols = [c for c in chosen.columns if c not in ("year", "month")]
    return chosen.select(*data_cols, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
