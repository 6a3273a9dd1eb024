"""Catalog tables: append-or-create loads, create-as-select and laid-out copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def append_counted(df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` (creating it when absent); return rows written.

    The rows are counted while they are written (an observed metric), so the
    input is read once.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format("parquet").saveAsTable(table)
    return int(obs.get["rows"])


def create_table_as(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Materialise ``source`` as a new Parquet table; fails when ``table`` exists."""
    spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {source}")
    return spark.table(table)


def save_partitioned_clustered(df: DataFrame, table: str, partition_col: str, cluster_col: str | None) -> None:
    """Save ``df`` as a table partitioned by ``partition_col``, files sorted by ``cluster_col``.

    Rows are rebalanced by the partition column, so tasks and files follow the
    amount of data, and a busy partition value is split over several tasks.
    Each output file holds one sorted run of the cluster column.
    """
    keys = [partition_col] + ([cluster_col] if cluster_col else [])
    balanced = df.hint("rebalance", partition_col)
    balanced.sortWithinPartitions(*keys).write.format("parquet").partitionBy(partition_col).saveAsTable(table)


def replace_table(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Make ``df`` the whole content of ``table``, in one step; return the table.

    The rows are written to a new folder under ``folder`` first, and only then
    does the catalog point the table there.  Readers see the old rows or the
    new ones, and a run that stops halfway leaves the old ones.  Earlier folders
    stay for readers that still use them.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    elif [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{table} has other columns than the rows that are to replace it")
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    return spark.table(table)
