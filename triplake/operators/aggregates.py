"""Aggregations used by the trip reports.

All of them are plain ``groupBy``/``agg`` plans: Spark aggregates partially
inside each task before the shuffle, so a hot key (one base or zone holding
a large share of the rows) is collapsed map-side and never lands in one task
as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row with the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: list[str], counted: str | None = None,
                rows_name: str = "trips", counted_name: str = "affiliated") -> DataFrame:
    """Rows per group, and optionally non-null values of ``counted`` per group."""
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    if counted is not None:
        aggs.append(F.count(F.col(counted)).alias(counted_name))
    return df.groupBy(*keys).agg(*aggs)


def global_max(df: DataFrame, expr: Column | str, name: str) -> DataFrame:
    """Largest value of an expression; null when no value is present."""
    e = F.col(expr) if isinstance(expr, str) else expr
    return df.agg(F.max(e).alias(name))


def group_max(df: DataFrame, keys: list[str], measure: str, name: str) -> DataFrame:
    """Largest ``measure`` per group; nulls ignored, null when none present."""
    return df.groupBy(*keys).agg(F.max(measure).alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included, compared exactly."""
    return df.select(column).distinct()


def count_distinct(df: DataFrame, column: str, name: str = "distinct_values") -> DataFrame:
    """Exact number of distinct non-null values (0 on empty input)."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def rows_and_distinct(df: DataFrame, keys: list[str], column: str, rows_name: str,
                      distinct_name: str) -> DataFrame:
    """Rows and exact distinct non-null ``column`` values per group (one row when ``keys`` is empty).

    Two aggregation steps: the first groups by (keys, value) - partial inside
    each task, so a hot value collapses before the shuffle - and the second
    counts the values per group.  Only (group, value) pairs are shuffled, and
    no row is duplicated as in the generic distinct-aggregate rewrite.
    """
    pairs = df.groupBy(*keys, F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(*keys).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias(rows_name),
        F.count("__v").alias(distinct_name))


def approx_distinct(column: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values, as a double.

    ``rsd`` 0.01 keeps the estimate well inside 10% of the exact count; the
    sketch has a fixed size per group, so it scales to any number of rows.
    """
    return F.approx_count_distinct(F.col(column), rsd).cast("double")


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column count of one table (the row count reads only footers)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def spark_type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, type, position and non-null count of every column of one table.

    One aggregation pass counts all columns at once; the wide row is then
    unpivoted into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(spark_type_name(f.dataType)).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.position", "e.column_name", "e.data_type", "e.non_null", "rows",
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and extra copies of one table.

    Grouping on every column treats nulls as equal; copies are collapsed by
    the partial aggregation before the shuffle, so even a group of copies
    holding a large share of the table costs one counter per task.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
