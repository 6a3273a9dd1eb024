"""Find one schema for all monthly files of a service, and read every month under it.

The layouts of monthly files drift: columns come and go or change their order,
and a column of whole numbers turns up with decimals.  Every value is given the
narrowest type that it fits; the widest of these is the type of a file's column,
and over all files that of the service's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import csvtext
from triplake.operators.joins import broadcast_if_small
from triplake.session import configure, run_folder
from triplake.sources.landed import LandedFiles, field
from triplake.sources.tables import TripTables

TYPES = ["int", "bigint", "double", "timestamp", "string"]
NUMBERS = 3
"""The first so many types hold one another; any two others only share text."""


def narrowest_type(text: Column) -> Column:
    """The place in ``TYPES`` of the first type that a text fits."""
    whole = text.rlike(csvtext.WHOLE_NUMBER_PATTERN)
    return (F.when(whole & text.try_cast("int").isNotNull(), 0).when(whole & text.try_cast("bigint").isNotNull(), 1)
            .when(text.rlike(csvtext.DECIMAL_PATTERN), 2).when(csvtext.is_clock_time(text), 3).otherwise(4))


def common_type(low: Column, high: Column) -> Column:
    """The first type that fits values whose narrowest types range from ``low`` to ``high``; null without values."""
    mixed = (low < NUMBERS) & (high >= NUMBERS)
    return F.get(F.array(*map(F.lit, TYPES)), F.when(mixed, len(TYPES) - 1).otherwise(high))


def named_headers(files: LandedFiles) -> DataFrame:
    """Each file's service, field count and column ``names`` in lower case; a name given twice counts once."""
    headers = files.headers().where(F.col("service").isNotNull())
    names = F.transform("header", lambda name, at: F.when(
        csvtext.unquote(name) == "", F.concat(F.lit("_c"), at)).otherwise(F.lower(csvtext.unquote(name))))
    return headers.select("file_path", "service", "field_count", names.alias("names"))


def column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file and column: present values, the file's type and the service's type."""
    places = headers.select("service", "file_path", F.posexplode("names").alias("at", "column_name"), "names").where(
        F.array_position("names", F.col("column_name")) == F.col("at") + 1).drop("names")
    values = lines.select("file_path", F.posexplode("fields").alias("at", "value")).select(
        "file_path", "at", csvtext.null_if_token(csvtext.unquote("value")).alias("value")).where("value IS NOT NULL")
    kind = narrowest_type(F.col("value"))
    found = values.groupBy("file_path", "at").agg(
        F.count(F.lit(1)).alias("present"), F.min(kind).alias("low"), F.max(kind).alias("high"))
    per_file = places.join(found, ["file_path", "at"], "left")
    merged = per_file.groupBy("service", "column_name").agg(F.min("low").alias("all_low"), F.max("high").alias("all_high"))
    return per_file.join(merged, ["service", "column_name"]).select(
        "service", "file_path", "column_name", F.coalesce("present", F.lit(0)).alias("present"),
        common_type(F.col("low"), F.col("high")).alias("file_type"),
        F.coalesce(common_type(F.col("all_low"), F.col("all_high")), F.lit("string")).alias("merged_type"))


def merge_month_schemas(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all rows of each service under ``<out_root>/<service>``; report the types of each file's columns.

    A column that a file lacks is null in its rows.  ``file_path`` tells where a row is from.
    """
    configure(spark)
    tables, root = TripTables(spark, tables_dir), (out_root or run_folder(spark, "merged_months")).rstrip("/")
    files = LandedFiles(tables.raw_csv_lines())
    headers = tables.staged(named_headers(files), "month-headers")
    lines = files.data_lines().join(broadcast_if_small(headers), "file_path").where(F.size("fields") == F.col("field_count"))
    types = tables.staged(column_types(lines, headers), "month-types")
    merged: dict[str, dict[str, str]] = {}
    for row in types.select("service", "column_name", "merged_type").distinct().orderBy("column_name").collect():
        merged.setdefault(row.service, {})[row.column_name] = row.merged_type
    for service, columns in merged.items():
        texts = lines.where(F.col("service") == service).select("file_path", *(
            csvtext.null_if_token(field(F.col("fields"), F.nullif(F.array_position("names", name), F.lit(0)).cast("int")))
            .alias(name) for name in columns))
        typed = texts.select("file_path", *(csvtext.typed_value(F.col(f"`{name}`"), kind).alias(name)
                                            for name, kind in columns.items()))
        typed.write.mode("overwrite").parquet(f"{root}/{service}")
    return types
