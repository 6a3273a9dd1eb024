"""Validate landed CSV files, split good rows from bad lines, and report per file.

A data line is good when its file's header (minus an unnamed index column)
matches the service's layout, it has the header's field count, its pickup
is a real ``yyyy-MM-dd HH:mm:ss`` time and its drop-off is empty or such a
time.  Classified lines are written once to a work table (cutting the
lineage), laid out by service and outcome.  The clean table (typed per
service), the quarantine table (bad lines with file, line number and reason)
and the per-file report each read only their part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import csvtext
from triplake.operators.joins import broadcast_if_small
from triplake.session import configure, run_folder
from triplake.sources.landed import (LandedFiles, field, name_parts, offset, services_named, typed_fields,
                                     with_field_texts)
from triplake.sources.tables import TripTables


def line_problem(header_ok: Column, fields: Column, field_count: Column, has_index: Column) -> Column:
    """Why a data line is bad (``header``, ``field_count``, ``pickup``, ``dropoff``), or null."""
    o = offset(F.coalesce(has_index, F.lit(False)))
    pickup = field(fields, o + 2)
    dropoff = field(fields, o + 3)
    return (F.when(~F.coalesce(header_ok, F.lit(False)), F.lit("header"))
            .when(F.size(fields) != field_count, F.lit("field_count"))
            .when(~csvtext.is_clock_time(pickup), F.lit("pickup"))
            .when(~(F.coalesce(dropoff == F.lit(""), F.lit(False)) | csvtext.is_clock_time(dropoff)),
                  F.lit("dropoff")))


def classify_lines(files: LandedFiles, headers: DataFrame) -> DataFrame:
    """Every line with its file's header facts; data lines also with their problem (if any).

    ``is_data`` marks non-empty lines after the header; header and empty
    lines are kept (unclassified) so the per-file report needs no second
    pass over the lines.
    """
    h = broadcast_if_small(headers.select("file_path", "service", "header_ok", "field_count", "has_index"))
    is_data = (F.col("line_number") > 1) & (F.col("text") != "")
    lines = files.lines.withColumn("is_data", is_data).withColumn(
        "fields", F.when(F.col("is_data"), csvtext.split_fields("text")))
    lines = lines.join(h, "file_path", "left")
    problem = F.when(F.col("is_data"), line_problem(F.col("header_ok"), F.col("fields"), F.col("field_count"),
                                                    F.col("has_index")))
    # The split fields are not kept: re-splitting the good lines later is
    # cheaper than storing every line twice.
    return lines.select("file_path", "line_number", "text", "service", "has_index", "header_ok",
                        "is_data", problem.alias("problem"))


def typed_rows(good: DataFrame, service: str) -> DataFrame:
    """Good lines of one service typed by the service's schema (index field dropped)."""
    schema = schemas.service(service).schema
    keep = ("file_path", "line_number")
    rows = good.where(F.col("service") == service)
    if "fields" not in rows.columns:
        rows = rows.withColumn("fields", csvtext.split_fields("text"))
    texts = with_field_texts(rows, len(schema.fields), offset(F.col("has_index")) + 1, keep)
    return typed_fields(texts, schema, keep)


def validate_files(spark: SparkSession, raw_lines: DataFrame, out_root: str) -> DataFrame:
    """Write clean and quarantine tables under ``out_root``; return the per-file report."""
    out_root = out_root.rstrip("/")
    files = LandedFiles(raw_lines)
    headers = files.headers()
    outcome = (F.when(F.col("problem").isNotNull(), "bad").when(F.col("is_data"), "good").otherwise("no data"))
    lines = classify_lines(files, headers).withColumn("outcome", outcome)
    lines.write.mode("overwrite").partitionBy("outcome", "service").parquet(f"{out_root}/classified")
    classified = spark.read.schema(lines.schema).parquet(f"{out_root}/classified")

    good = classified.where(F.col("outcome") == "good")
    for name in services_named(headers):
        typed_rows(good, name).write.mode("overwrite").parquet(f"{out_root}/clean/service={name}")
    (classified.where(F.col("outcome") == "bad")
        .select("file_path", "line_number", F.col("problem").alias("reason"), F.col("text").alias("line"))
        .write.mode("overwrite").parquet(f"{out_root}/quarantine"))

    report = classified.groupBy("file_path").agg(
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("outcome") == "good").alias("good_rows"),
        F.max("header_ok").alias("header_ok"))
    data_lines = F.col("data_lines").cast("long")
    good_rows = F.col("good_rows").cast("long")
    return report.select(
        "file_path", *name_parts(F.col("file_path")),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        data_lines.alias("data_lines"), good_rows.alias("good_rows"),
        (data_lines - good_rows).alias("bad_rows"))


def validate_raw_csv_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate every landed file of the landed-lines table."""
    configure(spark)
    root = out_root or run_folder(spark, "validated")
    return validate_files(spark, TripTables(spark, tables_dir).raw_csv_lines(), root)
