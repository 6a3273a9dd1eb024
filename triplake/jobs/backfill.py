"""Backfill monthly trip files into the lake.

The wanted files form a grid of services x years x months.  A file counts
as present when the lake listing holds exactly ``<lake>/<service>/<name>``;
otherwise it is loaded when the source listing has a path ending in
``/<service>/<name>``, and reported ``not_found`` when it has none.

Every file is copied by its own small Spark job, several at a time: one task
streams the gzip text from the source into a hidden folder of the lake, and
the finished file then gets its name there in one step.  A file under its name
is therefore complete, and a rerun after a stop copies exactly what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import configure
from triplake.sources.filesystem import FileSystem
from triplake.sources.textfiles import read_gzip_lines

DEFAULT_SERVICES = ("fhv", "yellow", "green")


def month_grid(spark: SparkSession, services: Sequence[str], years: Sequence[int],
               months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """One row per (service, year, month) with the month file's name."""
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in services])).alias("service")).select(
        "service", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")).select(
        "service", "year", F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month"))
    name = F.format_string("%s_tripdata_%04d-%02d.csv.gz", F.col("service"), F.col("year"), F.col("month"))
    return grid.select(F.col("service"), F.col("year").cast("int"), F.col("month").cast("int"), name.alias("file_name"))


def plan_backfill(spark: SparkSession, listing: DataFrame, services: Sequence[str] = DEFAULT_SERVICES,
                  years: Sequence[int] = (2019, 2020, 2021), months: Sequence[int] = tuple(range(1, 13)),
                  lake_prefix: str = "lake") -> DataFrame:
    """Status of every wanted month file: ``skipped``, ``loaded`` or ``not_found``.

    ``listing`` has ``path`` and ``store`` (``lake`` or ``source``) columns, and
    may have ``location``: where a source file can be read if not at its path.
    Of several source files for one month the first path by code point counts.
    """
    if "location" not in listing.columns:
        listing = listing.withColumn("location", F.lit(None).cast("string"))
    grid = month_grid(spark, services, years, months)
    lake = (listing.where(F.col("store") == "lake").select(F.col("path").alias("__lake_path"))
            .distinct().withColumn("__present", F.lit(True)))
    source = (listing.where(F.col("store") == "source")
              .select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("__key"), "path", "location")
              .groupBy("__key").agg(F.min(F.struct("path", "location")).alias("__source")))
    g = grid.withColumns({
        "__lake_path": F.concat_ws("/", F.lit(lake_prefix.rstrip("/")), F.col("service"), F.col("file_name")),
        "__key": F.concat_ws("/", F.col("service"), F.col("file_name")),
    })
    j = g.join(lake, "__lake_path", "left").join(source, "__key", "left")
    status = (F.when(F.col("__present"), F.lit("skipped"))
              .when(F.col("__source").isNotNull(), F.lit("loaded"))
              .otherwise(F.lit("not_found")))
    return j.select("service", "year", "month", "file_name", status.alias("status"),
                    F.when(status == "loaded", F.coalesce("__source.location", "__source.path")).alias("source_path"))


def list_lake(spark: SparkSession, lake_root: str, services: Sequence[str], years: Sequence[int],
              months: Sequence[int], lake_prefix: str = "lake") -> DataFrame:
    """The wanted month files that the lake holds, as listing rows (``path``, ``store``)."""
    files, root = FileSystem(spark), lake_root.rstrip("/")
    wanted = [f"{r.service}/{r.file_name}" for r in month_grid(spark, services, years, months).collect()]
    present = [(f"{lake_prefix}/{name}", "lake") for name in wanted if files.exists(f"{root}/{name}")]
    return spark.createDataFrame(present, "path string, store string")


def copy_file(spark: SparkSession, source_path: str, lake_root: str, name: str) -> str:
    """Copy one gzip text file to ``<lake_root>/<name>``; ``not_found`` when the source is absent.

    The text stays as it is, character for character; a last line without a
    line feed gets one.
    """
    files = FileSystem(spark)
    try:
        lines = read_gzip_lines(spark, [source_path]) if files.exists(source_path) else None
    except AnalysisException as error:  # the file went away in between
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = None
    if lines is None:
        return "not_found"
    work = f"{lake_root}/_copying/{uuid.uuid4().hex}"
    lines.select("line").write.option("compression", "gzip").option("lineSep", "\n").text(work)
    part, = (path for path in files.names(work) if path.rsplit("/", 1)[-1].startswith("part-"))
    files.move(part, f"{lake_root}/{name}")
    files.remove(work)
    return "loaded"


def backfill(spark: SparkSession, listing: DataFrame, lake_root: str,
             services: Sequence[str] = DEFAULT_SERVICES, years: Sequence[int] = (2019, 2020, 2021),
             months: Sequence[int] = tuple(range(1, 13)), parallel_copies: int = 8) -> DataFrame:
    """Copy every missing month file into ``lake_root``; report each month.

    ``listing``: as for :func:`plan_backfill`; files found under ``lake_root``
    count as present besides its lake rows.  The plan is bounded by the grid
    (one row per wanted file), so its ``loaded`` rows are brought to the driver
    to start one copy job each.  Any error but an absent source file fails the
    run; files copied until then stay.
    """
    configure(spark)
    root = lake_root.rstrip("/")
    here = list_lake(spark, root, services, years, months)
    plan = plan_backfill(spark, listing.unionByName(here, allowMissingColumns=True), services, years, months)
    rows = plan.collect()

    def run(row) -> str:
        if row.status != "loaded":
            return row.status
        return copy_file(spark, row.source_path, root, f"{row.service}/{row.file_name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_copies)) as pool:
        outcome = list(pool.map(run, rows))
    return spark.createDataFrame(
        [(r.service, r.year, r.month, r.file_name, status) for r, status in zip(rows, outcome, strict=True)],
        "service string, year int, month int, file_name string, status string")


def copied_lines(spark: SparkSession, copied: DataFrame, lake_root: str, lake_prefix: str = "lake") -> DataFrame:
    """``(path, line_number, line)`` of the files that :func:`backfill` reports as loaded, read from the lake."""
    root = lake_root.rstrip("/")
    names = [f"{r.service}/{r.file_name}" for r in copied.where("status = 'loaded'").collect()]
    lines = read_gzip_lines(spark, [f"{root}/{name}" for name in names])
    return lines.withColumn("path", F.concat(F.lit(f"{lake_prefix}/"), F.substring_index("path", "/", -2)))
