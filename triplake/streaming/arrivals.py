"""Structured Streaming jobs over arriving trip rows and landed lines.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes where it stopped: the file source remembers which files it has
read, and the state store keeps running aggregates.  Results are kept
current in a Parquet table written by ``foreachBatch``; each micro-batch
either rewrites a complete, bounded result (one row per day or zone) or
writes into a folder named by its batch id, so a replayed batch overwrites
its own output instead of adding to it.  No watermark is set: a row that
arrives after rows of later days still counts on its own day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake import schemas
from triplake.functions import csvtext
from triplake.functions import timeparts as tp
from triplake.jobs.validate import line_problem, typed_rows
from triplake.operators.joins import broadcast_if_small, fits_broadcast
from triplake.session import configure, run_folder
from triplake.sources.landed import LandedFiles, services_named
from triplake.sources.tables import TripTables

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def arrivals_of(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Where the files of a table arrive, as (folder, file pattern).

    A table is a folder of files or a single file; Spark streams folders, so a
    single file is taken from the folder around it.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{name}.parquet"


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_to_end(stream_writer) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_pickups(trips: DataFrame, pickup_col: str = "pickup_datetime") -> DataFrame:
    """Trips per UTC pickup date (a running aggregate when ``trips`` is a stream)."""
    return trips.groupBy(tp.calendar_date(pickup_col).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))


def keep_daily_pickups(spark: SparkSession, folder: str, file_glob: str, checkpoint: str, result_path: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Consume arrived high-volume trip files; keep trips per day current at ``result_path``."""
    configure(spark)
    stream = read_arrivals(spark, folder, schemas.FHVHV_SCHEMA, file_glob, files_per_batch)
    writer = (daily_pickups(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_overwrite_to(result_path)))
    run_to_end(writer)
    return spark.read.parquet(result_path)


def pickups_per_zone_name(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name (stream joined to the static, broadcast zone table)."""
    dim = broadcast_if_small(zones.select(F.col("LocationID").alias("__zid"), "Zone"))
    joined = trips.join(dim, trips["PULocationID"] == dim["__zid"], "inner")
    return joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("trips"))


def keep_zone_pickups(spark: SparkSession, folder: str, file_glob: str, zones: DataFrame, checkpoint: str,
                      result_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume arrived high-volume trip files; keep pickups per zone name current."""
    configure(spark)
    stream = read_arrivals(spark, folder, schemas.FHVHV_SCHEMA, file_glob, files_per_batch)
    writer = (pickups_per_zone_name(stream, zones).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_overwrite_to(result_path)))
    run_to_end(writer)
    return spark.read.parquet(result_path)


class LandedLineIngest:
    """Validate and ingest landed lines as they arrive, exactly once.

    Batch ``n`` reads the lines still waiting for their header after batch
    ``n - 1``, adds its own lines, records the headers it sees, and sorts
    every line whose header is known into the clean table (typed per
    service) or the quarantine table.  Lines whose header has not arrived
    wait in ``pending``.  Every output is written under ``batch=<n>``, so a
    replayed batch rewrites exactly its own output.
    """

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.root = out_root.rstrip("/")

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def _read(self, name: str, schema: str, upto: int | None = None, only: int | None = None) -> DataFrame:
        try:
            df = self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema + ", batch int")
        if only is not None:
            return df.where(F.col("batch") == only)
        if upto is not None:
            return df.where(F.col("batch") <= upto)
        return df

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = LandedFiles(batch)
        new_headers = files.headers().select("file_path", "service", "header_ok", "field_count", "has_index")
        new_headers.write.mode("overwrite").parquet(self._path("headers", batch_id))
        headers = self._read("headers", "file_path string, service string, header_ok boolean, "
                                        "field_count int, has_index boolean", upto=batch_id).drop("batch")
        waiting = self._read("pending", "file_path string, line_number bigint, text string",
                             only=batch_id - 1).drop("batch")
        arrived = files.data_lines().select("file_path", "line_number", "text")
        lines = arrived.unionByName(waiting)
        lines = lines.withColumn("fields", csvtext.split_fields("text"))
        # Headers are one row per file: cached for this batch only, broadcast when small.
        headers = headers.persist()
        try:
            self._sort_lines(lines, headers, batch_id)
        finally:
            headers.unpersist()
        # Written last: a batch counts as done only once all its outputs exist.
        self.spark.createDataFrame([(batch_id,)], "done long").write.mode("overwrite").parquet(
            self._path("progress", batch_id))

    def _sort_lines(self, lines: DataFrame, headers: DataFrame, batch_id: int) -> None:
        """Write this batch's clean, quarantine, count and pending outputs."""
        joined = lines.join(F.broadcast(headers) if fits_broadcast(headers) else headers, "file_path", "left")
        known = joined.where(F.col("header_ok").isNotNull())
        known = known.withColumn("problem", line_problem(F.col("header_ok"), F.col("fields"),
                                                         F.col("field_count"), F.col("has_index"))).persist()
        try:
            good = known.where(F.col("problem").isNull())
            for name in services_named(headers):
                typed_rows(good, name).write.mode("overwrite").parquet(
                    self._path(f"clean/service={name}", batch_id))
            (known.where(F.col("problem").isNotNull())
                .select("file_path", "line_number", F.col("problem").alias("reason"), F.col("text").alias("line"))
                .write.mode("overwrite").parquet(self._path("quarantine", batch_id)))
            (known.groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"),
                                            F.count_if(F.col("problem").isNull()).alias("good_rows"))
                .write.mode("overwrite").parquet(self._path("counts", batch_id)))
            (joined.where(F.col("header_ok").isNull()).select("file_path", "line_number", "text")
                .write.mode("overwrite").parquet(self._path("pending", batch_id)))
        finally:
            known.unpersist()

    def last_batch(self) -> int | None:
        done = self._read("progress", "done long")
        return done.agg(F.max("batch")).first()[0]

    def report(self, last_batch: int) -> DataFrame:
        """Per file: header check, data lines, good and bad rows, over everything consumed."""
        headers = self._read("headers", "file_path string, service string, header_ok boolean, "
                                        "field_count int, has_index boolean", upto=last_batch)
        counts = self._read("counts", "file_path string, data_lines bigint, good_rows bigint", upto=last_batch)
        waiting = self._read("pending", "file_path string, line_number bigint, text string", only=last_batch)
        totals = counts.groupBy("file_path").agg(F.sum("data_lines").alias("d"), F.sum("good_rows").alias("g"))
        unheaded = waiting.groupBy("file_path").agg(F.count(F.lit(1)).alias("w"))
        paths = (headers.select("file_path").unionByName(totals.select("file_path"))
                 .unionByName(unheaded.select("file_path")).distinct())
        out = (paths.join(headers.select("file_path", "header_ok"), "file_path", "left")
               .join(totals, "file_path", "left").join(unheaded, "file_path", "left"))
        data_lines = (F.coalesce(F.col("d"), F.lit(0)) + F.coalesce(F.col("w"), F.lit(0))).cast("long")
        good = F.coalesce(F.col("g"), F.lit(0)).cast("long")
        return out.select("file_path", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
                          data_lines.alias("data_lines"), good.alias("good_rows"),
                          (data_lines - good).alias("bad_rows"))


def ingest_landed_lines(spark: SparkSession, folder: str, file_glob: str, checkpoint: str, out_root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Consume arrived landed-line files; keep clean, quarantine and report tables current."""
    configure(spark)
    ingest = LandedLineIngest(spark, out_root)
    stream = read_arrivals(spark, folder, RAW_LINES_SCHEMA, file_glob, files_per_batch)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest.process))
    last = ingest.last_batch()
    if last is None:
        return spark.createDataFrame([], "file_path string, header_ok boolean, data_lines bigint, "
                                         "good_rows bigint, bad_rows bigint")
    return ingest.report(int(last))


def stream_daily_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day kept current from the high-volume trips arriving in ``tables_dir``."""
    work = run_folder(spark, "stream_daily_pickups")
    place = arrivals_of(spark, tables_dir, "hv_trips")
    return keep_daily_pickups(spark, *place, f"{work}/checkpoint", f"{work}/result")


def stream_busiest_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone name kept current from the high-volume trips arriving in ``tables_dir``."""
    work = run_folder(spark, "stream_zone_pickups")
    zones = TripTables(spark, tables_dir).zones()
    place = arrivals_of(spark, tables_dir, "hv_trips")
    return keep_zone_pickups(spark, *place, zones, f"{work}/checkpoint", f"{work}/result")


def stream_ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and ingest the landed lines arriving in ``tables_dir``; report per file."""
    work = run_folder(spark, "stream_ingest")
    place = arrivals_of(spark, tables_dir, "raw_csv_lines")
    return ingest_landed_lines(spark, *place, f"{work}/checkpoint", f"{work}/out")
