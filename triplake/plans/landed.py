"""Reports over landed CSV files kept as text lines.

Type inference, typed reads, row positions, time parsing and month checks
all run as Spark jobs over the line table: fields are split with a
quote-aware regular expression, exploded, and aggregated per file and
column, so the work spreads over all lines rather than one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import csvtext
from triplake.operators.joins import broadcast_if_small
from triplake.sources.landed import LandedFiles, field, offset, typed_fields, with_field_texts
from triplake.sources.tables import TripTables

# Lines per block when numbering rows of one file: each block is ranked in
# its own task, so a very large file is numbered by many tasks at once.
ORDINAL_BLOCK_LINES = 1_000_000


def _landed(spark: SparkSession, tables_dir: str) -> LandedFiles:
    return LandedFiles(TripTables(spark, tables_dir).raw_csv_lines())


def infer_column_types(files: LandedFiles) -> DataFrame:
    """Per (file, header position): column name and the narrowest type all values fit."""
    headers = files.headers()
    positions = headers.select(
        "file_path", F.posexplode("header").alias("__pos", "__name")).select(
        "file_path", (F.col("__pos") + 1).cast("int").alias("position"),
        F.when(F.col("__name") == "", F.concat(F.lit("_c"), F.col("__pos").cast("string")))
        .otherwise(F.col("__name")).alias("column_name"))
    lines = files.data_with_headers(headers.select("file_path", "field_count"))
    lines = lines.where(F.size("fields") == F.col("field_count"))
    values = lines.select("file_path", F.posexplode("fields").alias("__pos", "__raw")).select(
        "file_path", (F.col("__pos") + 1).cast("int").alias("position"),
        csvtext.null_if_token(csvtext.unquote("__raw")).alias("v"))
    v = F.col("v")
    flags = values.where(v.isNotNull()).groupBy("file_path", "position").agg(
        F.bool_and(csvtext.typed_value(v, "int").isNotNull()).alias("all_int"),
        F.bool_and(csvtext.typed_value(v, "bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(csvtext.typed_value(v, "double").isNotNull()).alias("all_double"),
        F.bool_and(csvtext.is_clock_time(v)).alias("all_timestamp"),
    )
    typed = positions.join(flags, ["file_path", "position"], "left")
    inferred = (F.when(F.col("all_int"), "int").when(F.col("all_bigint"), "bigint")
                .when(F.col("all_double"), "double").when(F.col("all_timestamp"), "timestamp")
                .otherwise("string"))
    return typed.select("file_path", "position", "column_name", inferred.alias("inferred_type"))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every header column of every landed file."""
    return infer_column_types(_landed(spark, tables_dir))


def read_typed(files: LandedFiles, schema_name: str = "fhv", file_prefix: str = "fhv_tripdata_") -> DataFrame:
    """Data lines of files whose header names the schema's columns (case ignored), typed.

    Lines with another field count are dropped; empty fields and missing-value
    tokens are null; a value that does not convert becomes null.
    """
    schema = schemas.schema_by_name(schema_name)
    names = [f.name for f in schema.fields]
    files = files.only_files(f"(^|/){file_prefix}[^/]*$")
    headers = files.headers()
    wanted = F.array(*[F.lit(n.lower()) for n in names])
    headers = headers.where(F.transform("header", lambda x: F.lower(x)) == wanted).select("file_path")
    lines = files.data_with_headers(headers).where(F.size("fields") == len(names))
    keep = ("file_path", "line_number")
    return typed_fields(with_field_texts(lines, len(names), 1, keep), schema, keep)


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed for-hire files read under the declared for-hire schema."""
    return read_typed(_landed(spark, tables_dir), "fhv", "fhv_tripdata_")


def row_ordinals(lines: DataFrame, key: str = "file_path", order: str = "line_number",
                 block_lines: int = ORDINAL_BLOCK_LINES) -> DataFrame:
    """Zero-based position of each row within its ``key``, ordered by ``order``.

    Rows are cut into blocks of ``block_lines`` consecutive ``order`` values.
    A small table of rows per block gives each block its starting offset (a
    running sum over the blocks of one file), and rows are ranked only within
    their block - so no task ever holds more than one block, however large a
    single file is.
    """
    blocked = lines.withColumn("__block", F.floor(F.col(order) / F.lit(block_lines)).cast("long"))
    per_block = blocked.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(key, "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0))
                               .cast("long").alias("__base"))
    within = Window.partitionBy(key, "__block").orderBy(order)
    ranked = blocked.join(broadcast_if_small(offsets), [key, "__block"], "inner")
    return ranked.withColumn("row_index", F.col("__base") + F.row_number().over(within) - 1) \
                 .drop("__block", "__base")


def source_row_ordinal(spark: SparkSession, tables_dir: str,
                       block_lines: int = ORDINAL_BLOCK_LINES) -> DataFrame:
    """Each data row's zero-based position among its file's non-empty data lines."""
    lines = _landed(spark, tables_dir).data_lines().select("file_path", "line_number")
    return row_ordinals(lines, block_lines=block_lines).select("file_path", "line_number", "row_index")


def pickup_dropoff_text(files: LandedFiles) -> DataFrame:
    """Pickup and drop-off text of data lines of files laid out as green or for-hire."""
    headers = files.headers().where(F.col("layout").isNotNull()).select("file_path", "has_index", "field_count")
    lines = files.data_with_headers(headers)
    o = offset(F.col("has_index"))
    return lines.select("file_path", "line_number", "fields", "field_count",
                        field(F.col("fields"), o + 2).alias("pickup_text"),
                        field(F.col("fields"), o + 3).alias("dropoff_text"))


def parse_timestamps(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Pickup and drop-off of every landed trip line as timestamps.

    Lenient mode turns text that is no real time into null; strict mode fails
    the job on the first such non-empty text.
    """
    lines = pickup_dropoff_text(_landed(spark, tables_dir))
    if strict:
        # A filter is never pruned away, so every text is checked even when
        # the caller only counts rows.
        lines = lines.where(csvtext.require_clock_time(F.col("pickup_text"), "pickup")
                            & csvtext.require_clock_time(F.col("dropoff_text"), "drop-off"))
    return lines.select("file_path", "line_number",
                        csvtext.clock_time(F.col("pickup_text")).alias("pickup_datetime"),
                        csvtext.clock_time(F.col("dropoff_text")).alias("dropoff_datetime"))


def misfiled_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: parsed rows, and rows picked up before or after the file's month."""
    return month_misfits(_landed(spark, tables_dir))


def month_misfits(files: LandedFiles) -> DataFrame:
    """Parsed, earlier-month and later-month rows of each monthly trip file."""
    headers = files.headers().where(F.col("layout").isNotNull() & F.col("service").isNotNull()) \
        .select("file_path", "has_index", "field_count", "year", "month")
    lines = files.data_with_headers(headers)
    o = offset(F.col("has_index"))
    pickup = csvtext.clock_time(field(F.col("fields"), o + 2))
    start = F.make_timestamp(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    parsed = lines.where((F.size("fields") == F.col("field_count"))).select(
        "file_path", pickup.alias("p"), start.alias("s")).where(F.col("p").isNotNull())
    counts = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.count_if(F.col("p") < F.col("s")).alias("earlier_rows"),
        F.count_if(F.col("p") >= F.add_months(F.col("s"), 1).cast("timestamp")).alias("later_rows"))
    out = headers.select("file_path").join(counts, "file_path", "left")
    return out.select("file_path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("parsed_rows", "earlier_rows", "later_rows")])
