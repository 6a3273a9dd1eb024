"""Read CSV files addressed by URL, in parallel, one row per data line.

URLs on file systems Hadoop can open (``file``, ``hdfs``, object stores)
are read by Spark's text source: uncompressed files are split across
tasks, and each line's position in its file comes from its split's offset
plus its place within the split (block-wise prefix counts, so no task holds
a whole file).  Other URLs (``http(s)`` and anything else ``urllib``
serves) are read in byte ranges by ``triplake.sources.remote``.  A URL that
cannot be opened fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions import csvtext
from triplake.sources.remote import RANGE_BYTES, read_data_lines

# URL schemes read through Spark's (Hadoop) file systems.
HADOOP_SCHEMES = ("file", "hdfs", "viewfs", "s3a", "gs", "abfs", "abfss", "wasb", "wasbs")

URL_ROWS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _clean_fields(text: str) -> Column:
    """The fields of a line without their quotes, empty ones null."""
    return F.transform(csvtext.split_fields(text), lambda f: F.nullif(csvtext.unquote(f), F.lit("")))


def _normal(path_col):
    """A path without its ``file:`` scheme and with single leading slash, for matching URLs."""
    return F.regexp_replace(F.regexp_replace(path_col, "^file:", ""), "^/+", "/")


def _read_with_spark(urls: DataFrame, paths: list[str], block_lines: int) -> DataFrame:
    from triplake.plans.landed import row_ordinals

    spark = urls.sparkSession
    # Split only at line feeds; a carriage return stays with its line.
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), csvtext.strip_line_end("value").alias("text"))
    per_split = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_split.select("path", "split", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy("path", "split").orderBy("seq")
    numbered = raw.join(starts, ["path", "split"]).withColumn(
        "line_index", F.col("__start") + F.row_number().over(within) - 1)
    data = numbered.where((F.col("line_index") > 0) & (F.col("text") != "")).select("path", "line_index", "text")
    ranked = row_ordinals(data, key="path", order="line_index", block_lines=block_lines)
    names = urls.select(F.col("url"), _normal(F.col("url")).alias("__norm"))
    out = ranked.withColumn("__norm", _normal(F.col("path"))).join(names, "__norm")
    return out.select("url", F.col("row_index").cast("long").alias("row_index"), _clean_fields("text").alias("fields"))


def read_csv_urls(urls: DataFrame, url_col: str = "url", block_lines: int = 1_000_000,
                  engine: str = "auto", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Data lines of every URL in ``urls``: (url, row_index, fields).

    ``row_index`` counts non-empty data lines from 0 within each file;
    fields are split on commas outside quotes, quotes removed, empty fields
    null.  ``engine`` is ``auto`` (Spark for Hadoop file systems, Python
    otherwise), ``spark`` or ``python``.  Spark's scan needs the list of its
    files on the driver; other URLs, read in ranges of ``range_bytes``, stay
    in their table.  Null URLs are skipped.
    """
    table = urls.select(urls[url_col].alias("url")).where("url IS NOT NULL").distinct()
    scheme = F.when(F.instr("url", ":") > 0, F.lower(F.substring_index("url", ":", 1))).otherwise("file")
    by_spark = {"auto": scheme.isin(*HADOOP_SCHEMES), "spark": F.lit(True), "python": F.lit(False)}[engine]
    parts = []
    listed = [row["url"] for row in table.where(by_spark).collect()]
    if listed:
        parts.append(_read_with_spark(table.where(by_spark), listed, block_lines))
    others = table.where(~by_spark)
    if not others.isEmpty():
        parts.append(read_data_lines(others, range_bytes).select("url", "row_index", _clean_fields("text").alias("fields")))
    if not parts:
        return urls.sparkSession.createDataFrame([], URL_ROWS_SCHEMA)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
