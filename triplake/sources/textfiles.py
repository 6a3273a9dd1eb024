"""Read the lines of gzip text files exactly as they are, with their numbers.

Spark's text reader drops a byte-order mark at the start of a file.  Here the
mark stays, as do blank lines, carriage returns and trailing spaces.  A gzip
file is one stream that one task reads from start to end, so its lines are
numbered as they pass: nothing is sorted, shuffled or held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.sources.filesystem import FileSystem


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column(0).dictionary_encode()
        at = np.arange(batch.num_rows)
        codes = files.indices.to_numpy()
        opens = np.append(files.dictionary[int(codes[0])].as_py() != path, codes[1:] != codes[:-1])
        numbers = at - np.maximum.accumulate(np.where(opens, at, 0)) + 1
        first = np.flatnonzero(opens)[0] if opens.any() else batch.num_rows
        numbers[:first] += count
        path, count = files.dictionary[int(codes[-1])].as_py(), int(numbers[-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers), batch.column(1)],
                                         names=["path", "line_number", "line"])


def read_gzip_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(path, line_number, line)`` of gzip files; ``path`` as the file system writes it.

    Numbers start at 1.  An empty file has no lines; a missing one is an error.
    """
    if not paths:
        return spark.createDataFrame([], "path string, line_number bigint, line string")
    files = FileSystem(spark)
    marked = [path.rsplit("/", 1)[-1] for path in paths if files.starts_with_mark(path)]
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
             .mapInArrow(_number_lines, "path string, line_number bigint, line string"))
    if not marked:
        return lines
    name = F.substring_index("path", "/", -1)
    has_mark = (F.col("line_number") == 1) & name.isin(marked)
    return lines.withColumn("line", F.when(has_mark, F.concat(F.lit("﻿"), "line")).otherwise(F.col("line")))
