"""Read text files that only their URLs open, such as ``http`` ones, in byte ranges.

A first pass asks for each file's size.  Files whose server sends parts on
request are cut into ranges, so that many tasks read one large file; gzip files
and others are one range.  A range holds the lines that begin in it.  The lines
are written to the run's work folder, so each file is fetched once.
"""

from __future__ import annotations

import gzip
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.joins import broadcast_if_small
from triplake.session import run_folder

RANGE_BYTES = 64 * 1024 * 1024
MAX_TASKS = 10_000
BATCH_BYTES = 16 * 1024 * 1024


def open_at(url: str, start: int = 0):
    """A stream of the URL's bytes from ``start`` on."""
    stream = urllib.request.urlopen(urllib.request.Request(url, headers={"Range": f"bytes={start}-"} if start else {}))
    if start and stream.seekable():
        stream.seek(start)
    elif start and stream.status != 206:
        raise OSError(f"{url} was announced in parts, but its server sent the whole file")
    return stream


def byte_ranges(url: str, range_bytes: int) -> list[tuple[int, int | None]]:
    """Start and end of each part to read; an open end where the file cannot be cut."""
    with open_at(url) as stream:
        size = stream.headers.get("Content-Length")
        in_parts = stream.seekable() or stream.headers.get("Accept-Ranges", "").lower() == "bytes"
    if url.endswith(".gz") or size is None or not in_parts:
        return [(0, None)]
    return [(start, min(start + range_bytes, int(size))) for start in range(0, int(size), range_bytes)]


def lines_between(url: str, start: int, stop: int | None) -> Iterator[bytes]:
    """The lines that begin in a range, with their line feeds."""
    with open_at(url, max(0, start - 1)) as raw:
        stream = gzip.GzipFile(fileobj=raw) if url.endswith(".gz") else raw
        at = start
        if start:  # the line that began before the range belongs to the one before
            at += len(stream.readline()) - 1
        while stop is None or at < stop:
            line = stream.readline()
            if not line:
                return
            at += len(line)
            yield line


def _plan(range_bytes: int):
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(url, *part) for url in batch.column(0).to_pylist() for part in byte_ranges(url, range_bytes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in parts], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                names=["url", "start", "stop"])
    return plan


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(url: str, start: int, first: int, texts: list[str]) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays([pa.array([url] * n, pa.string()), pa.array([start] * n, pa.int64()),
                                           pa.array(range(first, first + n), pa.int64()), pa.array(texts, pa.string())],
                                          names=["url", "start", "place", "text"])

    for batch in batches:
        for url, start, stop in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            texts, first, held = [], 0, 0
            for number, line in enumerate(lines_between(url, start, stop)):
                text = line.decode("utf-8", "replace").removesuffix("\n").removesuffix("\r")
                if not text or (start == 0 and number == 0):
                    continue
                texts.append(text)
                held += len(line) + 100
                if held >= BATCH_BYTES:
                    yield batch_of(url, start, first, texts)
                    texts, first, held = [], first + len(texts), 0
            yield batch_of(url, start, first, texts)


def read_data_lines(urls: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(url, row_index, text)`` of every line after the header that is not empty.

    ``urls`` has one column.  ``row_index`` counts these lines from 0 in each
    file.  A URL that cannot be opened fails the job; an empty file has no rows.
    """
    spark = urls.sparkSession

    def written(df: DataFrame, label: str) -> DataFrame:
        path = run_folder(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spread = urls.repartition(spark.sparkContext.defaultParallelism)
    ranges = written(spread.mapInArrow(_plan(range_bytes), "url string, start long, stop long"), "url-ranges")
    tasks = min(MAX_TASKS, max(1, ranges.count()))
    lines = written(ranges.repartition(tasks).mapInArrow(_read, "url string, start long, place long, text string"),
                    "url-lines")
    earlier = Window.partitionBy("url").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("url", "start").count().select(
        "url", "start", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return lines.join(broadcast_if_small(offsets), ["url", "start"]).select(
        "url", (F.col("before") + F.col("place")).alias("row_index"), "text")
