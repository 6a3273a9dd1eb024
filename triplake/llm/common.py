"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import configure, run_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return."""

BLANK = r"[^\S\x1c-\x1f]"
"""White space to byte-level tokenizers, which take the four separator controls for symbols."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder, ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return configure(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: a lost executor never repeats the work behind the
    table, and every later reader sees the same rows.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, from ``folder`` or else ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(key: str, modulus: int) -> Column:
    """A row's fold for held-out tests: CRC-32 of the key as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each array element."""
    return F.transform(F.array(value), body)[0]
