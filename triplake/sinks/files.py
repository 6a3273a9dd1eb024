"""File writers: raw CSV lines, exported CSV tables and evenly split Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A field separator that never occurs in text lines: with it, the CSV writer
# sees each line as one field and writes it back unchanged (no quoting).
_UNIT_SEPARATOR = "\u001f"
_NO_QUOTE = "\u0000"

# How exported CSV is written and must be read: quotes are doubled inside quoted
# values, line breaks stay within them, and an empty field is null while a
# quoted one is an empty string.
CSV_QUOTING = {"escape": '"', "multiLine": "true", "nullValue": "\u0001null\u0001"}

# Write and read formats that keep every microsecond of a timestamp.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
IMPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_csv_lines(lines: DataFrame, text_col: str, header: str, path: str, mode: str = "overwrite",
                    compression: str | None = None) -> None:
    """Write text lines as a CSV dataset whose every part file starts with ``header``.

    Lines are written exactly as given, in parallel, one part file per task.
    """
    writer = (lines.select(F.col(text_col).alias(header)).write.mode(mode)
              .option("header", True).option("sep", _UNIT_SEPARATOR).option("quote", _NO_QUOTE)
              .option("escapeQuotes", False).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("emptyValue", ""))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write a table as CSV with a header, keeping every value as it is.

    Surrounding spaces are kept, nulls become empty fields, empty strings are
    written quoted, and timestamps keep their fractional seconds.
    """
    writer = (df.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", CSV_QUOTING["escape"]).option("emptyValue", '""').option("nullValue", "")
              .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_parquet_files(df: DataFrame, path: str, files: int = 12) -> None:
    """Overwrite ``path`` with ``files`` Parquet files of near-equal row counts.

    A round-robin repartition deals rows evenly to ``files`` tasks, each of
    which writes one file.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)
