"""Row filters over trip tables.

Each filter is a Catalyst predicate, so it reaches the Parquet scan as a
pushed filter (and prunes partitions when it names a partition column).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp


def all_equal(pairs: Mapping[str, object] | Iterable[tuple[str, object]]) -> Column:
    """Every ``column = value`` condition holds; a null never equals anything."""
    items = list(pairs.items()) if isinstance(pairs, Mapping) else list(pairs)
    if not items:
        return F.lit(True)
    cond = None
    for column, value in items:
        c = F.col(column) == F.lit(value)
        cond = c if cond is None else cond & c
    return cond


def all_null(columns: Iterable[str]) -> Column:
    """Every listed column is null."""
    cond = None
    for column in columns:
        c = F.col(column).isNull()
        cond = c if cond is None else cond & c
    return F.lit(True) if cond is None else cond


def filter_equals(df: DataFrame, pairs) -> DataFrame:
    return df.where(all_equal(pairs))


def filter_all_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.where(all_null(columns))


def filter_on_day(df: DataFrame, ts_col: str, day) -> DataFrame:
    """Rows whose ``ts_col`` falls on ``day`` (half-open, pushes down)."""
    return df.where(tp.on_day(ts_col, day))


def filter_date_range(df: DataFrame, ts_col: str, first_day, last_day) -> DataFrame:
    """Rows whose ``ts_col`` date lies in ``[first_day, last_day]``."""
    return df.where(tp.in_days(ts_col, first_day, last_day))


def filter_timestamp_range(df: DataFrame, ts_col: str, low: str, high: str) -> DataFrame:
    """Rows with ``low <= ts_col <= high`` (closed range of text instants)."""
    return df.where(tp.in_closed_range(ts_col, low, high))
