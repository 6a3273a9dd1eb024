"""Sorts and top-k selections.

A sort followed by a limit plans as ``TakeOrderedAndProject``: every task
keeps only its own best ``k`` rows, so a top-k never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, measure: str, *keys: str, nulls_first: bool = False) -> DataFrame:
    """Order by ``measure`` descending, then by ``keys`` ascending."""
    m = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return df.orderBy(m, *[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, measure: str, k: int, *keys: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties at the cut: any of them)."""
    return sort_desc(df, measure, *keys).limit(k)


def top_k_with_ties(df: DataFrame, measure: str, k: int, *keys: str) -> DataFrame:
    """Every row whose ``measure`` is at least the ``k``-th largest value.

    Ranks up to ``k`` are kept, ties included.  Spark drops higher ranks in
    every task before the shuffle, so one task sees only candidates.
    """
    rank = F.rank().over(Window.orderBy(F.col(measure).desc_nulls_last()))
    return sort_desc(df.withColumn("__rank", rank).where(F.col("__rank") <= k).drop("__rank"), measure, *keys)
