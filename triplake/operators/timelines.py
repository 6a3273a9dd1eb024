"""Sweeps over the events of many timelines, each split by day.

A timeline is the sequence of events of one key, such as a base or a zone.  A
busy key may hold a large share of all rows, so no operator here walks a whole
timeline in one task.  Each day of a key is swept by itself, and a small table
with one row per key and day carries over what a day needs from others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import timeparts as tp

TASK_EVENTS = 200_000
"""Events that one task sweeps on average, however many there are in all."""


def _midnight(day: Column) -> Column:
    return day.cast("timestamp")


def peak_overlap_by_day(spans: DataFrame, key: str, start: str, end: str, once: bool = False) -> DataFrame:
    """Most spans of each key that overlap at one instant of each day, and when first.

    A span covers ``start`` up to, but not including, ``end``; spans with a
    null bound or without length cover nothing.  Returns ``key``, ``day``,
    ``peak`` and ``peak_at`` for every UTC day that some span touches.  A span
    over many days costs two events, not one row per day.  With ``once``, rows
    that are equal in every column are one span.
    """
    covering = spans.where(F.col(start) < F.col(end))
    # a span goes to the day it starts and the day it ends, once, and every step up to the days' sums stays in that task
    ends = F.array_distinct(F.array(tp.calendar_date(start), tp.calendar_date(end)))
    dealt = covering.select(*(["*"] if once else [key, start, end]), F.explode(ends).alias("day")).repartition(
        2 * spans.count() // TASK_EVENTS + 1, key, "day")
    changes = (dealt.distinct() if once else dealt).select(key, "day", F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("e")).select(key, "day", "e.*").where(
        tp.calendar_date("at") == F.col("day"))

    within = Window.partitionBy(key, "day").orderBy("at")  # equal instants count together
    top = F.max(F.struct("risen", (-F.unix_micros("at")).alias("earlier"))).alias("top")
    daily = changes.withColumn("risen", F.sum("change").over(within)).groupBy(key, "day").agg(
        F.sum("change").alias("change"), F.min("at").alias("first"), top)

    # spans still open at the end of a day are there at the next midnight, also on days without events
    days = Window.partitionBy(key).orderBy("day")
    after = F.sum("change").over(days)
    levels = daily.select(key, "day", "first", "top", after.alias("after"), (after - F.col("change")).alias("before"),
                          F.lead("day").over(days).alias("next_day"))
    last = F.when(F.col("after") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    each = levels.withColumn("on", F.explode(F.sequence("day", last)))
    # the peak where it is what stays open over midnight; null where it comes with an event of the day
    from_midnight = F.when(F.col("on") > F.col("day"), F.col("after")).when(
        (F.col("top.risen") <= 0) & (F.col("first") > _midnight(F.col("day"))), F.col("before"))
    return each.select(
        key, F.col("on").alias("day"), F.coalesce(from_midnight, F.col("before") + F.col("top.risen")).alias("peak"),
        F.when(from_midnight.isNotNull(), _midnight(F.col("on"))).otherwise(
            F.timestamp_micros(-F.col("top.earlier"))).alias("peak_at")).where("peak > 0")


def next_arrival(departures: DataFrame, arrivals: DataFrame, key: str, at: str = "at") -> DataFrame:
    """For each departure, the first arrival of the same key at the same instant or later.

    Both inputs have ``key`` (null is a key like any other) and ``at`` (rows
    without a time are ignored).  Returns one row per key and departure
    instant: ``key``, ``at``, ``departures`` (how many) and ``arrives_at``,
    null when no arrival follows.
    """

    def events(rows: DataFrame, departs: bool) -> DataFrame:
        return rows.where(F.col(at).isNotNull()).select(
            key, tp.calendar_date(at).alias("day"), F.col(at).alias("at"), F.lit(departs).alias("departs"))

    both = events(departures, departs=True).union(events(arrivals, departs=False))
    arrival = F.when(~F.col("departs"), F.col("at"))
    later = Window.partitionBy(key).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # the first arrival after a day counts as one more arrival of that day, later than all others
    passed_back = both.groupBy(key, "day").agg(F.min(arrival).alias("first")).select(
        key, "day", F.min("first").over(later).alias("at"), F.lit(False).alias("departs")).where("at IS NOT NULL")

    # dealt out before the windows are stated, so that no column made for them moves along
    dealt = both.union(passed_back).repartition(key, "day")
    backwards = Window.partitionBy(key, "day").orderBy(F.col("at").desc())  # equal instants count together
    same_instant = backwards.rangeBetween(Window.currentRow, Window.currentRow)
    return dealt.select(
        key, "at", F.count_if("departs").over(same_instant).alias("departures"),
        F.min(arrival).over(backwards).alias("arrives_at"),
        (F.row_number().over(backwards) == F.rank().over(backwards)).alias("opens_instant")).where(
        "opens_instant AND departures > 0").drop("opens_instant")


def chains(events: DataFrame, keys: list[str], at: str, gap: dt.timedelta, once: bool = False) -> DataFrame:
    """Events of each key in chains: the next one follows at most ``gap`` after the last.

    Returns the keys and ``size`` of each chain.  With ``once``, rows that are
    equal in every column are one event.  Chains that cross midnight are joined
    from the parts that each day finds.
    """
    micros = F.lit(int(gap / dt.timedelta(microseconds=1)))

    def chained(rows: DataFrame, by: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(first)
        far = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order)) > micros
        numbered = rows.withColumn("far", F.when(far, 1).otherwise(0)).withColumn("chain", F.sum("far").over(order))
        return numbered.groupBy(*by, "chain").agg(
            F.min(first).alias("first"), F.max(last).alias("last"), F.sum("size").alias("size"))

    # dealt out once by key and day, with tasks in proportion to the events: every step up to the parts stays in its task
    dealt = events.withColumn("day", tp.calendar_date(at)).repartition(events.count() // TASK_EVENTS + 1, *keys, "day")
    instants = (dealt.distinct() if once else dealt).groupBy(*keys, "day", F.col(at).alias("at")).agg(
        F.count(F.lit(1)).alias("size"))
    parts = chained(instants, [*keys, "day"], "at", "at")
    # only the first and last part of a day can continue on another day
    from_start = F.unix_micros("first") - F.unix_micros(_midnight(F.col("day"))) <= micros
    to_end = F.unix_micros(_midnight(F.date_add("day", 1))) - F.unix_micros("last") <= micros
    parts = parts.withColumn("open", from_start | to_end)
    joined = chained(parts.where("open").select(*keys, F.col("first").alias("from"), F.col("last").alias("to"), "size"),
                     keys, "from", "to")
    return parts.where("NOT open").select(*keys, "size").union(joined.select(*keys, "size"))
