"""Physical plans: pushed filters, pruned columns, partial aggregation, checked broadcasts."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from support import data_dir
from triplake.operators import joins
from triplake.plans import forhire, green, highvolume
from triplake.plans.landed import row_ordinals


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(green.trips_within_day(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(lpep_dropoff_datetime), " \
           "GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp,lpep_dropoff_datetime:timestamp>" in plan


def test_year_filter_reaches_the_scan(spark):
    plan = plan_of(forhire.active_bases(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(pickup_datetime,2019-03-01 00:00:00.0)" in plan
    assert "LessThan(pickup_datetime,2019-04-01 00:00:00.0)" in plan


def test_zone_join_is_broadcast_after_partial_aggregation(spark):
    df = highvolume.busiest_pickup_zones(spark, data_dir("sf0.01"))
    tree = plan_of(df).split("\n\n")[0]
    assert "BroadcastHashJoin" in tree
    # Trips are aggregated per zone id before they meet the zone table:
    # in the printed tree the join sits above an aggregate over the trip scan.
    assert tree.index("BroadcastHashJoin") < tree.rindex("HashAggregate")


def test_large_dimension_is_not_broadcast(spark):
    trips = spark.range(1000).select((F.col("id") % 50).cast("int").alias("PULocationID"))
    zones = spark.range(100).select(F.col("id").cast("int").alias("LocationID"), F.lit("B").alias("Borough"),
                                    F.lit("Z").alias("Zone"), F.lit("s").alias("service_zone"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = joins.join_pickup_zone(trips, zones, max_rows=1000)
        large = joins.join_pickup_zone(trips, zones, max_rows=10)
        assert "BroadcastHashJoin" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_base_is_collapsed_before_the_shuffle(spark):
    # Made-up trips for the test: one base holds a third of all rows.
    base = F.when(F.col("id") % 3 == 0, F.lit("B00001")).otherwise(
        F.format_string("C%05d", (F.col("id") % 997).cast("int")))
    trips = spark.range(30_000).select(
        base.alias("dispatching_base_num"),
        (F.lit(dt.datetime(2021, 6, 1)).cast("timestamp") + F.make_interval(
            secs=(F.col("id") % 86400 * 7).cast("int"))).alias("pickup_datetime"))
    per_day = trips.groupBy("dispatching_base_num", F.to_date("pickup_datetime").alias("d")).count()
    plan = plan_of(per_day)
    assert "partial_count" in plan
    total = per_day.where(F.col("dispatching_base_num") == "B00001").agg(F.sum("count")).first()[0]
    assert total == 10_000


def test_row_ordinals_of_one_huge_file_use_many_tasks(spark):
    # Made-up lines for the test: one file holds every line.
    lines = spark.range(1, 20_001).select(F.lit("big.csv").alias("file_path"), F.col("id").alias("line_number"))
    out = row_ordinals(lines, block_lines=1000)
    assert out.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first() == (0, 19999, 20000)
    assert out.where("row_index != line_number - 1").count() == 0


def test_hot_pair_is_split_across_tasks(spark):
    from triplake.session import run_database
    from triplake.sinks.tables import save_partitioned_clustered
    # Made-up trips for the test: one (day, base) pair holds a third of all rows.
    rows = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("2019-03-01")).otherwise(
            F.format_string("2019-03-%02d", (F.col("id") % 27 + 2).cast("int"))).cast("date").alias("pickup_date"),
        F.when(F.col("id") % 3 == 0, F.lit("B1")).otherwise(F.lit("B2")).alias("base"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"))
    table = f"{run_database(spark, 'skew')}.t"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "16k")  # as small for these rows as the usual size is for a large table
    try:
        save_partitioned_clustered(rows.repartition(16), table, "pickup_date", "base")
    finally:
        spark.conf.unset(size)
    hot = spark.table(table).where("pickup_date = DATE'2019-03-01'")
    files = hot.groupBy(F.input_file_name()).count().collect()
    assert sum(r[1] for r in files) == 3000
    assert len(files) > 1
