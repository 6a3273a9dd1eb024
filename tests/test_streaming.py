"""Streaming jobs: results equal the batch answer, also across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

import landed_rules as ref
from support import data_dir, normalise
from triplake import schemas
from triplake.session import local_path, run_folder
from triplake.sources.tables import TripTables
from triplake.streaming import arrivals


def multiset(df):
    return normalise([tuple(r) for r in df.collect()])


def split_into_arrivals(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files that arrive one after the other (every row in one of them)."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7), start=1):
        piece.coalesce(1).write.parquet(f"{folder}/arrival_{i:02d}")


def move_arrivals(spark, src: str, dst: str, names) -> None:
    for name in names:
        spark.read.parquet(f"{src}/{name}").coalesce(1).write.parquet(f"{dst}/tmp_{name}")
    import glob
    import shutil
    for name in names:
        for f in glob.glob(f"{local_path(dst)}/tmp_{name}/*.parquet"):
            shutil.copy(f, f"{local_path(dst)}/{name}.parquet")


def test_daily_pickups_survive_a_restart(spark):
    path = data_dir("sf0.01")
    work = run_folder(spark, "stream_test")
    hv = TripTables(spark, path).hv_trips()
    split_into_arrivals(hv, f"{work}/staged", 4)
    names = [f"arrival_{i:02d}" for i in range(1, 5)]
    landing = f"{work}/landing"
    move_arrivals(spark, f"{work}/staged", landing, names[:2])
    ck, result = f"{work}/ck", f"{work}/result"
    arrivals.keep_daily_pickups(spark, landing, "*.parquet", ck, result, files_per_batch=1)
    move_arrivals(spark, f"{work}/staged", landing, names[2:])
    got = arrivals.keep_daily_pickups(spark, landing, "*.parquet", ck, result, files_per_batch=1)
    want = hv.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).count()
    assert multiset(got) == multiset(want)


def test_zone_pickups_stream_equals_batch(spark):
    path = data_dir("sf0.01")
    work = run_folder(spark, "stream_zone")
    t = TripTables(spark, path)
    got = arrivals.keep_zone_pickups(spark, path, "hv_trips.parquet", t.zones(), f"{work}/ck", f"{work}/r")
    from triplake.plans.highvolume import pickups_per_zone_name
    assert multiset(got) == multiset(pickups_per_zone_name(t.hv_trips(), t.zones()))


def test_landed_line_ingest_with_headers_arriving_late(spark):
    path = data_dir("sf0.01")
    work = run_folder(spark, "stream_lines")
    raw = TripTables(spark, path).raw_csv_lines()
    # Data lines arrive first, headers last.
    raw.where("line_number > 1").coalesce(1).write.parquet(f"{work}/staged/arrival_01")
    raw.where("line_number = 1").coalesce(1).write.parquet(f"{work}/staged/arrival_02")
    landing = f"{work}/landing"
    ck, out = f"{work}/ck", f"{work}/out"
    move_arrivals(spark, f"{work}/staged", landing, ["arrival_01"])
    arrivals.ingest_landed_lines(spark, landing, "*.parquet", ck, out, files_per_batch=1)
    move_arrivals(spark, f"{work}/staged", landing, ["arrival_02"])
    got = arrivals.ingest_landed_lines(spark, landing, "*.parquet", ck, out, files_per_batch=1)
    want = [(p, ok, d, g, b) for p, _, _, _, ok, d, g, b in ref.validate(ref.load_files(path))]
    assert multiset(got) == normalise(want)
    clean = spark.read.parquet(f"{out}/clean").count()
    assert clean == sum(w[3] for w in want)


class CrashOnce(arrivals.LandedLineIngest):
    """An ingest that fails in the middle of its second batch, once (a simulated crash)."""

    crashed = False

    def process(self, batch, batch_id):
        if batch_id == 1 and not CrashOnce.crashed:
            CrashOnce.crashed = True
            batch.limit(5).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
            raise RuntimeError("simulated crash in the middle of a batch")
        super().process(batch, batch_id)


def test_landed_line_ingest_recovers_from_a_crash(spark):
    import pytest
    path = data_dir("sf0.01")
    work = run_folder(spark, "stream_crash")
    raw = TripTables(spark, path).raw_csv_lines()
    for i in range(3):
        raw.where(F.col("line_number") % 3 == i).coalesce(1).write.parquet(f"{work}/staged/arrival_{i:02d}")
    landing, ck, out = f"{work}/landing", f"{work}/ck", f"{work}/out"
    move_arrivals(spark, f"{work}/staged", landing, [f"arrival_{i:02d}" for i in range(3)])

    def run(ingest):
        stream = arrivals.read_arrivals(spark, landing, arrivals.RAW_LINES_SCHEMA, "*.parquet", 1)
        arrivals.run_to_end(stream.writeStream.option("checkpointLocation", ck).foreachBatch(ingest.process))

    with pytest.raises(Exception):
        run(CrashOnce(spark, out))
    run(arrivals.LandedLineIngest(spark, out))
    ingest = arrivals.LandedLineIngest(spark, out)
    got = ingest.report(ingest.last_batch())
    want = [(p, ok, d, g, b) for p, _, _, _, ok, d, g, b in ref.validate(ref.load_files(path))]
    assert multiset(got) == normalise(want)
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.count() == clean.select("file_path", "line_number").distinct().count() == sum(w[3] for w in want)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == sum(w[4] for w in want)


def test_good_lines_of_every_service_are_kept(spark):
    # One data line for each service, made up for the test.
    work, lines = run_folder(spark, "stream_services"), []
    for name in schemas.SERVICE_ORDER:
        fields = ["2019-02-01 00:00:00" if f.dataType.simpleString() == "timestamp" else "1"
                  for f in schemas.service(name).schema]
        path = f"landing/1/{name}_tripdata_2019-02.csv.gz"
        lines += [(path, 1, ",".join(schemas.service(name).columns)), (path, 2, ",".join(fields))]
    spark.createDataFrame(lines, arrivals.RAW_LINES_SCHEMA).coalesce(1).write.parquet(f"{work}/staged")
    move_arrivals(spark, work, f"{work}/landing", ["staged"])
    report = arrivals.ingest_landed_lines(spark, f"{work}/landing", "*.parquet", f"{work}/ck", f"{work}/out").collect()
    assert {r.good_rows for r in report} == {1} and len(report) == 4
    for name in schemas.SERVICE_ORDER:
        assert spark.read.parquet(f"{work}/out/clean/service={name}").count() == 1
