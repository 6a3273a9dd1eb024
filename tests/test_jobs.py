"""Loading, layout and table jobs: round trips, reruns, pruning and failures."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import landed_rules as ref
from support import data_dir, duck_for, normalise
from triplake import schemas
from triplake.jobs import backfill, landing, layout, reload, tables, validate, warehouse
from triplake.plans import forhire
from triplake.session import run_database, run_folder
from triplake.sinks.files import export_csv
from triplake.sinks.tables import replace_table
from triplake.sources import lake
from triplake.sources.tables import TripTables

SF = "sf0.01"


def multiset(df):
    return normalise([tuple(r) for r in df.collect()])


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_land_service_month_copies_and_reruns_replace(spark):
    path = data_dir(SF)
    lake_root = run_folder(spark, "lake")
    first = {r["file_path"]: r for r in landing.land_service_month(spark, path, "green", 2019, 2, lake_root).collect()}
    files = ref.load_files(path)
    for p, r in first.items():
        _, _, columns = ref.header_facts(files[p])
        assert r["status"] == "landed"
        assert r["rows"] == len(ref.data(files[p]))
        assert r["columns"] == len(columns) == 20
    landing.land_service_month(spark, path, "green", 2019, 2, lake_root)
    copied = spark.read.option("header", True).csv(f"{lake_root}/green/green_tripdata_2019-02.csv")
    assert copied.count() == sum(r["rows"] for r in first.values())
    assert copied.columns == schemas.service("green").columns


def test_land_rejects_a_wrong_layout(spark):
    rows = {r["file_path"]: r for r in landing.land_service_month(
        spark, data_dir(SF), "green", 2019, 5, run_folder(spark, "lake")).collect()}
    assert all(r["status"] == "rejected" and r["rows"] == 0 and r["columns"] is None for r in rows.values())


def test_load_months_appends_and_doubles_on_rerun(spark):
    path = data_dir(SF)
    table = f"{run_database(spark, 'wh')}.yellow"
    first = warehouse.load_yellow_months(spark, path, 2019, [2, 3], table).collect()
    con = duck_for(path)
    want = [con.execute(
        "SELECT count(*) FROM yellow_trips WHERE year(timezone('UTC', tpep_pickup_datetime)) = 2019 "
        f"AND month(timezone('UTC', tpep_pickup_datetime)) = {m}").fetchall()[0][0] for m in (2, 3)]
    assert [r["rows_added"] for r in first] == want
    assert [r["table_rows"] for r in first] == [want[0], want[0] + want[1]]
    second = warehouse.load_yellow_months(spark, path, 2019, [2, 3], table).collect()
    assert second[-1]["table_rows"] == 2 * sum(want)
    assert spark.table(table).columns == TripTables(spark, path).yellow_trips().columns


def test_reload_replaces_only_reloaded_months(spark):
    path = data_dir(SF)
    got = reload.replace_months_reload(spark, path)
    green = TripTables(spark, path).green_trips()
    want = green.where((F.year("lpep_pickup_datetime") == 2019) & (F.month("lpep_pickup_datetime") <= 6))
    want = want.withColumns({"pickup_year": F.year("lpep_pickup_datetime"),
                             "pickup_month": F.month("lpep_pickup_datetime")})
    assert multiset(got) == multiset(want)


def test_trip_lake_counts_every_row_once(spark):
    path = data_dir(SF)
    root = run_folder(spark, "trip_lake")
    got = layout.write_trip_lake(spark, path, root)
    con = duck_for(path)
    want = []
    for name in schemas.SERVICE_ORDER:
        svc = schemas.service(name)
        want += con.execute(
            f"SELECT '{name}', year(timezone('UTC', {svc.pickup})), month(timezone('UTC', {svc.pickup})), "
            f"count(*) FROM {svc.table} GROUP BY 2, 3").fetchall()
    assert multiset(got) == normalise(want)
    yellow = layout.read_service(spark, root, "yellow")
    assert dict(yellow.dtypes)["tpep_pickup_datetime"] == "timestamp"
    assert dict(yellow.dtypes)["VendorID"] == "bigint"


def test_monthly_scan_reads_only_chosen_months(spark):
    path = data_dir(SF)
    root = run_folder(spark, "yellow_lake")
    layout.write_service(TripTables(spark, path).yellow_trips(), "yellow", root)
    got = lake.scan_months(spark, root, "yellow", 2019, [2, 3])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    yellow = TripTables(spark, path).yellow_trips()
    want = yellow.where((F.year("tpep_pickup_datetime") == 2019) & F.month("tpep_pickup_datetime").isin(2, 3))
    want = want.withColumns({"year": F.year("tpep_pickup_datetime"), "month": F.month("tpep_pickup_datetime")})
    assert multiset(got) == multiset(want)


def test_validation_matches_the_rules(spark):
    for folder in (SF, "odd"):
        path = data_dir(folder)
        out = run_folder(spark, "validated")
        got = validate.validate_raw_csv_files(spark, path, out)
        assert multiset(got) == normalise(ref.validate(ref.load_files(path)))
        report = got.agg(F.sum("good_rows"), F.sum("bad_rows")).first()
        clean = spark.read.parquet(f"{out}/clean").count()
        quarantined = spark.read.parquet(f"{out}/quarantine")
        assert clean == report[0]
        assert quarantined.count() == report[1]
        assert set(quarantined.columns) == {"file_path", "line_number", "reason", "line"}


def test_validation_writes_clean_rows_for_every_layout(spark):
    # Made-up landed files for the test: one good and one bad line for each service.
    lines = []
    for name, service in schemas.SERVICES.items():
        path = f"landing/{name}_tripdata_2020-01.csv.gz"
        good = ["1", "2020-01-02 03:04:05", "2020-01-02 03:14:05"] + ["1"] * (len(service.columns) - 3)
        lines += [(path, 1, ",".join(service.columns)), (path, 2, ",".join(good)), (path, 3, "1,never")]
    raw = spark.createDataFrame(lines, "file_path string, line_number long, line string")
    out = run_folder(spark, "validated")
    report = validate.validate_files(spark, raw, out).collect()
    assert {(r["service"], r["good_rows"], r["bad_rows"]) for r in report} == {(s, 1, 1) for s in schemas.SERVICES}
    for name, service in schemas.SERVICES.items():
        row = spark.read.parquet(f"{out}/clean/service={name}").first()
        assert row[service.pickup].isoformat() == "2020-01-02T03:04:05"
    assert spark.read.parquet(f"{out}/quarantine").count() == len(schemas.SERVICES)


# Source text made up for the tests: a byte-order mark, carriage returns, blank and repeated lines, spaces.
SOURCE_LINES = ["\ufeffa,b\r", "", "1,x \r", "1,x \r", ' "q,\u00e9" ', "\ufeff", ""]


def source_listing(spark, folder, months):
    folder.mkdir(parents=True)
    for m in months:
        text = "".join(f"{line}\n" for line in [*SOURCE_LINES, str(m)])
        (folder / f"green_tripdata_2019-{m:02d}.csv.gz").write_bytes(gzip.compress(text.encode()))
    return spark.createDataFrame(
        [(f"file://{folder}/green_tripdata_2019-{m:02d}.csv.gz", "source") for m in months], "path string, store string")


def test_backfill_copies_missing_files_unchanged(spark, tmp_path):
    listing = source_listing(spark, tmp_path / "source" / "green", [1, 2, 3])
    gone = spark.createDataFrame([(f"file://{tmp_path}/none/green/green_tripdata_2019-05.csv.gz", "source")], listing.schema)
    recorded = spark.createDataFrame([("lake/green/green_tripdata_2019-03.csv.gz", "lake")], listing.schema)
    grid = (["green"], [2019], [1, 2, 3, 4, 5])
    lake_root = str(tmp_path / "lake")
    first = backfill.backfill(spark, listing.union(gone).union(recorded), lake_root, *grid)
    assert {(r.month, r.status) for r in first.collect()} == {
        (1, "loaded"), (2, "loaded"), (3, "skipped"), (4, "not_found"), (5, "not_found")}
    got = backfill.copied_lines(spark, first, lake_root).collect()
    assert sorted(tuple(r) for r in got) == [
        (f"lake/green/green_tripdata_2019-0{m}.csv.gz", i, line)
        for m in (1, 2) for i, line in enumerate([*SOURCE_LINES, str(m)], 1)]
    copy = tmp_path / "lake" / "green" / "green_tripdata_2019-02.csv.gz"
    assert gzip.decompress(copy.read_bytes()).decode() == "".join(f"{line}\n" for line in [*SOURCE_LINES, "2"])


def test_backfill_resumes_after_a_stop(spark, tmp_path):
    listing = source_listing(spark, tmp_path / "source" / "green", [1, 2, 3])
    broken = tmp_path / "source" / "green" / "green_tripdata_2019-02.csv.gz"
    whole = broken.read_bytes()
    broken.write_bytes(b"not gzip")
    lake_root = tmp_path / "lake"
    grid = (["green"], [2019], [1, 2, 3])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backfill.backfill(spark, listing, str(lake_root), *grid, parallel_copies=1)
    first = lake_root / "green" / "green_tripdata_2019-01.csv.gz"
    assert first.exists() and not (lake_root / "green" / broken.name).exists()
    written = first.stat().st_mtime_ns
    broken.write_bytes(whole)
    again = {r.month: r.status for r in backfill.backfill(spark, listing, str(lake_root), *grid).collect()}
    assert again[1] == "skipped" and again[2] == "loaded"
    assert first.stat().st_mtime_ns == written
    third = {r.status for r in backfill.backfill(spark, listing, str(lake_root), *grid).collect()}
    assert third == {"skipped"}


def test_backfill_plan_follows_the_listing(spark):
    path = data_dir(SF)
    rows = backfill.plan_backfill(spark, TripTables(spark, path).file_listing()).collect()
    got = {(r.service, r.year, r.month): r.status for r in rows}
    assert len(got) == 108
    listing = duck_for(path).execute("SELECT path, store FROM file_listing").fetchall()
    lake_paths = {p for p, s in listing if s == "lake"}
    sources = [p for p, s in listing if s == "source"]
    for (service, year, month), status in got.items():
        name = f"{service}_tripdata_{year}-{month:02d}.csv.gz"
        if f"lake/{service}/{name}" in lake_paths:
            assert status == "skipped"
        elif any(p.endswith(f"/{service}/{name}") for p in sources):
            assert status == "loaded"
        else:
            assert status == "not_found"


def test_convert_round_trip_twelve_files(spark):
    path = data_dir(SF)
    work = run_folder(spark, "convert")
    hv = TripTables(spark, path).hv_trips()
    export_csv(hv, f"{work}/csv", compression="gzip")
    back = tables.convert_csv_to_parquet(spark, f"{work}/csv", "fhvhv", f"{work}/out", files=12)
    assert multiset(back) == multiset(hv)
    counts = [r[1] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert len(counts) == 12 and max(counts) - min(counts) <= 1
    with pytest.raises(ValueError):
        tables.convert_csv_to_parquet(spark, f"{work}/csv", "no_such_schema", f"{work}/out2")
    # A header naming other columns fails the job (raised from the JVM).
    with pytest.raises(Exception, match="(?i)header|schema"):
        tables.convert_csv_to_parquet(spark, f"{work}/csv", "zones", f"{work}/out3").count()


def test_zone_lookup_round_trip_and_header_check(spark):
    path = data_dir(SF)
    work = run_folder(spark, "zones")
    zones = TripTables(spark, path).zones()
    export_csv(zones.coalesce(1), f"{work}/zones.csv")
    assert multiset(tables.load_zone_lookup(spark, f"{work}/zones.csv", f"{work}/t")) == multiset(zones)
    export_csv(zones.withColumnRenamed("Zone", "Name").coalesce(1), f"{work}/bad.csv")
    with pytest.raises(Exception, match="(?i)header|schema"):
        tables.load_zone_lookup(spark, f"{work}/bad.csv", f"{work}/t2").count()


def test_year_tables_agree_and_prune(spark):
    path = data_dir(SF)
    work = run_folder(spark, "fhv_year")
    fhv = TripTables(spark, path).fhv_trips()
    for month in range(1, 13):
        rows = fhv.where((F.year("pickup_datetime") == 2019) & (F.month("pickup_datetime") == month))
        export_csv(rows.coalesce(1), f"{work}/files/fhv_tripdata_2019-{month:02d}.csv.gz", compression="gzip")
    db = run_database(spark, "fhv_year")
    got = {r[0]: (r[1], r[2]) for r in tables.build_year_tables(
        spark, db, f"{work}/files/fhv_tripdata_2019-*.csv.gz").collect()}
    y2019 = fhv.where(F.year("pickup_datetime") == 2019)
    want = (y2019.count(), y2019.agg(F.count_distinct("Affiliated_base_number")).first()[0])
    assert got == {"external": want, "materialised": want, "partitioned": want}
    with pytest.raises(PySparkException):
        spark.sql(f"CREATE TABLE {db}.fhv_2019 USING parquet AS SELECT * FROM {db}.fhv_2019_external")
    march = forhire.read_date_range(spark, f"{db}.fhv_2019_partitioned", "2019-03-01", "2019-03-31")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    files = {r[0] for r in march.select(F.input_file_name()).distinct().collect()}
    assert all("pickup_date=2019-03-" in f for f in files)
    # Within every file the rows are ordered by the affiliated base (nulls first).
    import pyarrow.parquet as pq
    for f in files:
        bases = pq.read_table(local(f).replace("file://", "")).column("Affiliated_base_number").to_pylist()
        keyed = [(b is not None, b or "") for b in bases]
        assert keyed == sorted(keyed)


def test_active_bases_pruned_equals_plain(spark):
    path = data_dir(SF)
    assert (forhire.active_bases_pruned(spark, path).collect() == forhire.active_bases(spark, path).collect())


def test_no_stray_files_in_repository():
    assert not glob.glob("spark-warehouse/*")


def test_sql_forms_agree_with_dataframe_forms(spark):
    from triplake.plans import green, highvolume
    path = data_dir(SF)
    assert green.max_tip_by_route_sql(spark, path).collect() == green.max_tip_by_route(spark, path).collect()
    assert (highvolume.trips_started_between_sql(spark, path, "2019-03-01 00:00:00", "2019-03-31 23:59:59")
            .collect() == highvolume.trips_started_between(spark, path, "2019-03-01 00:00:00",
                                                           "2019-03-31 23:59:59").collect())


def test_csv_round_trip_and_even_files(spark):
    from triplake.jobs import exports
    path = data_dir("odd")
    t = TripTables(spark, path)
    back = exports.csv_round_trip(spark, t.green_trips(), "green", run_folder(spark, "csv"))
    assert multiset(back) == multiset(t.green_trips())
    report = exports.rewrite_even_files(spark, t.hv_trips(), run_folder(spark, "even"), files=12).first()
    assert report["files"] == 12 and report["rows"] == t.hv_trips().count()
    assert report["max_file_rows"] - report["min_file_rows"] <= 1


def test_absent_months_and_files_give_nothing(spark):
    path = data_dir(SF)
    root = run_folder(spark, "yellow_lake_empty")
    layout.write_service(TripTables(spark, path).yellow_trips(), "yellow", root)
    assert lake.scan_months(spark, root, "yellow", 2030, [1, 2]).count() == 0
    landed = landing.land_service_month(spark, path, "green", 2021, 12, run_folder(spark, "lake_empty"))
    assert landed.count() == 0
    assert landed.columns == ["file_path", "status", "rows", "columns"]


def test_replacing_a_table_keeps_it_whole(spark):
    name, folder = f"{run_database(spark, 'replaced')}.numbers", run_folder(spark, "replaced")
    replace_table(spark.range(5), name, folder)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, name, folder)
    assert spark.table(name).count() == 5
    assert sorted(r.id for r in replace_table(spark.range(10, 13), name, folder).collect()) == [10, 11, 12]
    assert sorted(r.id for r in replace_table(spark.table(name).where("id > 10"), name, folder).collect()) == [11, 12]
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark.range(3).withColumn("x", F.lit(1)), name, folder)
    assert spark.table(name).count() == 2


def test_tables_without_rows(spark):
    """Jobs over services that have no trips yet give no rows instead of failing."""
    folder = run_folder(spark, "no_rows")
    for name in schemas.SERVICE_ORDER:
        service = schemas.service(name)
        spark.createDataFrame([], service.schema).write.parquet(f"{folder}/{service.table}.parquet")
    assert layout.write_trip_lake(spark, folder).count() == 0
    assert reload.replace_months_reload(spark, folder).count() == 0
    root = run_folder(spark, "no_rows_lake")
    layout.write_service(spark.createDataFrame([], schemas.service("yellow").schema), "yellow", root)
    assert lake.scan_months(spark, root, "yellow", 2019, [2, 3]).count() == 0


def test_csv_keeps_line_breaks_quotes_and_empty_texts(spark):
    # Texts made up for the test.
    texts = ["", None, "a\nb", "c\r\nd", "\r", 'say "x", y', "back\\", '"', " s ", "NA", "\\\""]
    rows = spark.createDataFrame([("B1", t) for t in texts], "b string, t string").select(
        F.col("b").alias("dispatching_base_num"), F.lit(None).cast("timestamp").alias("pickup_datetime"),
        F.lit(None).cast("timestamp").alias("dropoff_datetime"), F.lit(1).alias("PULocationID"),
        F.lit(None).cast("int").alias("DOLocationID"), F.col("t").alias("SR_Flag"), F.col("t").alias("Affiliated_base_number"))
    work = run_folder(spark, "odd_csv")
    export_csv(rows, f"{work}/csv", compression="gzip")
    back = tables.convert_csv_to_parquet(spark, f"{work}/csv", "fhvhv", f"{work}/parquet", files=2)
    assert multiset(back) == multiset(rows)
