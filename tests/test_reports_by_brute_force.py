"""Reports without a SQL statement, checked by brute force over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import landed_rules as ref
from support import data_dir, duck_for
from triplake.plans import forhire, highvolume, services
from triplake.session import run_folder
from triplake.sources import urls
from triplake.sources.tables import TripTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_k_longest_trips(spark, folder):
    path = data_dir(folder)
    got = highvolume.limit_top_k(spark, path, k=20).collect()
    durations = sorted(
        (r[0] for r in duck_for(path).execute(
            "SELECT CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000) AS BIGINT) "
            "FROM hv_trips WHERE dropoff_datetime IS NOT NULL").fetchall()), reverse=True)[:20]
    assert [r["duration_seconds"] for r in got] == durations


@pytest.mark.parametrize("report,key,exact_sql", [
    (forhire.approx_distinct_bases, ("year", "month"),
     "SELECT year(timezone('UTC', pickup_datetime)), month(timezone('UTC', pickup_datetime)), "
     "count(DISTINCT \"Affiliated_base_number\") FROM fhv_trips GROUP BY 1, 2"),
    (highvolume.approx_active_bases_by_day, ("pickup_date",),
     "SELECT CAST(timezone('UTC', pickup_datetime) AS DATE), count(DISTINCT \"Affiliated_base_number\") "
     "FROM hv_trips GROUP BY 1"),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_ten_percent(spark, report, key, exact_sql, folder):
    path = data_dir(folder)
    exact = {tuple(r[:-1]): r[-1] for r in duck_for(path).execute(exact_sql).fetchall()}
    got = report(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[tuple(r[k] for k in key)]
        if want == 0:
            assert r["bases_estimate"] == 0
        else:
            assert abs(r["bases_estimate"] - want) <= 0.1 * want


def test_column_profile(spark):
    path = data_dir("odd")
    got = {(r["table_name"], r["position"]): r for r in services.column_profile(spark, path).collect()}
    con = duck_for(path)
    for table in services.TRIP_TABLES + ["taxi_zones"]:
        df = TripTables(spark, path).table(table)
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for i, (name, dtype) in enumerate(df.dtypes):
            nn = con.execute(f'SELECT count("{name}") FROM {table}').fetchall()[0][0]
            r = got[(table, i + 1)]
            assert (r["column_name"], r["data_type"], r["non_null"], r["rows"]) == (name, dtype, nn, rows)


def test_url_reader_matches_the_lines(spark):
    path = data_dir("sf0.01")
    work = run_folder(spark, "urls")
    raw = TripTables(spark, path).raw_csv_lines()
    files = ref.load_files(path)
    keyed = raw.withColumn("file_key", F.regexp_replace("file_path", "[^A-Za-z0-9_.-]", "_"))
    (keyed.repartition("file_key").sortWithinPartitions("file_key", "line_number")
          .select("line", "file_key").write.partitionBy("file_key").text(work))
    table = spark.read.text(work).select(F.input_file_name().alias("url"),
                                         F.regexp_extract(F.input_file_name(), "file_key=([^/]+)", 1).alias("k"))
    mapping = {r["k"]: r["url"] for r in table.distinct().collect()}
    for engine in ("spark", "python"):
        # A tiny block size makes every file span many numbering blocks.
        got = urls.read_csv_urls(table.select("url").distinct(), block_lines=5, engine=engine).collect()
        by_url = {}
        for r in got:
            by_url.setdefault(r["url"], []).append((r["row_index"], r["fields"]))
        for p, lines in files.items():
            url = mapping[p.replace("/", "_")]
            want = [[None if f == "" else ref.unquote(f) for f in ref.split(t)] for _, t in ref.data(lines)]
            assert [f for _, f in sorted(by_url.get(url, []))] == want


@pytest.mark.parametrize("engine", ["spark", "python"])
def test_missing_url_fails(spark, engine):
    table = spark.createDataFrame([("file:///no/such/file.csv",)], "url string")
    with pytest.raises(Exception):
        urls.read_csv_urls(table, engine=engine).collect()


def test_large_file_is_split_and_numbered_in_order(spark, tmp_path):
    # A made-up file for the test: a header and 200,000 numbered lines, read in small splits.
    path = tmp_path / "big.csv"
    path.write_text("n,v\n" + "".join(f"{i},x\n" for i in range(200_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = urls.read_csv_urls(spark.createDataFrame([(f"file://{path}",)], "url string"), block_lines=1000)
        assert spark.read.text(f"file://{path}").rdd.getNumPartitions() > 10
        bad = got.where(F.col("fields")[0].cast("long") != F.col("row_index")).count()
        assert bad == 0 and got.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_airport_durations_are_true_percentiles(spark):
    import bisect
    path = data_dir("sf0.01")
    got = highvolume.airport_trip_durations(spark, path).collect()
    con = duck_for(path)
    exact = {}
    for direction, col in (("from_airport", "PULocationID"), ("to_airport", "DOLocationID")):
        rows = con.execute(
            f"SELECT year(timezone('UTC', pickup_datetime)), month(timezone('UTC', pickup_datetime)), "
            f"CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000) AS BIGINT) "
            f"FROM hv_trips t JOIN taxi_zones z ON t.\"{col}\" = z.\"LocationID\" "
            f"WHERE z.service_zone = 'Airports' AND dropoff_datetime IS NOT NULL").fetchall()
        for y, m, s in rows:
            exact.setdefault((direction, y, m), []).append(s)
    assert {(r["direction"], r["year"], r["month"]) for r in got} == set(exact)
    for r in got:
        values = sorted(exact[(r["direction"], r["year"], r["month"])])
        assert r["trips"] == len(values)
        for q, v in ((0.5, r["median_seconds"]), (0.9, r["p90_seconds"])):
            # The returned value is an element whose rank is within the sketch's error of q.
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * len(values)
            assert lo - 1 <= target <= hi + 1
