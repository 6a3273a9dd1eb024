"""The copy by pickup date: what a refresh writes, skips and survives."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import landed_rules as ref
from support import data_dir, normalise
from triplake import schemas
from triplake.jobs import dated
from triplake.plans import forhire
from triplake.session import local_path, run_folder
from triplake.sinks.datedcopy import DatedCopy

SCHEMA = "pickup_datetime timestamp, Affiliated_base_number string"


def files_under(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(local_path(root)).rglob("*.parquet")}


def trips_of(spark, days):
    return spark.createDataFrame([(dt.datetime(2020, 1, day, 12), f"B{n}") for day in days for n in range(20)], SCHEMA)


def test_refresh_writes_only_new_files_dates(spark):
    root = run_folder(spark, "dated")
    copy = DatedCopy(spark, root, trips_of(spark, [1]).schema, "pickup_datetime", "Affiliated_base_number")
    assert copy.trips().count() == 0
    content = {"a": trips_of(spark, [1, 2]), "b": trips_of(spark, [2, 3])}

    def read(new):
        asked.extend(new)
        rows = [content[name] for name in new]
        return rows[0].union(rows[1]) if len(rows) == 2 else rows[0]

    asked = []
    assert copy.refresh(["a"], read)
    before = files_under(root)
    assert not copy.refresh(["a"], read) and files_under(root) == before

    def stops(new):
        return read(new).withColumn("Affiliated_base_number", F.when(
            F.dayofmonth("pickup_datetime") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.lit("x")))

    with pytest.raises(Exception, match="stopped"):
        copy.refresh(["a", "b"], stops)
    assert copy.trips().count() == 40
    assert copy.refresh(["a", "b"], read) and asked == ["a", "b", "b"]
    assert before.items() <= files_under(root).items()
    got = Counter((r.pickup_date.day, r.refresh) for r in copy.trips().collect())
    assert got == {(1, 1): 20, (2, 1): 20, (2, 2): 20, (3, 2): 20}
    assert copy.refresh(["b"], read)  # a source file is gone: only what is there now counts
    assert Counter(r.pickup_date.day for r in copy.trips().collect()) == {2: 20, 3: 20}


def test_second_question_writes_nothing(spark):
    root, path = run_folder(spark, "dated"), data_dir("sf0.001")
    first = forhire.active_bases_pruned(spark, path, root=root).collect()
    before = files_under(root)
    assert forhire.active_bases_pruned(spark, path, root=root).collect() == first
    assert forhire.active_bases_pruned(spark, path, "2020-01-01", "2020-01-31", root=root).count() == 1
    assert files_under(root) == before
    plan = forhire.base_trip_history(spark, path, root=root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "EqualTo(Affiliated_base_number,B93901)" in plan


def test_one_base_stands_in_few_row_groups(spark):
    root = run_folder(spark, "dated")
    rows = spark.range(200_000).select(
        (F.timestamp_seconds(F.lit(1_580_000_000) + F.col("id") % 86_400 * 3)).alias("pickup_datetime"),
        F.concat(F.lit("B"), F.lpad((F.col("id") * 7919 % 500).cast("string"), 3, "0")).alias("Affiliated_base_number"))
    copy = DatedCopy(spark, root, rows.schema, "pickup_datetime", "Affiliated_base_number")
    copy.refresh(["all"], lambda new: rows, max_records_per_file=2000)
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files_under(f"{root}/trips")]
    column = groups[0].num_columns - 1
    holding = sum(g.column(column).statistics.min <= "B250" <= g.column(column).statistics.max for g in groups)
    assert len(groups) > 80 and holding < len(groups) / 10


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landed_files_by_date(spark, name):
    path = data_dir(name)
    columns = [c.lower() for c in schemas.service("fhv").columns]
    trips, first, refreshes = Counter(), Counter(), {}
    for file, lines in ref.load_files(path).items():
        month = file.rsplit("fhv_tripdata_", 1)[-1].removesuffix(".csv.gz")
        if "/fhv_tripdata_" not in file or 1 not in lines or ref.split(lines[1].lower()) != columns:
            continue
        for _, line in ref.data(lines):
            fields = ref.split(line)
            if len(fields) != 7:
                continue
            time = ref.clock(ref.unquote(fields[1]))
            day = time.date() if time else None
            trips[day] += 1
            first[day] += month <= "2019-03"
            refreshes.setdefault(day, set()).add(month <= "2019-03")
    want = [(day, n, first[day], len(refreshes[day])) for day, n in trips.items()]
    got = [tuple(r) for r in dated.refresh_dated_trip_copy(spark, path).collect()]
    assert normalise(got) == normalise(want)
