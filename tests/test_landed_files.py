"""Landed-file jobs checked against plain-Python restatements and hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import landed_rules as ref
from support import data_dir, normalise
from triplake.plans import landed

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_ordinals(spark, folder):
    path = data_dir(folder)
    files = ref.load_files(path)
    # A tiny block size makes every file span many blocks.
    got = landed.source_row_ordinal(spark, path, block_lines=7)
    assert rows(got) == normalise(ref.row_ordinals(files))


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_timestamps(spark, folder):
    path = data_dir(folder)
    assert rows(landed.parse_timestamps(spark, path)) == normalise(ref.parse_timestamps(ref.load_files(path)))


def test_strict_parsing_fails_on_a_bad_time(spark):
    with pytest.raises(PySparkException):
        landed.parse_timestamps(spark, data_dir("sf0.01"), strict=True).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_misfiled_month_rows(spark, folder):
    path = data_dir(folder)
    assert rows(landed.misfiled_month_rows(spark, path)) == normalise(ref.misfiled(ref.load_files(path)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_types(spark, folder):
    path = data_dir(folder)
    assert rows(landed.csv_scan_inferred(spark, path)) == normalise(ref.inferred_types(ref.load_files(path)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_scan_matches_the_rules(spark, folder):
    path = data_dir(folder)
    assert rows(landed.csv_scan_typed(spark, path)) == normalise(ref.typed_fhv_rows(ref.load_files(path)))


def test_typed_scan_keeps_only_well_formed_for_hire_lines(spark):
    path = data_dir("sf0.01")
    files = ref.load_files(path)
    want = 0
    for p, lines in files.items():
        if "fhv_tripdata_" not in p or 1 not in lines:
            continue
        header = [h.lower() for h in ref.split(lines[1])]
        if header != [c.lower() for c in ref.LAYOUTS["fhv"]]:
            continue
        want += sum(1 for _, t in ref.data(lines) if len(ref.split(t)) == 7)
    got = landed.csv_scan_typed(spark, path)
    assert got.count() == want
    assert dict(got.dtypes)["pickup_datetime"] == "timestamp"
    assert dict(got.dtypes)["PUlocationID"] == "int"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_number long, line string")


def test_whole_seconds_truncate_toward_zero(spark):
    from triplake.functions import timeparts as tp
    df = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 2, 100000)),
        (dt.datetime(2024, 1, 1, 0, 0, 2, 100000), dt.datetime(2024, 1, 1, 0, 0, 0, 900000)),
        (dt.datetime(2024, 1, 1, 0, 0, 0), None),
    ], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(tp.whole_seconds("a", "b")).collect()]
    assert got == [1, -1, None]
    assert df.select(tp.whole_seconds("a", "b")).dtypes[0][1] == "bigint"


def test_on_day_keeps_the_last_half_second(spark):
    from triplake.functions import timeparts as tp
    df = spark.createDataFrame([
        (dt.datetime(2019, 1, 15, 23, 59, 59, 500000),), (dt.datetime(2019, 1, 16, 0, 0),),
        (dt.datetime(2019, 1, 15, 0, 0),)], "t timestamp")
    assert df.where(tp.on_day("t", "2019-01-15")).count() == 2
    assert df.where(tp.in_closed_range("t", "2019-01-15 00:00:00", "2019-01-15 23:59:59")).count() == 1
    assert df.where(F.lit(True)).count() == 3
