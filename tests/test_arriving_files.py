"""Queries run again in one session see files and dimensions that changed in between."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from support import data_dir
from triplake.plans import highvolume, landed
from triplake.session import local_path, run_folder
from triplake.streaming import arrivals


def table_in_parts(source: str, name: str, folder: str, parts: int) -> list[str]:
    """Write a table outside Spark as a folder; only its first file is in place yet."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    waiting = []
    for i in range(parts):
        path = f"{folder}/{name}-{i}.parquet"
        duckdb.sql(f"COPY (SELECT * FROM '{source}/{name}.parquet' WHERE hash({key(name)}) % {parts} = {i}) "
                   f"TO '{path}' (FORMAT parquet)")
        waiting.append(path)
    return waiting


def key(name: str) -> str:
    return "file_path" if name == "raw_csv_lines" else "pickup_datetime"


@pytest.mark.parametrize("query,table", [
    (landed.parse_timestamps, "raw_csv_lines"), (landed.source_row_ordinal, "raw_csv_lines"),
    (landed.csv_scan_typed, "raw_csv_lines"), (highvolume.busiest_routes, "hv_trips"),
    (highvolume.busiest_pickup_zones, "hv_trips"), (arrivals.stream_daily_pickups, "hv_trips"),
    (arrivals.stream_busiest_pickup_zones, "hv_trips"), (arrivals.stream_ingest_landed_files, "raw_csv_lines")])
def test_new_files_count(spark, query, table):
    source, folder = data_dir("sf0.001"), local_path(run_folder(spark, "arriving"))
    os.makedirs(folder)
    shutil.copy(f"{source}/taxi_zones.parquet", folder)
    for i, path in enumerate(table_in_parts(source, table, folder, 2)):
        shutil.move(path, f"{folder}/{table}.parquet/part-{i}.parquet")
        query(spark, folder).count()
    got, want = (sorted(map(str, query(spark, place).collect())) for place in (folder, source))
    assert got == want
