"""Plain-Python restatements of the landed-file rules, used to check the Spark jobs.

They walk the lines of each file one by one - slow, but obviously right -
and are only ever run on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import duckdb

from triplake import schemas

CLOCK = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
NAME = re.compile(r"([A-Za-z]+)_tripdata_(\d{4})-(\d{2})\.csv\.gz$")
LAYOUTS = {s: schemas.service(s).columns for s in ("green", "fhv", "yellow", "fhvhv")}


def split(line: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote(f):
    if f is not None and len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def clock(text):
    if text is None or not CLOCK.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def load_files(folder: str) -> dict[str, dict[int, str]]:
    rows = duckdb.sql(f"SELECT file_path, line_number, line FROM '{folder}/raw_csv_lines.parquet'").fetchall()
    files: dict[str, dict[int, str]] = defaultdict(dict)
    for path, number, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if number == 1 and text.startswith("﻿"):
            text = text[1:]
        files[path][number] = text
    return files


def header_facts(lines: dict[int, str]):
    header = split(lines[1])
    has_index = len(header) > 1 and header[0] == ""
    columns = header[1:] if has_index else header
    return header, has_index, columns


def data(lines: dict[int, str]):
    return [(n, t) for n, t in sorted(lines.items()) if n > 1 and t != ""]


def layout_of(columns):
    for name in ("green", "fhv"):
        if columns == LAYOUTS[name]:
            return name
    return None


def row_ordinals(files):
    out = []
    for path, lines in files.items():
        for i, (n, _) in enumerate(data(lines)):
            out.append((path, n, i))
    return out


def parse_timestamps(files):
    out = []
    for path, lines in files.items():
        if 1 not in lines:
            continue
        _, has_index, columns = header_facts(lines)
        if layout_of(columns) is None:
            continue
        o = 1 if has_index else 0
        for n, text in data(lines):
            f = split(text)
            p = unquote(f[1 + o]) if len(f) > 1 + o else None
            d = unquote(f[2 + o]) if len(f) > 2 + o else None
            out.append((path, n, clock(p), clock(d)))
    return out


def misfiled(files):
    out = []
    for path, lines in files.items():
        m = NAME.search(path)
        if 1 not in lines or not m:
            continue
        header, has_index, columns = header_facts(lines)
        if layout_of(columns) is None:
            continue
        start = dt.datetime(int(m.group(2)), int(m.group(3)), 1)
        nxt = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        o = 1 if has_index else 0
        parsed = early = late = 0
        for _, text in data(lines):
            f = split(text)
            if len(f) != len(header):
                continue
            p = clock(unquote(f[1 + o]))
            if p is None:
                continue
            parsed += 1
            early += p < start
            late += p >= nxt
        out.append((path, parsed, early, late))
    return out


def validate(files):
    out = []
    for path, lines in files.items():
        m = NAME.search(path)
        service = m.group(1) if m else None
        ok = False
        header, has_index = [], False
        if 1 in lines:
            header, has_index, columns = header_facts(lines)
            ok = service in LAYOUTS and columns == LAYOUTS[service]
        o = 1 if has_index else 0
        good = 0
        rows = data(lines)
        for _, text in rows:
            f = split(text)
            if not ok or len(f) != len(header):
                continue
            p, d = unquote(f[1 + o]), unquote(f[2 + o])
            if clock(p) is not None and (d == "" or clock(d) is not None):
                good += 1
        out.append((path, service, int(m.group(2)) if m else None, int(m.group(3)) if m else None,
                    ok, len(rows), good, len(rows) - good))
    return out


def inferred_types(files):
    out = []
    for path, lines in files.items():
        if 1 not in lines:
            continue
        header = split(lines[1])
        values = defaultdict(list)
        for _, text in data(lines):
            f = split(text)
            if len(f) != len(header):
                continue
            for i, v in enumerate(f):
                v = unquote(v)
                if v not in ("", "NA", "N/A"):
                    values[i].append(v)
        for i, name in enumerate(header):
            vs = values[i]

            def fits(kind, v):
                if kind in ("int", "bigint"):
                    if not re.match(r"^[+-]?\d+$", v):
                        return False
                    limit = 2**31 if kind == "int" else 2**63
                    return -limit <= int(v) < limit
                if kind == "double":
                    return re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", v) is not None
                return clock(v) is not None
            kind = "string"
            if vs:
                for k in ("int", "bigint", "double", "timestamp"):
                    if all(fits(k, v) for v in vs):
                        kind = k
                        break
            out.append((path, i + 1, name if name != "" else f"_c{i}", kind))
    return out


def green_rows_that_load(files):
    """Number of green lines that load: right field count, every present value converts."""
    types = [f.dataType.simpleString() for f in schemas.service("green").schema.fields]

    def converts(v, kind):
        if v in ("", "NA", "N/A"):
            return True
        if kind == "timestamp":
            return clock(v) is not None
        if kind in ("int", "bigint"):
            limit = 2**31 if kind == "int" else 2**63
            return re.match(r"^[+-]?\d+$", v) is not None and -limit <= int(v) < limit
        if kind == "double":
            return re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", v) is not None
        return True

    loaded = 0
    for path, lines in files.items():
        if not re.search(r"(^|/)green_tripdata_[^/]*$", path) or 1 not in lines:
            continue
        header, has_index, columns = header_facts(lines)
        if columns != LAYOUTS["green"]:
            continue
        o = 1 if has_index else 0
        for _, text in data(lines):
            f = split(text)
            if len(f) != len(header):
                continue
            if all(converts(unquote(f[o + i]), k) for i, k in enumerate(types)):
                loaded += 1
    return loaded


def typed_fhv_rows(files):
    """Typed for-hire rows: header names the layout (case ignored), exactly 7 fields."""
    layout = [c.lower() for c in LAYOUTS["fhv"]]
    out = []
    for path, lines in files.items():
        if not re.search(r"(^|/)fhv_tripdata_[^/]*$", path) or 1 not in lines:
            continue
        if [h.lower() for h in split(lines[1])] != layout:
            continue
        for n, text in data(lines):
            f = [unquote(v) for v in split(text)]
            if len(f) != 7:
                continue
            f = [None if v in ("", "NA", "N/A") else v for v in f]

            def whole(v):
                if v is None or not re.match(r"^[+-]?\d+$", v) or not -2**31 <= int(v) < 2**31:
                    return None
                return int(v)
            out.append((path, n, f[0], clock(f[1]), clock(f[2]), whole(f[3]), whole(f[4]), f[5], f[6]))
    return out
