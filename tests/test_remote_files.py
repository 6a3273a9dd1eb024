"""Files read by URL in byte ranges: every line once, in order, whatever the range size."""

from __future__ import annotations

import gzip
import io
import urllib.request

import pytest

from triplake.sources import remote, urls

# Made-up lines: quotes, accents, carriage returns, blank lines, one line longer than most ranges.
LINES = ["h1,h2", "1,a", "", '2,"x,y"', "3,é✓\r", "\r", "4," + "z" * 300, "5,", "6,last"]
FIELDS = [["1", "a"], ["2", "x,y"], ["3", "é✓"], ["4", "z" * 300], ["5", None], ["6", "last"]]


@pytest.mark.parametrize("end", ["", "\n", "\n\n"])
def test_ranges_split_a_file_into_its_lines(tmp_path, end):
    data = ("\n".join(LINES) + end).encode()
    path = tmp_path / "a.csv"
    path.write_bytes(data)
    for size in [*range(1, 40), 299, 10_000]:
        ranges = remote.byte_ranges(path.as_uri(), size)
        assert len(ranges) == -(-len(data) // size)
        assert b"".join(line for part in ranges for line in remote.lines_between(path.as_uri(), *part)) == data


def test_rows_are_numbered_across_ranges(spark, tmp_path):
    text = "\n".join(LINES).encode()
    (tmp_path / "plain.csv").write_bytes(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text))
    (tmp_path / "header.csv").write_bytes(b"h1,h2\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    files = [(path.as_uri(),) for path in tmp_path.iterdir()]
    table = spark.createDataFrame([*files, *files, (None,)], "place string")
    got = {}
    for row in urls.read_csv_urls(table, "place", engine="python", range_bytes=20).collect():
        got.setdefault(row["url"].rsplit("/", 1)[-1], []).append((row["row_index"], row["fields"]))
    assert {name: sorted(rows) for name, rows in got.items()} == {
        name: list(enumerate(FIELDS)) for name in ("plain.csv", "packed.csv.gz")}


class Answer(io.BytesIO):
    """What a web server would send."""

    def __init__(self, data: bytes, status: int, headers: dict[str, str]):
        super().__init__(data)
        self.status, self.headers = status, headers

    def seekable(self) -> bool:
        return False


def test_web_servers_with_and_without_parts(monkeypatch):
    data = "\n".join(LINES).encode()

    def answer(request):
        start = int(request.get_header("Range", "bytes=0-")[6:-1])
        if "whole" in request.full_url:
            return Answer(data, 200, {"Content-Length": str(len(data))})
        return Answer(data[start:], 206 if start else 200, {"Content-Length": str(len(data) - start),
                                                           "Accept-Ranges": "bytes"})

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    for url, parts in (("http://host/parts.csv", 5), ("http://host/whole.csv", 1)):
        ranges = remote.byte_ranges(url, -(-len(data) // 5))
        assert len(ranges) == parts
        assert b"".join(line for part in ranges for line in remote.lines_between(url, *part)) == data
    with pytest.raises(OSError, match="whole file"):
        remote.open_at("http://host/whole.csv", 10)
