"""Removal of repeated passages against a brute-force search."""

from __future__ import annotations

import hashlib
import os
import random

from triplake.llm import repeats
from triplake.llm.common import read_table
from triplake.llm.repeats import maximal_repeats, remove_repeats, repeated_passages


def brute_force(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, int, int]]:
    seen, result = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        result[doc] = bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs
    return result


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = brute_force([(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()], 100)
    rows = repeated_passages(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        kept, removed, spans = want[r.doc_id]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (removed, spans, hashlib.sha256(kept).hexdigest()), r.doc_id


def test_random_texts_with_shared_and_periodic_passages(spark):
    pick = random.Random(11)
    passages = ["".join(pick.choice("ab é") for _ in range(pick.randint(30, 160))) for _ in range(6)] + ["ab" * 90, "a" * 150]
    docs = [(i * 3, "".join(pick.choice([*passages, "x", "yz", passages[0][5:60]]) for _ in range(pick.randint(0, 6))))
            for i in range(150)]
    docs += [(1, None), (2, ""), (4, "a" * 5000), (5, "word " * 3000)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, kept int").repartition(7)
    want = brute_force(docs, 40)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(df, 40).collect()}
    assert got == want


def test_passage_in_most_documents_is_spread_over_tasks(spark, monkeypatch):
    pick = random.Random(3)

    def words(size):
        return "".join(pick.choice("abcdefgh ") for _ in range(size))

    def bounded(texts, length):
        assert len(texts) <= 1000
        return maximal_repeats(texts, length)

    passage = words(150)
    docs = [(i, words(90) + passage[i % 7:] + words(90)) for i in range(3000)]
    monkeypatch.setattr(repeats, "maximal_repeats", bounded)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(df, 100).collect()}
    assert got == brute_force(docs, 100)


def test_repeated_rows_and_null_keys(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(80))
    df = spark.createDataFrame([(7, text), (7, text), (None, text)], "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 99, len(r.kept)) for r in remove_repeats(df, 100).collect())
    assert kept == [(7, 0), (7, len(text)), (99, 0)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_maximal_repeats_list_all_occurrences():
    a, b = "0123456789" * 2, "abcdefghij"
    texts = [f"x{a}{b}1", f"y{a}{b}2", f"z{a}{b[:5]}#3"]
    found = sorted((size, sorted(places)) for size, places in maximal_repeats([t.encode() for t in texts], 21))
    assert found == [(25, [(0, 1), (1, 1), (2, 1)]), (30, [(0, 1), (1, 1)])]
