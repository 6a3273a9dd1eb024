"""Runs of words against a search that tries every period."""

from __future__ import annotations

import random
import time

import numpy as np

from triplake.llm.periodic_runs import collapse_runs, describe_runs, find_runs


def plain_runs(words, least=6, times=4):
    """(start, length, period) of all runs: for each period, the longest stretches where words that far apart agree."""
    found, n = {}, len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def random_words(pick):
    words = []
    while len(words) < pick.randint(0, 60):
        part = pick.choices("abc", k=pick.randint(1, 5))
        words += part * pick.choice([1, 1, 2, 4, 5, 9]) + part[:pick.randint(0, len(part))]
    return words


def test_runs_of_many_small_texts():
    pick = random.Random(2)
    for _ in range(1500):
        words = random_words(pick)
        got = find_runs(np.array([ord(w) for w in words], dtype=np.int64))
        assert [tuple(row) for row in got.tolist()] == plain_runs(words), words


def test_long_loops_take_time_in_proportion():
    for codes in (np.zeros(400_000), np.arange(400_000) % 7, np.arange(400_000) % 90_000,
                  np.append(np.zeros(200_000), np.arange(200_000) % 2)):
        began = time.monotonic()
        assert len(find_runs(codes.astype(np.int64))) >= 1
        assert time.monotonic() - began < 20


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    # Looping texts made up for this test; a no-break space is part of a word.
    pick = random.Random(6)
    texts = ["", " \n ", "no loop here", "la  la\nla la\tla la", "a\xa0b " * 6, None]
    texts += [" ".join(random_words(pick)) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, texts[3], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w for w in (texts[3 if row.doc_id is None else row.doc_id] or "").encode().split()]
        words = [w.decode() for w in words]
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == plain_collapse(words, want) and row.n_words == len(words)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_description_shows_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b " + "c d " * 4), (2, "x")], "doc_id long, text string")
    one, two = describe_runs(collapse_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 7, 8, 2, 4000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256.startswith("e3b0c442")
