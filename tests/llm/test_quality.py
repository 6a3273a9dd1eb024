"""Quality rules against a plain count in Python, and against labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

from triplake.llm.common import WORD_PATTERN, read_table
from triplake.llm.quality import apply_quality_rules, document_quality


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(WORD_PATTERN, line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def measures(row) -> tuple:
    return (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    rows = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    assert rows.keys() == docs.keys()
    for doc, row in rows.items():
        assert measures(row) == plain_measures(docs[doc]), doc
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    good = [rows[d].kept for d, q in labels.items() if q == 1 and rows[d].n_words >= 50]
    bad = [rows[d].kept for d, q in labels.items() if q == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_odd_rows(spark):
    # Made-up texts: null, blank, odd spacing, one long line, repeated rows and clashing column names.
    texts = [None, "", " \n\t", "a b c a b c", "\x0bone\x0c two\r\nthree", "x " * 60000, "a\n\na\n a\na",
             "plain words in a row " * 3 + "\n" + "# * $ " * 30, "é ü ✓ 漢字 " * 20, "\\ ' \" a\\nb"]
    rows = [(i, t, "c", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, kept int")
    got = apply_quality_rules(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert measures(row) == plain_measures(texts[row.doc_id]), row.doc_id
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_lines_are_removed_and_documents_that_lose_too_much_rejected(spark):
    # Made-up text: prose with a licence line stays without it; a page of menus goes.
    prose = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(8))
    menu = "\n".join(" | ".join(f"m{i}x{j}" for j in range(12)) for i in range(8))
    docs = spark.createDataFrame([(1, "Licensed under CC BY 4.0.\n" + prose), (2, prose[:200] + "\n" + menu)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert got[1].kept and got[1].clean_text == prose
    assert not got[2].kept and not got[2].base_failed
