"""The stages one after the other, and each on odd rows."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from triplake.llm.common import read_table


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_all_stages(spark):
    docs = read_table(spark, folder(), "documents")
    labels = read_table(spark, folder(), "labels")
    rows = run(spark, folder()).collect()
    left = {r.doc_id for r in rows}
    clean = {r.doc_id for r in docs.join(labels, "doc_id").where("toxic = 0 AND quality = 1").collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(toxic & left) <= 0.1 * len(toxic)
    assert len(clean & left) >= 0.8 * len(clean)
    assert sum(r.length for r in rows) > 0.98 * 2048 * len({r.sequence_id for r in rows})


@pytest.mark.parametrize("name,stage", STAGES)
def test_odd_rows(spark, name, stage):
    # Made-up rows: nulls in every column, repeats, odd characters, and columns named like the stages' own.
    text = " ".join(f"wörd{i} é" for i in range(90))
    rows = [(1, text, "en", "s", 5, 1.0, "x"), (2, None, None, None, None, None, None), (3, "", "en", "s", 0, 0.0, ""),
            (4, text + " tail� end", "fr", 'q"\\', 9, 1.0, "x"), (None, text[7:], "en", "s", 3, 1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score double, kept string")
    got = stage(spark, docs, folder())
    found = got.collect()
    assert found
    if name != "packing":
        assert got.columns == COLUMNS
        assert {r.doc_id: (r.lang, r.source) for r in found}.items() <= {r[0]: (r[2], r[3]) for r in rows}.items()
    assert stage(spark, docs.limit(0), folder()).count() == 0
