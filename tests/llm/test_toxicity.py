"""Toxic passages: the scan against brute force, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pyarrow as pa

from triplake.llm import toxicity
from triplake.llm.common import read_table
from triplake.llm.toxicity import PassageModel, fit_passage_model, score_toxicity, toxicity_scores, words_in_context


def brute_force(scores: list[float]) -> list[tuple[int, int]]:
    """All maximal segments: take the best one, then the same on either side of it."""
    best, span = 0.0, None
    for i in range(len(scores)):
        for j in range(i + 1, len(scores) + 1):
            total = sum(scores[i:j])
            if total > best + 1e-9 or span and abs(total - best) <= 1e-9 and j - i < span[1] - span[0]:
                best, span = total, (i, j)
    if span is None:
        return []
    left, right = brute_force(scores[:span[0]]), brute_force(scores[span[1]:])
    return [*left, span, *((a + span[1], b + span[1]) for a, b in right)]


def test_scan_finds_all_maximal_segments():
    pick = random.Random(3)
    for _ in range(300):
        model = PassageModel({"x": pick.uniform(1, 4), "y": pick.uniform(0.3, 2)}, other=-pick.uniform(0.3, 2))
        words = [pick.choice("xyab" + "c" * pick.randint(0, 4)) for _ in range(pick.randint(0, 14))]
        n, found = model.passages(" ".join(words))
        assert n == len(words)
        assert [s[:2] for s in found] == brute_force([model.words.get(w, model.other) for w in words])


def test_scan_is_linear_for_many_separate_passages():
    # 200,000 hits that stay passages of their own, each starting from a lower total than the last.
    model = PassageModel({"x": 1.0}, other=-2.0)
    n, found = model.passages("x a " * 200_000)
    assert n == 400_000 and len(found) == 200_000


def test_only_toxic_text_counts_words_by_context():
    # Made-up texts; the last one is the toxic one.
    texts = pa.RecordBatch.from_pydict({"text": ["a b a", "c b", "a b b"], "toxic": [False, False, True]})
    found = [(r["word"], r["context"], r["other"], r["toxic"]) for batch in words_in_context(iter([texts])) for r in batch.to_pylist()]
    after = {word: zlib.crc32(word.encode()) for word in ("", "a", "b")}
    assert sorted(found, key=str) == sorted([("a", None, 2, 0), ("b", None, 2, 0), ("c", None, 1, 0), ("a", after[""], 0, 1),
                                             ("b", after["a"], 0, 1), ("b", after["b"], 0, 1)], key=str)


def test_training_texts_stay_where_they_are_read(spark, monkeypatch):
    # Made-up texts and labels; one document is labelled twice and counts twice.
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (None, "a"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (3, 1), (None, 0)], "doc_id long, toxic int")
    counts = []
    monkeypatch.setattr(toxicity, "staged", lambda df, label: counts.append(df) or df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for labels too large for Spark's own choice
    try:
        fit_passage_model(docs, labels)
        plan = counts[0]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.word, r.other, r.toxic, r.contexts) for r in counts[0].collect()) == [
            ("a", 1, 2, 1), ("b", 1, 0, 0), ("c", 0, 2, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (toxicity_scores(spark, folder).where("held_out")
            .join(read_table(spark, folder, "labels"), "doc_id").collect())
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert len(toxic) > 20
    assert sum(s >= 0.5 for s in toxic) > 0.85 * len(toxic)
    assert sum(s >= 0.5 for s in clean) <= 0.01 * len(clean)


def test_odd_rows(spark):
    # Made-up texts; "vile" marks the toxic ones.
    rows = [(i, f"some plain words number {i}" + " vile" * (i % 3 == 0) + " here", "x") for i in range(600)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "vile " * 20000, "x"), (1002, "vile " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1000, 1), (None, 1), (1001, None)],
                                   "doc_id long, toxic int")
    model = fit_passage_model(docs, labels)
    got = [(r.doc_id, r.score) for r in score_toxicity(docs, model).collect()]
    assert len(got) == 604
    assert all((s >= 0.5) == (i % 3 == 0 if i < 600 else i == 1002) for i, s in got)
    empty = fit_passage_model(docs.limit(0), labels)
    assert all(r.score < 0.5 for r in score_toxicity(docs, empty).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0
