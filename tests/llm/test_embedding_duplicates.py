"""Vector links against all pairs."""

from __future__ import annotations

import os

import numpy as np

from triplake.llm.common import read_table
from triplake.llm.embedding_duplicates import SmallWorld, count_links, link_vectors, near_duplicate_vectors
from test_near_duplicates import plain_components


def all_links(ids, vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(linked) if a < b]
    return dict(zip(ids, linked.sum(axis=1).tolist())), plain_components(edges, ids)


def test_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    source = read_table(spark, folder, "embeddings").collect()
    n, component = all_links([r.vec_id for r in source], np.array([r.embedding for r in source], float), 0.9)
    rows = near_duplicate_vectors(spark, folder).collect()
    assert len(rows) == len(source)
    assert sum(r.n_links for r in rows) >= 0.99 * sum(n.values())
    assert all(r.n_links <= n[r.vec_id] for r in rows)
    assert sum(r.component_id != component[r.vec_id] for r in rows) <= 0.01 * len(rows)
    assert all(r.kept == (r.component_id == r.vec_id) for r in rows)


def test_graph_finds_links_in_crowds():
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(60, 32))
    crowd = np.concatenate([c + 0.12 * pick.normal(size=(n, 32)) for c, n in zip(centres, [900] + [3] * 59)])
    vectors = np.concatenate([crowd, pick.normal(size=(4000, 32))])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[pick.permutation(len(vectors))].astype("f4")
    true = int((vectors @ vectors.T >= 0.9).sum())
    found = sum(len(q) for q, _, _ in SmallWorld(vectors).audited(vectors, 0.9))
    assert 0.99 * true <= found <= true


def test_crowd_is_counted_in_blocks():
    pick = np.random.default_rng(8)
    vectors = np.concatenate([pick.normal(size=16) + 0.05 * pick.normal(size=(5000, 16)), pick.normal(size=(3000, 16))])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[pick.permutation(len(vectors))]
    linked = vectors @ vectors.T >= 0.9
    np.fill_diagonal(linked, False)
    graph = SmallWorld(vectors.astype("f4"))
    assert max(len(q) for q, _, _ in graph.audited(vectors.astype("f4"), 0.9)) < linked.sum() / 4
    copies = np.ones(len(vectors), dtype=int)
    n, low = count_links(graph, vectors, vectors, np.arange(len(vectors)), copies, 0.9)
    assert (n <= linked.sum(axis=1)).all() and n.sum() >= 0.999 * linked.sum()
    crowd = np.flatnonzero(linked.sum(axis=1) > 1000)
    assert (low[crowd] == low[crowd[0]]).all() and low[crowd[0]] <= crowd[0]
    n, _ = count_links(graph, vectors, vectors[:500], None, np.ones(len(vectors) + 500, dtype=int), 0.9)
    true = vectors[:500] @ vectors.T >= 0.9
    assert 0.999 * true.sum() <= n[len(vectors):].sum() == n[:len(vectors)].sum() <= true.sum()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 0.0]), (5, None), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, []), (10, [-1.0, 0.0]), (11, [1.0, 0.0, 0.0]), (12, [1e-200, 0.0]), (13, [1e200, 0.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    want = {i: (0, i) for i, _ in rows} | {i: (4, 1) for i in (1, 2, 3, 12, 13)}
    assert got == want
    assert link_vectors(df.limit(0)).count() == 0


def test_a_search_that_finds_nothing_fails_the_audit(monkeypatch):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(3000, 24))
    vectors[1] = vectors[0] + 0.01  # the only link
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("f4")
    graph = SmallWorld(vectors)
    monkeypatch.setattr(SmallWorld, "search", lambda self, queries, beam: (
        np.zeros((len(queries), beam), int), np.full((len(queries), beam), -np.inf)))
    assert sum(len(q) for q, _, _ in graph.audited(vectors, 0.9)) == len(vectors) + 2


def test_links_across_shards_and_repeated_rows(spark):
    pick = np.random.default_rng(9)
    base = pick.normal(size=(2500, 24))
    near = base[:600] + 0.05 * pick.normal(size=(600, 24))
    vectors = np.concatenate([base, near, base[:50]])
    ids = pick.permutation(len(vectors)).tolist()
    n, component = all_links(ids, vectors, 0.9)
    assert sum(n.values()) > 1200
    rows = [(i, v) for i, v in zip(ids, vectors.tolist(), strict=True)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_vectors(df).collect()}
    assert sum(r.n_links for r in got.values()) >= 0.995 * sum(n.values())
    assert sum(got[i].component_id != component[i] for i in ids) <= 0.005 * len(ids)
    repeated = spark.createDataFrame([(1, [1.0, 0.0])] * 3 + [(None, [1.0, 0.0]), (2, None), (2, None)], df.schema)
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in link_vectors(repeated).collect()) == [
        (0, 0, True), (1, 2, True), (1, 2, True), (1, 2, True), (2, 0, True), (2, 0, True)]
