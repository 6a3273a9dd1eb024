"""Near-duplicate groups against all pairs, and components against a plain search."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

from triplake.llm import near_duplicates
from triplake.llm.common import WORD_PATTERN, read_table
from triplake.llm.components import connected_components
from triplake.llm.near_duplicates import group_near_duplicates, near_duplicate_documents


def shingles(text):
    words = re.findall(WORD_PATTERN, (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}


def plain_components(edges, nodes=()):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for node in nodes:
        root(node)
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in list(parent)}


def all_pairs(docs, percent):
    sets = {d: shingles(t) for d, t in docs}
    holders, edges = defaultdict(list), []
    for d, s in sets.items():
        common = defaultdict(int)
        for x in s:
            for other in holders[x]:
                common[other] += 1
            holders[x].append(d)
        edges += [(d, o) for o, n in common.items() if 100 * n >= percent * (len(s) + len(sets[o]) - n)]
    return sets, plain_components(edges, sets)


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    sets, want = all_pairs(docs, 85)
    rows = near_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.n_shingles for r in rows} == {d: len(s) for d, s in sets.items()}
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    got = {r.doc_id: r.component_id for r in rows}
    assert sum(got[d] != want[d] for d in want) <= 0.01 * sum(d != w for d, w in want.items())


def test_large_groups_and_odd_rows(spark, monkeypatch):
    # Made-up texts: one crowd of near copies, larger than a node may be, and rows at the edges.
    monkeypatch.setattr(near_duplicates, "MAX_NODE", 20)
    pick = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    docs = []
    for d in range(10, 130):
        words = list(base)
        words[pick.randrange(200)] = f"x{d}"
        docs.append((d, " ".join(words)))
    docs += [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one\tTWO"), (6, "one two three"), (7, "w " * 9000)]
    df = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, kept string")
    _, want = all_pairs(docs, 80)
    assert {r.doc_id: r.component_id for r in group_near_duplicates(df).collect()} == want
    assert want[5] == 4 and want[6] == 6
    assert group_near_duplicates(df.limit(0)).count() == 0


def test_large_nodes_lose_no_link_between_their_parts(spark, monkeypatch):
    # Made-up texts: pairs that share nearly all words with all others, so that nodes of few levels hold most pairs.
    for name, value in (("MAX_NODE", 40), ("MAX_DEPTH", 3), ("TREES", 3), ("AUDITED", 1)):
        monkeypatch.setattr(near_duplicates, name, value)
    docs = []
    for pair in range(150):
        words = [f"w{i}" for i in range(390)] + [f"p{pair}w{i}" for i in range(8)]
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words, f"q{pair}"]))]
    _, want = all_pairs(docs, 98)
    assert want == {d: d - d % 2 for d, _ in docs}
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), threshold=0.98)
    assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_trees_are_added_until_the_audit_passes(spark, monkeypatch):
    # Made-up texts: pairs close to the threshold, which a single tree often misses.
    monkeypatch.setattr(near_duplicates, "TREES", 1)
    docs = []
    for pair in range(150):
        words = [f"p{pair}w{i}" for i in range(100)]
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:91], *(f"q{pair}w{i}" for i in range(3))]))]
    rounds = []
    search = near_duplicates.small_nodes
    monkeypatch.setattr(near_duplicates, "small_nodes", lambda sets, threshold, trees: (
        rounds.append(trees) or search(sets, threshold, trees)))
    _, want = all_pairs(docs, 80)
    assert sum(d != w for d, w in want.items()) == 150
    got = {r.doc_id: r.component_id for r in
           group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(rounds) > 1 and rounds[1] == range(1, 2)
    assert sum(got[d] != want[d] for d in want) <= 3


def test_components(spark):
    pick = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(50, 90)] + [
        (pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(120)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == plain_components([e for e in edges if e[0] != e[1]])
    assert connected_components(df.limit(0)).count() == 0
