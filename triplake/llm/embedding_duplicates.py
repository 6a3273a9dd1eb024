"""Link vectors of high cosine similarity with small-world graphs, one per shard.

Vectors are dealt to shards, and each shard builds a hierarchical navigable
small-world graph once.  Every shard then answers the vectors of every shard:
a beam descends the graph towards each query.  A query whose beam is full of
links is compared with all vectors of the shard instead.  A sample of queries
is checked so too; while it misses links, every beam widens.  Links near the
threshold are confirmed in double precision.

Equal vectors are one node from the start.  A task returns how many links each
vector has and which component it belongs to there, never its pairs, and it
counts them block by block: a crowd of similar vectors has too many to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import let, read_table, staged
from triplake.llm.components import connected_components

SHARDS = 6
"""Shards at least."""

SHARD_ROWS = 100_000
"""Vectors in a shard at most; more vectors make more shards."""

NEIGHBOURS = 16
"""Links of a node in its graph; twice as many on the lowest level."""

BUILD_BEAM = 48
FIRST_BEAM = 32
LAST_BEAM = 128
"""If this beam still misses links, all queries are compared with all vectors."""

AUDITED = 64
"""Queries of each search that are also answered exhaustively."""

AUDIT_RECALL = 0.995
TOP = 256
"""The highest level has about this many nodes and is searched in full."""


def select_diverse(near: np.ndarray, scores: np.ndarray, vectors: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` neighbours for each row of candidates (best first, -1: none).

    A candidate counts if it is closer to the node than to every neighbour
    taken before, so that some links leave a crowd of similar vectors.  Free
    places go to the best of the rest.
    """
    sims = np.einsum("qid,qjd->qij", vectors[near], vectors[near])
    valid = near >= 0
    taken = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        blocked = (taken & (sims[:, i] > scores[:, i, None])).any(axis=1)
        taken[:, i] = valid[:, i] & ~blocked & (taken.sum(axis=1) < width)
    order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
    return np.take_along_axis(near, order, axis=1)


def beam_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, best first (-1: none), and their scores."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)  # the last column takes the absent node -1
    seen[:, -1] = True
    found = np.full((n, beam), -1)
    found[:, :entries.shape[1]] = entries[:, :beam]
    scores = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
    seen[rows, found] = True
    opened = found < 0
    active = np.arange(n)
    while len(active):
        # open the best few unopened nodes of each beam at once
        waiting = np.where(opened[active], -np.inf, scores[active])
        best = np.argsort(-waiting, axis=1)[:, :4]
        live = np.isfinite(waiting[np.arange(len(active)), best[:, 0]])
        active, best, waiting = active[live], best[live], waiting[live]
        if not len(active):
            break
        own = active[:, None]
        usable = np.isfinite(np.take_along_axis(waiting, best, axis=1))
        opened[own, best] = True
        near = np.where(usable[:, :, None], links[found[own, best]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[own, near]] = -1
        seen[own, near] = True
        fresh = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        both = np.concatenate([scores[active], fresh], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :beam]
        scores[active] = np.take_along_axis(both, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), order, axis=1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], near < 0], axis=1), order, axis=1)
    return found, scores


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    The vectors are in random order; level ``i`` holds the first ``sizes[i]``.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(TOP // 2, sizes[-1] // NEIGHBOURS))
        self.sizes = sizes
        self.levels: list[np.ndarray] = levels or []
        if levels is None:
            for level in range(len(sizes) - 2, -1, -1):
                self.levels.insert(0, self._build(level))

    def _build(self, level: int) -> np.ndarray:
        size, width = self.sizes[level], NEIGHBOURS * (2 if level == 0 else 1)
        vectors = self.vectors[:size]
        links = np.full((size, width), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(done * 2, TOP), done + 1024))
            peers = vectors[new] @ vectors[new].T
            np.fill_diagonal(peers, -np.inf)
            count = min(BUILD_BEAM, len(new))
            near = np.argsort(-peers, axis=1)[:, :count]
            scores = np.take_along_axis(peers, near, axis=1)
            near = np.where(np.isfinite(scores), near + done, -1)
            if done:
                above = self._enter(vectors[new], level, done)
                old, old_scores = beam_search(vectors[new], vectors[:done], links[:done], above, BUILD_BEAM)
                near, scores = np.concatenate([near, old], axis=1), np.concatenate([scores, old_scores], axis=1)
                order = np.argsort(-scores, axis=1, kind="stable")[:, :BUILD_BEAM]
                near, scores = (np.take_along_axis(x, order, axis=1) for x in (near, scores))
            chosen = select_diverse(near, scores, vectors, NEIGHBOURS)
            links[new, :chosen.shape[1]] = chosen
            # links back, thinned out again where a node has too many
            source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            nodes, first = np.unique(target[order], return_index=True)
            for part in range(0, len(nodes), 512):
                some = nodes[part:part + 512]
                lists = [source[order[a:b]] for a, b in zip(first[part:part + 512],
                                                            [*first[1:], len(order)][part:part + 512], strict=True)]
                most = max(map(len, lists))
                back = np.full((len(some), most), -1)
                for i, own in enumerate(lists):
                    back[i, :len(own)] = own
                near = np.sort(np.concatenate([links[some], back], axis=1), axis=1)
                near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
                scores = np.where(near >= 0, np.einsum("qd,qkd->qk", vectors[some], vectors[near]), -np.inf)
                order_ = np.argsort(-scores, axis=1, kind="stable")[:, :3 * width]
                near, scores = (np.take_along_axis(x, order_, axis=1) for x in (near, scores))
                thinned = select_diverse(near, scores, vectors, width)
                links[some] = -1
                links[some, :thinned.shape[1]] = thinned
            done = int(new[-1]) + 1
        return links

    def _enter(self, queries: np.ndarray, level: int, known: int) -> np.ndarray:
        """Nodes of ``level`` to start from, among its first ``known``: the best of the levels above."""
        top = min(self.sizes[-1], known)
        best = np.argsort(-(queries @ self.vectors[:top].T), axis=1)[:, :4]
        for above in range(len(self.sizes) - 2, level, -1):
            if self.sizes[above] <= known:
                best = beam_search(queries, self.vectors[:self.sizes[above]],
                                   self.levels[above - len(self.sizes) + 1 + len(self.levels)], best, 8)[0][:, :4]
        return best

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.sizes) == 1:
            scores = queries @ self.vectors.T
            order = np.argsort(-scores, axis=1)
            return order, np.take_along_axis(scores, order, axis=1)
        return beam_search(queries, self.vectors, self.levels[0], self._enter(queries, 0, len(self.vectors)),
                           min(beam, len(self.vectors)))

    def within(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of (query, node) pairs of at least this similarity, and the queries that are compared with every node.

        Queries with fewer links than ``beam`` come first, while that list is still empty.
        """
        todo, size = np.arange(len(queries)), len(self.vectors)
        if beam < size and beam <= LAST_BEAM:
            step, crowded = max(1, min(1024, (1 << 25) // size)), [todo[:0]]
            for part in range(0, len(todo), step):
                rows = todo[part:part + step]
                found, scores = self.search(queries[rows], beam)
                full = (scores >= least).sum(axis=1) >= beam
                crowded.append(rows[full])
                q, k = np.nonzero((scores >= least) & ~full[:, None])
                yield rows[q], found[q, k], todo[:0]
            todo = np.concatenate(crowded)
        step = max(1, (1 << 22) // max(1, size))
        for part in range(0, len(todo), step):
            rows = todo[part:part + step]
            q, node = np.nonzero(queries[rows] @ self.vectors.T >= least)
            yield rows[q], node, todo

    def audited(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As ``within``, with beams wide enough that test queries find almost all of their links.

        Half of the test queries are made to have a link: each lies next to a
        node, at a similarity between ``least`` and 1.  The others are real ones
        with several links.  If no beam is wide enough, every node is compared.
        """
        pick = np.random.default_rng(11)
        near = self.vectors[pick.integers(0, len(self.vectors), AUDITED)]
        aside = pick.standard_normal(near.shape).astype(np.float32)
        aside -= (aside * near).sum(axis=1, keepdims=True) * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = np.linspace(min(least + 1e-3, 1), 1, AUDITED, dtype=np.float32)[:, None]
        made = cosine * near + np.sqrt(1 - cosine**2) * aside
        real = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
        asked = np.concatenate([made, real]).astype(np.float32)
        true = (asked @ self.vectors.T >= least).sum(axis=1)
        judged = true > np.where(np.arange(len(asked)) < AUDITED, 0, 1)  # a real query may find itself
        beam = FIRST_BEAM
        while beam <= LAST_BEAM and judged.any():
            found = sum(np.bincount(q, minlength=len(asked)) for q, _, _ in self.within(asked, least, beam))
            if np.mean(np.minimum(found[judged] / true[judged], 1)) >= AUDIT_RECALL:
                break
            beam *= 2
        return self.within(queries, least, beam)


def join_groups(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``low`` has the smallest member of each node's group; the same after joining the groups of each pair."""
    while True:
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            return low
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]


def count_links(graph: SmallWorld, exact: np.ndarray, wanted: np.ndarray, own: np.ndarray | None,
                copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node and query, weighted by ``copies``, and the smallest member of its group.

    Nodes come first, then queries.  If the queries are the nodes themselves,
    ``own`` has the node of each, and a link found from either side counts once for both.
    """
    size = len(exact)
    n, low = np.zeros(len(copies)), np.arange(len(copies))
    place = np.arange(size, len(copies)) if own is None else own
    complete = np.zeros(len(copies), dtype=bool)
    few: list[np.ndarray] = []  # pairs of nodes with few links, to be counted once
    for q, node, crowded in graph.audited(wanted.astype(np.float32), threshold - 1e-5):
        sure = np.ones(len(q), dtype=bool)
        for i in range(0, len(q), 65536):
            part = slice(i, i + 65536)
            sure[part] = np.einsum("nd,nd->n", wanted[q[part]], exact[node[part]]) >= threshold
        if own is not None:
            complete[place[crowded]] = True
            sure &= place[q] != node
        a, b = place[q[sure]], node[sure]
        low = join_groups(low, a, b)
        if own is None:
            n += np.bincount(a, copies[b], len(n)) + np.bincount(b, copies[a], len(n))
        elif len(crowded):
            n += np.bincount(a, copies[b], len(n))
            few.append((b * size + a)[~complete[b]])
        else:
            few += [a * size + b, b * size + a]
    if few:
        codes = np.unique(np.concatenate(few))
        a, b = codes // size, codes % size
        n += np.bincount(a, np.where(complete[a], 0, copies[b]), len(n))
    return n.astype(np.int64), low


def unit_rows(table: pa.Table) -> np.ndarray:
    width = len(table["vector"][0])
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def link_vectors(rows: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Returns the key, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest key that links reach) and ``kept``.  Null, zero, empty and
    non-finite vectors, vectors with null parts and rows without a key link with
    nothing; vectors of different lengths do not link.  Repeated rows keep one
    row each and link with each other like any equal vectors.
    """
    def largest(v: Column) -> Column:
        return F.array_max(F.transform(v, F.abs))

    def length(v: Column) -> Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))

    def divided(v: Column, size) -> Column:
        return let(size(v), lambda n: F.transform(v, lambda x: x / n))

    vectors = rows.select(rows[key].cast("long").alias("key"), rows[vector].cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (
        F.size("vector") > 0) & F.exists("vector", lambda x: x != 0) & F.col("key").isNotNull()
    # scaled by the largest part first, so that squares neither vanish nor overflow
    directed = vectors.select("key", F.when(usable, F.col("vector")).alias("vector")).select(
        "key", let(divided(F.col("vector"), largest), lambda v: divided(v, length)).alias("vector"))
    unit = directed.where("vector IS NOT NULL")
    nodes = staged(unit.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")), "vectors")
    shards = max(SHARDS, -(-nodes.count() // SHARD_ROWS))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "width", F.size("vector"))

    def build(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.random.default_rng(7).permutation(len(table))))
        graph = SmallWorld(unit_rows(table).astype(np.float32))
        links = [b"".join(level[i].astype("<i4").tobytes() for level in graph.levels if i < len(level))
                 for i in range(len(table))]
        return table.append_column("place", pa.array(np.arange(len(table), dtype=np.int32))).append_column(
            "links", pa.array(links, pa.binary()))

    built = staged(dealt.groupBy("width", "shard").applyInArrow(
        build, "vector array<double>, id bigint, copies bigint, shard int, width int, place int, links binary"),
        "small-worlds")
    others = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = built.select("width", "shard", others.alias("other"), "vector", "id", "copies", "place", "links").where(
        "other >= shard")
    asking = built.select("width", F.col("shard").alias("other"), others.alias("shard"), "vector", "id", "copies").where(
        "shard <= other")

    def answer(index: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                          "low": pa.array([], pa.int64())})
        if not len(index) or not len(queries):
            return empty
        index = index.sort_by("place")
        exact, wanted = unit_rows(index), unit_rows(queries)
        blobs = index["links"].to_pylist()
        graph = SmallWorld(exact.astype(np.float32), levels=[np.zeros(0)])
        graph.levels, offset = [], 0
        for level, size in enumerate(graph.sizes[:-1]):
            width = NEIGHBOURS * (2 if level == 0 else 1)
            graph.levels.append(np.frombuffer(b"".join(b[offset:offset + 4 * width] for b in blobs[:size]),
                                              "<i4").reshape(size, width).astype(np.int64))
            offset += 4 * width
        ids, own_ids = queries["id"].to_numpy(), index["id"].to_numpy()
        own = None
        if index["shard"][0].as_py() == queries["other"][0].as_py():
            order = np.argsort(own_ids)
            own = order[np.searchsorted(own_ids[order], ids)]
            everyone, copies = own_ids, index["copies"].to_numpy()
        else:
            everyone = np.concatenate([own_ids, ids])
            copies = np.concatenate([index["copies"].to_numpy(), queries["copies"].to_numpy()])
        n, low = count_links(graph, exact, wanted, own, copies, threshold)
        linked = n > 0
        return pa.table({"id": everyone[linked], "n": n[linked], "low": everyone[low[linked]]})

    links = staged(asked.groupBy("width", "shard", "other").cogroup(asking.groupBy("width", "shard", "other"))
                   .applyInArrow(answer, "id bigint, n bigint, low bigint"), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    named = nodes.join(counts, "id", "left").join(components, nodes["id"] == components["node"], "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "key")
    return directed.join(named, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct links and components of all embeddings at a cosine of 0.9."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
