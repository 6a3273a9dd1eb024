"""Find near-duplicate texts with a chosen-path similarity join.

Texts are sets of word shingles.  Each set is sketched by its smallest hashes
under many hash functions (minwise tokens).  Several independent trees branch
the sets: every node picks one token position, at random a second one, and
passes each set on to the child named by the token's value, so that similar
sets travel together.  Nodes stop branching once they are small.  Within a
small node, sets whose sketches are close are compared in full.  A sample of
sets is also compared with all others, and trees are added until they connect
nearly all of the links found there.

Equal sets are one node of the graph from the start, and a group sends back
only links that connect it, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read_table, staged
from triplake.llm.components import connected_components
from triplake.llm.hashing import hash_words, mix
from triplake.operators.joins import broadcast_if_small

TOKENS = 64
"""Minwise tokens of each set."""

TREES = 10
"""Trees added at a time; each finds a pair at the threshold with a chance of about one half or better."""

AUDITED = 300
"""Sets that are compared with all others to measure the recall of the trees."""

RECALL = 0.98
"""Share of the audited links that the trees must connect."""

MAX_NODE = 1000
"""Nodes with more sets branch again."""

MAX_DEPTH = 16
"""From this depth on sets are all but equal; a node that is still large is compared in parts, and then across them."""

MARGIN = 0.17
"""Sketches may estimate a similarity this far below the threshold (three to four standard errors)."""

MAX_KEYS = 4_000_000
"""Keys of documents in groups that are broadcast at most; more are joined by a shuffle."""

SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The distinct word shingles of each text as ascending hashes; a shorter text is one shingle."""
    encoded = [(text or "").encode() for text in texts]
    words, counts = hash_words(b"".join(encoded), np.array([len(e) for e in encoded], dtype=np.int64))
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled * np.uint64(3) + words[i:i + len(rolled)])
    sets, start = [], 0
    for count in counts.tolist():
        if count >= width:
            sets.append(np.unique(rolled[start:start + count - width + 1]))
        else:
            whole = np.zeros(min(count, 1), dtype=np.uint64)
            for word in words[start:start + count]:
                whole = mix(whole * np.uint64(5) + word)
            sets.append(whole)
        start += count
    return sets


def sketch(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Key, set size, two hashes of the whole set, its minwise tokens, and their last bytes."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = shingle_sets(part.column(1).to_pylist(), width)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                tokens = np.zeros((len(sets), TOKENS), dtype="<u4")
                sums = np.zeros((2, len(sets)), dtype=np.uint64)
                if len(full):
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    for i, seed in enumerate(SEEDS):
                        low = np.minimum.reduceat((joined ^ seed) * (seed | np.uint64(1)), starts)
                        tokens[full, i] = mix(low) >> np.uint64(32)
                    sums[0, full] = np.add.reduceat(joined, starts)
                    sums[1, full] = np.add.reduceat(mix(joined), starts)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                    pa.array([row.tobytes() for row in tokens], pa.binary()),
                    pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary())],
                    names=["key", "n_shingles", "sum", "mixed_sum", "tokens", "bytes"])

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(
        sketched, "key bigint, n_shingles bigint, sum bigint, mixed_sum bigint, tokens binary, bytes binary")


def branch(rows: DataFrame, depth: int, levels: int, threshold: float) -> DataFrame:
    """Pass sets ``(nodes, id, tokens)`` down ``levels`` levels of their trees; returns ``(node, id)``.

    ``nodes`` lists all nodes that hold the set, so its tokens travel once.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4").reshape(-1, TOKENS)
            node = batch.column(0).flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(0)).to_numpy())
            for level in range(depth, depth + levels):
                draw = mix(node + np.uint64(level))
                first, second = draw % np.uint64(TOKENS), mix(draw) % np.uint64(TOKENS)
                # one position always, a second often enough that pairs at the threshold do not die out
                again = ((draw >> np.uint64(40)) < (1 / threshold - 1) * 2**24) & (first != second)
                children = []
                for positions, chosen in ((first, slice(None)), (second, again)):
                    position = positions[chosen].astype(np.int64)
                    value = tokens[row[chosen], position].astype(np.uint64)
                    children.append((mix(node[chosen] * np.uint64(3) + mix(value + (position.astype(np.uint64)
                                                                                   << np.uint64(32)))), row[chosen]))
                node, row = (np.concatenate(column) for column in zip(*children, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(1).take(pa.array(row))],
                                             names=["node", "id"])

    return rows.select("nodes", "id", "tokens").mapInArrow(passed, "node bigint, id bigint")


def small_nodes(sets: DataFrame, threshold: float, trees: range) -> DataFrame:
    """Members ``(node, id, crowd)`` of all nodes of ``trees`` with at least two and at most ``MAX_NODE`` sets.

    A node that stays larger comes in parts, and ``crowd`` names it there.
    """
    roots = F.array(*[F.xxhash64(F.lit(tree)) for tree in trees])
    depth, levels, rows, small = 0, 3, sets.select(roots.alias("nodes"), "id", "tokens"), None
    while True:
        members = staged(branch(rows, depth, levels, threshold), "nodes")
        depth += levels
        # nodes of several trees often hold the same sets: one of them is enough
        sizes = members.groupBy("node").agg(
            F.count("*").alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("content")
        ).where("n > 1")
        done = sizes.where(F.col("n") <= MAX_NODE).groupBy("n", "first", "content").agg(F.min("node").alias("node"))
        found = members.join(done.select("node"), "node").withColumn("crowd", F.lit(None).cast("long"))
        small = found if small is None else small.union(found)
        large = staged(sizes.where(F.col("n") > MAX_NODE), "large-nodes")
        if large.isEmpty():
            return small
        if depth >= MAX_DEPTH:  # the first set is in every part, which mostly connects them
            parts = (F.col("n") / MAX_NODE).cast("int") + 1
            part = F.pmod(F.xxhash64("id", "node"), parts)
            split = members.join(large, "node").select(F.xxhash64("node", part).alias("part"), "id", "node")
            hubs = large.select(F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "node", "first")
            return small.union(split).union(
                hubs.select(F.xxhash64("node", F.col("part").cast("long")), "first", "node")).distinct()
        inside = members.join(large.select("node"), "node").groupBy("id").agg(F.collect_list("node").alias("nodes"))
        rows = inside.join(sets, "id")
        levels = 2


def unlinked_parts(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Members ``(node, id)`` of small nodes that bring together what the parts of large nodes kept apart.

    Sets of a large node that are in one component already need no more links.
    So all sets outside the node's largest component meet every set of the
    node, in blocks of about ``MAX_NODE``.  Nodes around the same component
    hold much the same sets and are taken as one.
    """
    placed = staged(nodes.where("crowd IS NOT NULL").select("crowd", "id").distinct()
                    .join(components.withColumnRenamed("node", "id"), "id", "left")
                    .select("crowd", "id", F.coalesce("component", "id").alias("component")), "crowds")
    largest = placed.groupBy("crowd", "component").agg(F.count("*").alias("n")).groupBy("crowd").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components")
    ).where("components > 1").select("crowd", "largest")
    members = staged(placed.join(largest, "crowd").select(
        "largest", "id", (F.col("component") != F.col("largest")).alias("outside")).distinct(), "crowd-members")
    half = MAX_NODE // 2
    members = members.join(members.groupBy("largest").agg(
        F.ceil(F.count("*") / half).alias("columns"), F.ceil(F.count_if("outside") / half).alias("rows")), "largest")

    def blocks(some: DataFrame, own: str, other: str) -> DataFrame:
        place = {own: F.pmod(F.xxhash64("id"), own), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        dealt = some.select("largest", "id", place[own].alias(own), place[other].alias(other))
        return dealt.select(F.xxhash64("largest", "rows", "columns").alias("node"), "id")

    return blocks(members, "columns", "rows").union(blocks(members.where("outside"), "rows", "columns")).distinct()


def close_groups(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Split each small node into groups ``(group, id)`` of sets that their sketches connect.

    One byte of each token is enough here: equal tokens agree in it, and the few
    others that do are sorted out when the full sets are compared.
    """
    brief = sets.select("id", "bytes")

    def split(table: pa.Table) -> pa.Table:
        nodes_, ids = (table[name].to_numpy() for name in ("node", "id"))
        tokens = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        order = np.lexsort((ids, nodes_))
        out: set[tuple[int, int]] = set()
        for members in np.split(order, np.flatnonzero(np.diff(nodes_[order])) + 1):
            for group in linked_groups(len(members), lambda i, rest, own=tokens[members]: (
                    (own[rest] == own[i]).mean(axis=1) >= threshold - MARGIN)):
                if len(group) > 1:
                    own = np.sort(ids[members[group]])
                    name = int(mix(np.bitwise_xor.reduce(mix(own.view(np.uint64)), keepdims=True)).view(np.int64)[0])
                    out.update((name, i) for i in own.tolist())
        return pa.table({"group": pa.array([g for g, _ in out], pa.int64()),
                         "id": pa.array([i for _, i in out], pa.int64())})

    bucket = F.pmod(F.col("node"), F.lit(task_count(nodes)))
    return (nodes.join(brief, "id").select(bucket.alias("bucket"), "node", "id", "bytes")
            .groupBy("bucket").applyInArrow(split, "group bigint, id bigint").distinct())


def linked_groups(n: int, near) -> Iterator[np.ndarray]:
    """Connected groups of 0..n-1, by breadth-first search; ``near(i, rest)`` marks the members of rest close to i."""
    rest = np.arange(n)
    while len(rest):
        group, queue, rest = [rest[0]], [rest[0]], rest[1:]
        while queue and len(rest):
            close = near(queue.pop(), rest)
            queue.extend(rest[close])
            group.extend(rest[close])
            rest = rest[~close]
        yield np.array(group)


def task_count(rows: DataFrame) -> int:
    """Groups to deal small problems into: one for each 20,000 rows, and enough to keep a cluster busy."""
    return max(8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // 20_000)


def verified_links(docs: DataFrame, groups: DataFrame, width: int, threshold: float, key: str, text: str) -> DataFrame:
    """Links ``(a, b)`` that connect each group's sets of full similarity ``threshold`` or more."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [s.tobytes() for s in shingle_sets(part.column(1).to_pylist(), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        groups_, ids = (table[name].to_numpy() for name in ("group", "id"))
        links: list[tuple[int, int]] = []
        order = np.lexsort((ids, groups_))
        for members in np.split(order, np.flatnonzero(np.diff(groups_[order])) + 1):
            sets = [np.frombuffer(table["shingles"][int(m)].as_buffer(), np.uint64) for m in members]
            sizes = np.array([len(s) for s in sets])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            own = np.zeros(len(known), dtype=bool)

            def near(i, rest, codes=codes, starts=starts, sizes=sizes, own=own):
                mine = codes[starts[i]:starts[i] + sizes[i]]
                own[mine] = True
                wanted = np.concatenate([codes[starts[r]:starts[r] + sizes[r]] for r in rest])
                shared = np.add.reduceat(own[wanted].astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
                own[mine] = False
                return 100 * shared >= round(100 * threshold) * (sizes[i] + sizes[rest] - shared)

            for group in linked_groups(len(members), near):
                own_ids = np.sort(ids[members[group]])
                links.extend((i, int(own_ids[0])) for i in own_ids[1:].tolist())
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    # few documents are near others: their keys go to the texts, not all texts to the keys, while that is small enough
    needed = broadcast_if_small(groups.select("id").distinct(), MAX_KEYS)
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text")).join(needed, "id").dropDuplicates(["id"])
    sets = texts.select("id", "text").mapInArrow(full_sets, "id bigint, shingles binary")
    bucket = F.pmod(F.col("group"), F.lit(task_count(groups)))
    return (groups.join(sets, "id").select(bucket.alias("bucket"), "group", "id", "shingles")
            .groupBy("bucket").applyInArrow(compare, "a bigint, b bigint").distinct())


def sampled_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(group, id)`` of a sampled set and one set that its sketch is close to, out of all sets."""
    sample = sets.select("id", "bytes").orderBy(F.xxhash64("id")).limit(AUDITED).collect()
    queries = [(row["id"], np.frombuffer(row["bytes"], np.uint8)) for row in sample]

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, TOKENS)
            rank = mix(ids.view(np.uint64)).view(np.int64)
            found = []
            for query, own in queries:
                near = np.flatnonzero((np.count_nonzero(tokens == own, axis=1) >= threshold * TOKENS) & (ids != query))
                if len(near):
                    pick = near[np.argmin(rank[near])]
                    found.append((query, int(ids[pick]), int(rank[pick])))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                             names=["group", "id", "rank"])

    pairs = (sets.select("id", "bytes").mapInArrow(close, "group bigint, id bigint, rank bigint")
             .groupBy("group").agg(F.min_by("id", "rank").alias("id")))
    return pairs.select("group", F.explode(F.array("group", "id")).alias("id"))


def share_connected(links: DataFrame, components: DataFrame) -> float:
    """Share of ``links (a, b)`` whose ends lie in one component; 1 if there are none."""
    ends = [components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")) for end in "ab"]
    together = F.coalesce(F.col("a_component") == F.col("b_component"), F.lit(False)).cast("int")
    share = links.join(ends[0], "a", "left").join(ends[1], "b", "left").agg(F.avg(together)).first()[0]
    return 1.0 if share is None else share


def linked_components(docs: DataFrame, sets: DataFrame, width: int, threshold: float, key: str, text: str) -> DataFrame:
    """Components ``(node, component)`` of the sets, from as many trees as the audit asks for.

    Stops early if further trees connect no more of the audited links.  Links
    that only the audit found count as well.
    """
    audit = staged(verified_links(docs, staged(sampled_pairs(sets, threshold), "audited-pairs"),
                                  width, threshold, key, text), "audited-links")

    def linked(nodes: DataFrame) -> DataFrame:
        groups = staged(close_groups(nodes, sets, threshold), "close-groups")
        return verified_links(docs, groups, width, threshold, key, text)

    links, trees, share = None, 0, -1.0
    while True:
        nodes = staged(small_nodes(sets.select("id", "tokens"), threshold, range(trees, trees + TREES)), "small-nodes")
        found = linked(nodes)
        links = staged(found if links is None else links.union(found), "links")
        components = connected_components(links)
        if not nodes.where("crowd IS NOT NULL").isEmpty():
            apart = staged(unlinked_parts(nodes, components), "unlinked-parts")
            if not apart.isEmpty():
                links = staged(links.union(linked(apart)), "links")
                components = connected_components(links)
        trees, before, share = trees + TREES, share, share_connected(audit, components)
        if share >= RECALL or share <= before:
            return components if share == 1 else connected_components(links.union(audit))


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``threshold`` (whole percents) or more.

    Returns the key, ``n_shingles``, ``component_id`` (the smallest key that
    links reach) and ``kept`` (whether it is the row's own).  Null texts and
    texts without words link with nothing.  Keys should be unique: rows that
    share one are taken as one document, and rows without a key are kept.
    """
    rows = staged(sketch(docs, width, key, text), "sketches")
    same = ["n_shingles", "sum", "mixed_sum"]
    sets = staged(rows.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same)
                  .agg(F.min("key").alias("id"), F.min("tokens").alias("tokens"), F.min("bytes").alias("bytes")), "sets")
    components = linked_components(docs, sets, width, threshold, key, text)
    named = sets.join(components, sets["id"] == components["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    component = F.coalesce(F.col("component"), F.col("key"))
    return rows.join(named, same, "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        (F.col("key").isNull() | (component == F.col("key"))).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), threshold=0.85)
