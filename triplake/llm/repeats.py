"""Remove passages that repeat earlier text anywhere in the corpus.

A byte goes if it lies in a run of at least ``length`` bytes that also starts
earlier: in a document with a smaller key, or earlier in the same one.

Every window of ``length`` bytes is assigned to an *anchor*, the short piece
inside it with the smallest hash, so equal windows have equal anchors.  Runs of
windows with one anchor form a *snippet*.  These steps find all repeats:

1. Snippets are compared by hash.  Whole copies of an earlier snippet are
   settled there.
2. Snippets that share an anchor but differ, at the edges of a shared passage,
   go through an enhanced suffix array.  A stack scan over the common-prefix
   lengths walks its interval tree; an interval whose occurrences differ in
   the character to their left is a maximal repeat, with all its occurrences.
3. Where very many snippets share an anchor, at the edges of a passage that
   stands in a large part of the corpus, their windows are compared by hash
   instead, in buckets by window, so that no task takes them all.
4. Each pack of documents gets its repeated ranges back and drops them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read_table, staged
from triplake.llm.hashing import RangeHasher, mix
from triplake.llm.packs import (
    PACK_COLUMNS,
    Pack,
    bucket_count,
    buckets_of,
    expand,
    open_packs,
    pack_texts,
    squeeze,
    with_answers,
)

PIECE = 32
"""Bytes of an anchor."""

SEGMENT = 1 << 19
"""Window starts that are handled at once."""

SNIPPETS = 4000
"""Snippets that one suffix array takes, about."""

CROWD = 1000
"""Snippets of one anchor that a suffix array takes at most."""

COPIED, VARIED, CROWDED = 1, 1, 2
"""Answers for a snippet, and for an anchor; 0 if there is nothing to do."""

LAST = np.iinfo(np.int64).max
"""Orders rows without a key after all others."""


def snippets(pack: Pack, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, snippet hash, first byte, end byte and document index of each snippet of a pack.

    Bytes count from the start of the pack.  The snippet hash also covers
    where in the snippet the anchor lies.
    """
    data = np.frombuffer(pack.data, np.uint8)
    stops = np.cumsum(pack.sizes)
    found: list[tuple[np.ndarray, ...]] = []
    bits = np.uint64(SEGMENT.bit_length())
    for base in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = data[base:base + SEGMENT + length - 1]
        hasher = RangeHasher(part)
        pieces = hasher.windows(PIECE)
        # smallest hash within each window, leftmost on ties, by doubling the span
        lowest = (pieces >> bits << bits) | np.arange(len(pieces), dtype=np.uint64)
        span, wanted = 1, length - PIECE + 1
        while span < wanted:
            step = min(span, wanted - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        starts = np.arange(len(anchor)) + base
        doc = np.searchsorted(stops, starts, "right")
        inside = starts + length <= stops[np.minimum(doc, len(stops) - 1)]
        change = np.ones(len(anchor), dtype=bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(anchor)) - 1
        keep = inside[first]
        first, last = first[keep], last[keep]
        at = anchor[first]  # their hashes are small ones: mixed again, they spread over all buckets
        whole = mix(hasher(first, last + length) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    + (last - first).astype(np.uint64))
        found.append((mix(pieces[at]), whole, first + base, last + length + base, doc[first]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def order_keys(pack: Pack) -> np.ndarray:
    return np.array([LAST if key is None else key for key in pack.keys], dtype=np.int64)


def by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets that ascending hashes fall into, and where each one's hashes are."""
    cuts = np.searchsorted(buckets_of(hashes, buckets), np.arange(buckets + 1)).tolist()
    return [(b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b] < cuts[b + 1]]


def steps(ascending: np.ndarray) -> bytes:
    return squeeze(np.diff(ascending, prepend=np.uint64(0)))


def joined(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of squeezed lists, and the row of each."""
    lists = [expand(value.as_py()) for value in column]
    return np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])


def joined_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.cumsum(expand(value.as_py())) for value in column])


def repeated(hashes: np.ndarray, keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the same hash also comes with a smaller key, or with the same key in a pack of smaller number."""
    order = np.lexsort((numbers, keys, hashes))
    found = np.zeros(len(hashes), dtype=bool)
    found[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return found


def compare_snippets(packs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Answers for the distinct snippets of each pack, and after them for its distinct anchors, by ascending hash.

    Snippets have the first ``buckets`` buckets and anchors as many after
    these.  A pack sends one entry for an anchor, however many of its snippets share it.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in open_packs(batch):
                anchor, whole, _, _, doc = snippets(pack, length)
                wholes, first = np.unique(whole, return_index=True)  # a pack speaks for its first occurrence only
                keys = order_keys(pack)[doc[first]]
                anchors, example, sizes = np.unique(anchor[first], return_index=True, return_counts=True)
                some = wholes[example] >> np.uint64(16)  # the smallest: enough to tell whether packs differ
                rows = [(b, steps(wholes[at]), squeeze(keys[at]), None) for b, at in by_bucket(wholes, buckets)]
                rows += [(b + buckets, steps(anchors[at]), squeeze(some[at]), squeeze(sizes[at]))
                         for b, at in by_bucket(anchors, buckets)]
                if rows:
                    bucket, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket, pa.int32()), pa.array([pack.number] * len(rows), pa.int64()),
                         *(pa.array(column, pa.binary()) for column in columns)],
                        names=["bucket", "pack", "hashes", "marks", "sizes"])

    def settle(group: pa.Table) -> pa.Table:
        hashes = joined_hashes(group["hashes"])
        marks, source = joined(group["marks"])
        if group["bucket"][0].as_py() < buckets:
            answers = repeated(hashes, marks.view(np.int64), group["pack"].to_numpy()[source]) * COPIED
        else:
            sizes, _ = joined(group["sizes"])
            order = np.argsort(hashes, kind="stable")
            first = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]]))
            varied = ((np.minimum.reduceat(marks[order], first) != np.maximum.reduceat(marks[order], first))
                      | (np.maximum.reduceat(sizes[order], first) > 1))
            many = np.add.reduceat(sizes[order], first) > CROWD
            answers = np.zeros(len(hashes), dtype=np.int64)
            answers[order] = np.repeat(np.where(varied, np.where(many, CROWDED, VARIED), 0),
                                       np.diff(np.append(first, len(order))))
        parts = np.split(answers, np.flatnonzero(np.diff(source)) + 1)
        return pa.table({"pack": group["pack"], "bucket": group["bucket"],
                         "payload": pa.array([squeeze(part) for part in parts], pa.binary())})

    sent = packs.mapInArrow(send, "bucket int, pack bigint, hashes binary, marks binary, sizes binary")
    return sent.groupBy("bucket").applyInArrow(settle, "pack bigint, bucket int, payload binary")


def windows_of(pack: Pack, start: np.ndarray, stop: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every window inside the given snippets of a pack."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in range(0, len(start), 2000):
        first, last = start[part:part + 2000], stop[part:part + 2000]
        sizes, counts = last - first, last - first - length + 1
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = inside + np.repeat(np.cumsum(sizes) - sizes, counts)
        text = b"".join([pack.data[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)])
        hashes.append(RangeHasher(np.frombuffer(text, np.uint8))(at, at + length))
        places.append(inside + np.repeat(first, counts))
    return np.concatenate(hashes), np.concatenate(places)


def merge_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as ascending, separate ranges."""
    if not len(start):
        return start, stop
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]


def merge_by_pack(found: list[np.ndarray]) -> np.ndarray:
    """The union of the ranges of each pack, as rows of pack, start and end."""
    pack, start, stop = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
    parts = [np.stack([np.full(len(a), p), a, b]) for p in np.unique(pack)
             for a, b in [merge_ranges(start[pack == p], stop[pack == p])]]
    return np.concatenate([np.zeros((3, 0), dtype=np.int64), *parts], axis=1)


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``length`` bytes: its length, and all (text, start) where it occurs."""
    sizes = np.array([max(0, len(text) - length + 1) for text in texts])
    data = np.frombuffer(b"".join(texts) or b"\0", np.uint8)
    base = np.cumsum([0, *map(len, texts)])[:-1]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    if not len(text):
        return
    place = np.arange(len(text)) + np.repeat(base - (np.cumsum(sizes) - sizes), sizes)
    # only suffixes that agree on their first ``length`` bytes can repeat: the others need no sorting by text
    codes = RangeHasher(data).windows(length)[place]
    order = np.argsort(codes, kind="stable").astype(np.int32)
    codes = codes[order]
    same = np.append(codes[1:] == codes[:-1], False)
    del codes
    left = np.where(place > base[text], data[place - 1].astype(np.int32), -1 - text)[order]
    group = np.cumsum(np.append(True, ~same[:-1])) - 1
    # if all have one character to their left, the interval one place further left says the same
    bounds = np.flatnonzero(np.append(True, ~same[:-1]))
    several = np.minimum.reduceat(left, bounds) != np.maximum.reduceat(left, bounds)
    chosen = several[group]
    members = np.split(order[chosen], np.flatnonzero(np.diff(group[chosen])) + 1) if chosen.any() else []
    for group_members in members:
        own = text[group_members]
        starts = (place[group_members] - base[own]).tolist()
        suffixes = sorted((texts[t][at:], t, at) for t, at in zip(own.tolist(), starts, strict=True))
        yield from (found for found in _interval_tree(suffixes, texts) if found[0] >= length)


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def _interval_tree(suffixes: list[tuple[bytes, int, int]], texts: list[bytes]
                   ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Stack scan over the common-prefix lengths of sorted suffixes; yields left-diverse intervals."""
    def left_of(i: int) -> int:
        _, text, start = suffixes[i]
        return texts[text][start - 1] if start else -1 - text

    stack: list[tuple[int, int]] = []  # (common length, first suffix) of the open intervals
    # changes[i]: how often the left character differs from the suffix before, up to suffix i
    changes = [0]
    for i in range(1, len(suffixes)):
        changes.append(changes[-1] + (left_of(i) != left_of(i - 1)))
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield size, [suffix[1:] for suffix in suffixes[first:i]]
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                   note: Column | None = None) -> DataFrame:
    """Drop every byte that lies in a run of ``length`` bytes that also starts earlier in the corpus.

    Returns the key, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``note``, a string column that stays with its
    text.  Null texts are empty.  Rows with a null
    key come after all others; of rows with equal keys and texts one stays.
    ``length`` must be over 32 bytes.
    """
    return _remove(docs, length, key, text, "kept binary", lambda kept: kept, note)


def _remove(docs, length, key, text, column, result, note=None) -> DataFrame:
    packs = pack_texts(docs, key, text, note)
    buckets = bucket_count(packs)

    def settle_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges that copy whole snippets, the text of snippets to look into, and the windows of crowded ones."""
        for batch in batches:
            for pack, answers in zip(open_packs(batch), batch.column(6).to_pylist(), strict=True):
                anchor, whole, start, stop, doc = snippets(pack, length)
                wholes, first, which = np.unique(whole, return_index=True, return_inverse=True)
                answers = sorted((a["bucket"], a["payload"]) for a in answers or [])
                found = np.concatenate([np.zeros(0, np.uint64), *(expand(a) for _, a in answers)])
                gone = found[:len(wholes)][which] == COPIED
                later = np.ones(len(whole), dtype=bool)
                later[first] = False
                gone |= later
                state = found[len(wholes):][np.unique(anchor, return_inverse=True)[1]]
                look, crowd = (np.flatnonzero(~gone & (state == kind)) for kind in (VARIED, CROWDED))
                keys = order_keys(pack)
                hashes, places = windows_of(pack, start[crowd], stop[crowd], length)
                hashes, once = np.unique(hashes, return_index=True)
                again = np.delete(places, once)
                places = places[once]
                ranges = merge_ranges(np.append(start[gone], again), np.append(stop[gone], again + length))
                n = len(look)
                nothing = [None] * (n + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([pack.number] * (n + 1)),
                    pa.array([None, *anchor[look].view(np.int64).tolist()], pa.int64()),
                    pa.array([0, *start[look].tolist()]), pa.array([0, *keys[doc[look]].tolist()]),
                    pa.array([np.concatenate(ranges).astype("<i8").tobytes(),
                              *(pack.data[a:b] for a, b in zip(start[look], stop[look], strict=True))], pa.binary()),
                    pa.array(nothing, pa.int32()), *(pa.array(nothing, pa.binary()) for _ in range(3))], names=fields)
                if len(hashes):
                    owners = keys[np.searchsorted(np.cumsum(pack.sizes), places, "right")]
                    parts = by_bucket(hashes, 4 * buckets)
                    nothing = [None] * len(parts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([pack.number] * len(parts)), *(pa.array(nothing, pa.int64()) for _ in range(3)),
                        pa.array(nothing, pa.binary()), pa.array([b for b, _ in parts], pa.int32()),
                        pa.array([steps(hashes[at]) for _, at in parts], pa.binary()),
                        pa.array([squeeze(owners[at]) for _, at in parts], pa.binary()),
                        pa.array([squeeze(places[at]) for _, at in parts], pa.binary())], names=fields)

    def compare_windows(group: pa.Table) -> pa.Table:
        owners, source = joined(group["owners"])
        places = joined(group["places"])[0].view(np.int64)
        again = repeated(joined_hashes(group["windows"]), owners.view(np.int64), group["pack"].to_numpy()[source])
        parts = np.split(places[again], np.searchsorted(source[again], np.arange(1, len(group))))
        return pa.table({"pack": group["pack"], "bucket": group["bucket"],
                         "payload": pa.array([np.concatenate(merge_ranges(part, part + length)).astype("<i8").tobytes()
                                              for part in parts], pa.binary())})

    def look_into(group: pa.Table) -> pa.Table:
        texts = group["payload"].to_pylist()
        packs_, starts, keys = (group[name].to_numpy() for name in ("pack", "start", "key"))
        found: list[np.ndarray] = []  # rows of pack, start and end
        waiting = 0
        for size, occurrences in maximal_repeats(texts, length):
            text, at = np.array(occurrences, dtype=np.int64).T
            begin = starts[text] + at
            later = np.lexsort((begin, packs_[text], keys[text]))[1:]
            found.append(np.stack([packs_[text], begin, begin + size])[:, later])
            waiting += len(later)
            if waiting > 1_000_000:  # nested repeats cover the same bytes again and again
                found, waiting = [merge_by_pack(found)], 0
        ranges = merge_by_pack(found)
        merged = {int(p): ranges[1:, ranges[0] == p] for p in np.unique(ranges[0])}
        return pa.table({"pack": pa.array(list(merged), pa.int64()),
                         "bucket": pa.array([group["bucket"][0].as_py()] * len(merged), pa.int32()),
                         "payload": pa.array([np.concatenate(r).astype("<i8").tobytes() for r in merged.values()],
                                             pa.binary())})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, answers in zip(open_packs(batch), batch.column(6).to_pylist(), strict=True):
                ranges = [np.frombuffer(a["payload"], "<i8").reshape(2, -1) for a in answers or []]
                start, stop = merge_ranges(*np.concatenate([np.zeros((2, 0), np.int64), *ranges], axis=1))
                rows, begin = [], 0
                for end in np.cumsum(pack.sizes).tolist():
                    # two documents' ranges can touch at their border
                    own = slice(np.searchsorted(stop, begin, "right"), np.searchsorted(start, end, "left"))
                    cuts = [(max(a, begin), min(b, end)) for a, b in zip(start[own].tolist(), stop[own].tolist())
                            if begin < end]
                    edges = [begin, *(edge for cut in cuts for edge in cut), end]
                    kept = b"".join([pack.data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                    rows.append((result(kept), end - begin, end - begin - len(kept), len(cuts)))
                    begin = end
                yield pa.RecordBatch.from_arrays([pa.array(pack.keys, pa.int64()),
                                                  *map(pa.array, zip(*rows, strict=True)),
                                                  pa.array(pack.notes, pa.string())], names=names)

    fields = ["pack", "anchor", "start", "key", "payload", "bucket", "windows", "owners", "places"]
    names = [key, column.split()[0], "n_bytes", "n_removed", "n_spans", "note"]
    columns = [*PACK_COLUMNS, "answers"]
    settled = staged(with_answers(packs, compare_snippets(packs, length, buckets)).select(*columns).mapInArrow(
        settle_packs, "pack bigint, anchor bigint, start bigint, key bigint, payload binary, "
                      "bucket int, windows binary, owners binary, places binary"), "repeats")
    varied = settled.where("anchor IS NOT NULL")
    groups = max(buckets, varied.count() // SNIPPETS)
    edges = varied.select("pack", "anchor", "start", "key", "payload").withColumn("bucket", F.pmod("anchor", F.lit(groups)).cast("int")).groupBy("bucket").applyInArrow(
        look_into, "pack bigint, bucket int, payload binary")
    crowded = settled.where("windows IS NOT NULL").select("pack", "bucket", "windows", "owners", "places").groupBy(
        "bucket").applyInArrow(compare_windows, "pack bigint, bucket int, payload binary")
    ranges = settled.where("anchor IS NULL AND windows IS NULL").select(
        "pack", F.lit(0).alias("bucket"), "payload").union(edges).union(crowded)
    return with_answers(packs, ranges).select(*columns).mapInArrow(
        finish, f"{key} bigint, {column}, n_bytes bigint, n_removed bigint, n_spans bigint, note string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes or more that repeat earlier text are gone."""
    return _remove(read_table(spark, tables_dir, "documents"), 100, "doc_id", "text", "kept_sha256 string",
                   lambda kept: hashlib.sha256(kept).hexdigest()).drop("note")
