"""Find stretches of text that repeat with a fixed period, and collapse them to one period.

Machine-made text often loops: the same few words come again and again without
end.  Such a run with a period of p words ends in a square: p words that stand
twice in a row, where the next word breaks the pattern.  The two halves of that
square are neighbours in a special way: sorted among all suffixes of the text,
they share exactly p words.

The suffixes of many texts are sorted at once.  For every place where two
neighbours in that order differ, the smaller of the two sides is walked, and
for each of its suffixes the one p words before or behind is looked up on the
other side through the inverse order.  Each hit is a square; shifting it to the
left as far as the words allow gives its run.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_WORDS = 200_000
"""Texts are taken together until they have so many words; a longer text is taken alone."""

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until no two are equal.

    Equal ranks mean equal codes.  Each array has a last entry, -1, for the end.
    """
    n = len(codes)
    active, group, ranks, width = np.arange(n), np.zeros(n, np.int64), [], 1
    second, rank = codes, np.full(n + 1, -1, np.int32)
    while True:
        order = np.lexsort((second, group)) if width == 1 else np.argsort(group * (n + 1) + second, kind="stable")
        active, group, second = active[order], group[order], second[order]
        at = np.arange(len(active))
        opens = np.append(True, group[1:] != group[:-1])
        differs = opens | np.append(True, second[1:] != second[:-1])
        place = group + at - np.maximum.accumulate(np.where(opens, at, 0))
        first = np.maximum.accumulate(np.where(differs, place, 0))
        rank = rank.copy()
        rank[active] = first
        ranks.append(rank)
        tied = ~(differs & np.append(differs[1:], True))
        active, group = active[tied], first[tied]
        if not len(active):
            return ranks
        second = rank[np.minimum(active + width, n)].astype(np.int64) + 1
        width *= 2


def shared_lengths(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes the suffixes at ``a`` and at ``b`` have in common from their start."""
    a, b = a.copy(), b.copy()
    start = a.copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a += step
        b += step
    return a - start


def shifted_left(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Start of the longest stretch in front of each ``a`` that equals the one in front of ``b`` (a < b)."""
    a, gap = a.copy(), b - a
    for level in range(len(ranks) - 1, -1, -1):
        back = a - (1 << level)
        inside = np.maximum(back, 0)
        a = np.where((back >= 0) & (ranks[level][inside] == ranks[level][inside + gap]), back, a)
    return a


def ranges(common: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border, the last earlier one with no larger value and the first later one with a smaller value."""
    before, after = np.arange(-1, len(common) - 1), np.arange(1, len(common) + 1)
    for nearest, passes in ((before, np.greater), (after, np.greater_equal)):
        moving = borders
        while len(moving):
            moving = moving[passes(common[nearest[moving]], common[moving])]
            nearest[moving] = nearest[nearest[moving]]
    return before[borders], after[borders]


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next code breaks the period."""
    inverse = ranks[-1][:-1].astype(np.int64)
    n = len(inverse)
    suffixes = np.empty(n, np.int64)
    suffixes[inverse] = np.arange(n)
    common = np.full(n + 1, -1, np.int64)
    common[1:n] = shared_lengths(ranks, suffixes[:-1], suffixes[1:])
    borders = np.flatnonzero(common > 0)
    before, after = ranges(common, borders)
    left = borders - before <= after - borders
    low, high = np.where(left, before, borders), np.where(left, borders, after)  # the smaller side
    other_low, other_high = np.where(left, borders, before), np.where(left, after, borders)
    sizes = high - low
    starts, periods = [], []
    # sides are walked in portions, so that memory stays in proportion to the text
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, int(sizes.sum()) + 1, max(n, 1)), "left")
    for a, b in itertools.pairwise([*cuts.tolist(), len(borders)]):
        if a == b:
            continue
        side = np.repeat(np.arange(a, b), sizes[a:b])
        rank = low[side] + np.arange(len(side)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        here, depth = suffixes[rank], common[borders[side]]
        for there in (here - depth, here + depth):
            found = np.flatnonzero((there >= 0) & (there < n))
            partner = inverse[there[found]]
            found = found[(partner >= other_low[side[found]]) & (partner < other_high[side[found]])]
            starts.append(np.minimum(here[found], there[found]))
            periods.append(depth[found])
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def find_runs(codes: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``least`` codes and ``times`` periods or more, by start."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    ranks = suffix_ranks(codes)
    square, period = branching_squares(ranks)
    start = shifted_left(ranks, square, square + period)
    length = square + 2 * period - start
    long = (length >= least) & (length >= times * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a run also repeats with multiples of its period
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of each text and remove their repetitions.

    A run is a stretch of consecutive words (blanks between them do not count)
    with a smallest period p, of at least ``least`` words and ``times`` * p
    words, that cannot be extended.  Returns the key, ``n_words``, ``runs``
    (start, length and period in words, by start and period) and
    ``collapsed``: the words, joined by single spaces, without those that any
    run holds after its first period.

    Null texts and texts without words have no runs and an empty result.
    Repeated rows are kept, and so are rows without a key; other columns are
    not read.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, total = [], [], 0
            for number, value in zip(batch.column(0), batch.column(1), strict=True):
                own = (value.as_py() or "").encode().split()  # bytes split at just the six ASCII blanks
                if words and total + len(own) > GROUP_WORDS:
                    yield collapse(keys, words)
                    keys, words, total = [], [], 0
                keys.append(number.as_py())
                words.append(own)
                total += len(own)
            if keys:
                yield collapse(keys, words)

    def collapse(keys: list, words: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(own) for own in words])
        stops = np.cumsum(sizes)
        numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        codes = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(words)), np.int64, int(stops[-1]))
        codes += np.repeat(np.arange(len(words)) * len(numbers), sizes)  # no two texts share a code
        runs = find_runs(codes, least, times)
        owner = np.searchsorted(stops, runs[:, 0], "right")
        cover = np.zeros(len(codes) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(cover)[:-1] == 0
        found: list[list[dict]] = [[] for _ in words]
        for at, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
            found[at].append({"start": start - int(stops[at] - sizes[at]), "length": length, "period": period})
        texts = [b" ".join(itertools.compress(own, kept[stop - size:stop].tolist()) if mine else own)
                 for own, mine, stop, size in zip(words, found, stops.tolist(), sizes.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([
            pa.array(keys, key_type), pa.array(sizes),
            pa.array(found, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
            pa.array(texts, pa.binary()).cast(pa.string())], names=[key, "n_words", "runs", "collapsed"])

    narrow = docs.select(docs[key].cast("long").alias(key), docs[text].cast("string").alias("text"))
    key_type = pa.int64()
    return narrow.mapInArrow(collapsed, f"`{key}` bigint, n_words bigint, runs array<{RUN}>, collapsed string")


def describe_runs(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, is shown.
    Its exponent is its length over its period, in thousandths, rounded down.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"),
                                                   r["period"].alias("period")))
    longest = collapsed.withColumn("longest", F.array_min(order))
    length = -F.col("longest.shorter")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(F.expr("(-longest.shorter * 1000) div longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
