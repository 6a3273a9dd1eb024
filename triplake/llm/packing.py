"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one rest each.  The rests form a
cutting-stock problem: how many sequences of each *pattern* (so many pieces of
each length class) hold them all?  Its linear program is solved by column
generation over the histogram of lengths: a knapsack program finds the pattern
that the current prices value most, and the pattern enters the basis.  The
histogram has at most ``capacity / GRAIN`` classes however many documents
there are, so the driver's share of the work does not grow with the data.
Pieces are then ranked within their class, and rank intervals map to patterns.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.bpe import byte_symbols
from triplake.llm.common import BLANK, read_table, staged, tokenizer_file

GRAIN = 4
"""Lengths are planned in classes of this many tokens, rounded up."""

TOLERANCE = 5e-4
"""Column generation stops when the plan is within this share of the lower bound."""

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How the byte-level vocabulary's tokenizer splits text."""


LONG_BLANKS = re.compile(BLANK + "{10000,}")
"""Runs of blanks that the splitting pattern, which looks ahead of each, cannot take in one go."""


class ByteLevelEncoder:
    """The byte-level vocabulary of a tokenizer file; token ids double as merge ranks."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): number for token, number in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.texts = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            # the tokenizer leaves the last blank to the text that follows
            alone = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            stop = run.end() if alone else run.end() - 1
            ids += self.texts.encode(text[start:run.start()], allowed_special="all")
            ids += self.blanks.encode(text[run.start():stop])
            start = stop
        return ids + self.texts.encode(text[start:], allowed_special="all")


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise each text, add the end token and cut it into pieces of at most ``capacity`` tokens.

    One row per piece, with a checksum of its ids, its length class and its
    rank among the pieces of that class written by the same task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteLevelEncoder(shared.value)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part, rows = batch.slice(at, 2000), []
                for doc, value in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encode(value.as_py() or "")
                    ids.append(end_id)
                    packed = np.array(ids, "<u4")
                    for start in range(0, len(ids), capacity):
                        piece = packed[start:start + capacity]
                        size = -(-len(piece) // GRAIN)
                        rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), task, size, seen[size]))
                        seen[size] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                                                 names=names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "task", "size", "task_rank"]
    types = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64()]
    schema = ", ".join(f"{n} {'int' if t == pa.int32() else 'bigint'}" for n, t in zip(names, types, strict=True))
    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(cut, schema)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, Counter]:
    """The most valuable multiset of sizes that fits in ``room`` (unbounded knapsack)."""
    worth_of = np.full(room + 1, -np.inf)
    worth_of[sizes] = prices
    place = np.zeros(room + 1, dtype=int)
    place[sizes] = np.arange(len(sizes))
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for filled in range(1, room + 1):
        worth = worth_of[1:filled + 1] + value[filled - 1::-1]
        pick = worth.argmax()
        value[filled] = value[filled - 1]
        if worth[pick] > value[filled] + 1e-12:
            value[filled], taken[filled] = worth[pick], place[pick + 1]
    pattern, left = Counter(), room
    while left > 0:
        if taken[left] < 0:
            left -= 1
        else:
            pattern[int(taken[left])] += 1
            left -= int(sizes[taken[left]])
    return float(value[room]), pattern


def first_basis(need: np.ndarray, sizes: np.ndarray, room: int) -> tuple[list[dict[int, int]], np.ndarray]:
    """Patterns filled largest size first, each used until it exhausts one size, and how often each is used.

    No pattern holds a size that an earlier one exhausted, so the patterns are
    linearly independent.
    """
    left, basis, used = need.copy(), [], []
    for _ in sizes:
        pattern, free = {}, room
        for i in np.flatnonzero(left > 0)[::-1]:
            if sizes[i] <= free:
                pattern[int(i)] = int(free // sizes[i])
                free -= pattern[int(i)] * int(sizes[i])
        exhausted = min(pattern, key=lambda i: left[i] / pattern[i])
        used.append(left[exhausted] / pattern[exhausted])
        for i, n in pattern.items():
            left[i] = max(left[i] - n * used[-1], 1e-9)
        left[exhausted] = 0
        basis.append(pattern)
    return basis, np.array(used)


def plan_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> pieces in one sequence) and how many sequences use each; meets the demand exactly."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), dtype=int)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], float)
    basis, used = first_basis(need, sizes, room)
    columns = np.zeros((len(sizes), len(sizes)))
    for at, pattern in enumerate(basis):
        columns[list(pattern), at] = list(pattern.values())
    inverse, bound = np.linalg.inv(columns), sizes @ need / room
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, sizes, room)
        bound = max(bound, prices @ need / max(value, 1.0))
        if value <= 1 + 1e-9 or used.sum() <= bound * (1 + TOLERANCE):
            break
        entering = sum(inverse[:, i] * n for i, n in pattern.items())
        positive = entering > 1e-9
        steps = np.where(positive, used / np.where(positive, entering, 1), np.inf)
        leaving = int(np.argmin(steps))
        step = steps[leaving]
        used -= step * entering
        used[leaving] = step
        np.maximum(used, 0, out=used)
        row = inverse[leaving] / entering[leaving]
        inverse -= np.outer(entering, row)
        inverse[leaving] = row
        basis[leaving] = dict(pattern)
    plan, left = [], need.astype(int)
    for pattern, times in zip(basis, np.floor(used + 1e-6).astype(int), strict=True):
        times = min(int(times), *(int(left[i]) // n for i, n in pattern.items()))
        if times > 0:
            plan.append(({int(sizes[i]): n for i, n in pattern.items()}, times))
            for i, n in pattern.items():
                left[i] -= n * times
    # what rounding leaves over, at most a few pieces for each pattern: largest first, into the fullest fit
    open_rooms: list[tuple[int, Counter]] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(left[i]):
            fits = [(free, at) for at, (free, _) in enumerate(open_rooms) if free >= sizes[i]]
            if fits:
                free, at = min(fits)
                open_rooms[at][1][int(sizes[i])] += 1
                open_rooms[at] = (free - int(sizes[i]), open_rooms[at][1])
            else:
                open_rooms.append((room - int(sizes[i]), Counter({int(sizes[i]): 1})))
    return plan + [(dict(pattern), 1) for _, pattern in open_rooms]


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the key, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of its little-endian unsigned 32-bit ids),
    ``doc_tokens`` (with the end token), ``sequence_id`` and ``offset`` in the
    sequence.  A null text counts as empty: its piece is the end token alone.
    Repeated rows are packed as often as they occur; other columns are not read.
    """
    pieces = staged(cut_documents(docs, vocabulary, end_id, capacity, key, text), "pieces")
    counts = pieces.groupBy("size", "task").count()
    ahead = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "task", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["size", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))

    demand = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}
    plan = plan_patterns(demand, capacity // GRAIN)
    # for each size, in order: first rank of the interval, pieces per sequence, first sequence, place in it
    intervals: dict[int, list[tuple[int, int, int, int]]] = {size: [] for size in demand}
    covered, first = Counter(), 0
    for pattern, times in plan:
        for place, (size, n) in enumerate(sorted(pattern.items(), reverse=True)):
            intervals[size].append((covered[size], n, first, place))
            covered[size] += n * times
        first += times
    lookup = {size: np.array(rows, dtype=np.int64).T for size, rows in intervals.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(i).to_numpy() for i in (5, 6))
            sequence, slot = np.zeros((2, batch.num_rows), dtype=np.int64)
            for value in np.unique(size):
                rows = np.flatnonzero(size == value)
                start, n, base, position = lookup[value]
                at = np.searchsorted(start, rank[rows], "right") - 1
                inside = rank[rows] - start[at]
                sequence[rows] = base[at] + inside // n[at]
                slot[rows] = position[at] * capacity + inside % n[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(slot)], names=names)

    columns = [key, "start", "length", "ids_crc32", "doc_tokens"]
    names = [*columns, "sequence_id", "slot"]
    placed = ranked.select(*columns, "size", "rank").mapInArrow(place, ", ".join(f"{n} bigint" for n in names))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
