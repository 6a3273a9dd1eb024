"""Documents in packs: a few megabytes of text in one row, for work that numpy does at once.

Operators that compare a text with the whole corpus send small summaries of
each pack through a shuffle, sorted into buckets by hash, and get the answers
for the pack back.  The texts themselves stay in the table of packs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.common import staged

PACK_BYTES = 4 << 20
PACK_SCHEMA = "pack bigint, keys array<bigint>, sizes array<bigint>, n_bytes bigint, texts binary, notes array<string>"
PACK_COLUMNS = ["pack", "keys", "sizes", "n_bytes", "texts", "notes"]


@dataclass
class Pack:
    """Texts end to end, ordered by key (null keys last)."""

    number: int
    keys: list[int | None]
    sizes: np.ndarray
    data: bytes
    notes: list[str | None]


def pack_texts(docs: DataFrame, key: str, text: str, note: Column | None = None) -> DataFrame:
    """Write all texts (null: empty) as packs of about ``PACK_BYTES``; a longer text closes its pack.

    ``note`` is a short string that stays with its text.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def full() -> pa.RecordBatch:
            rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
            data = b"".join([row[1] for row in rows])
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([[row[0] for row in rows]], pa.list_(pa.int64())),
                pa.array([[len(row[1]) for row in rows]], pa.list_(pa.int64())), pa.array([len(data)]),
                pa.array([pa.compress(data, codec="zstd", asbytes=True)]),
                pa.array([[row[2] for row in rows]], pa.list_(pa.string()))], names=PACK_COLUMNS)

        for batch in batches:
            for key_value, value, about in zip(batch.column(0).to_pylist(), batch.column(1),
                                               batch.column(2).to_pylist(), strict=True):
                rows.append((key_value, (value.as_py() or "").encode(), about))
                size += len(rows[-1][1])
                if size >= PACK_BYTES:
                    yield full()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield full()

    about = F.lit(None).cast("string") if note is None else note
    return staged(docs.select(docs[key].cast("long"), docs[text], about).mapInArrow(packed, PACK_SCHEMA), "packs")


def open_packs(batch: pa.RecordBatch) -> Iterator[Pack]:
    """The packs of an Arrow batch whose first columns are those of ``PACK_SCHEMA``."""
    for i in range(batch.num_rows):
        number, keys, sizes, n_bytes, texts = (batch.column(c)[i] for c in range(5))
        data = pa.decompress(texts.as_buffer(), decompressed_size=n_bytes.as_py(), codec="zstd", asbytes=True)
        yield Pack(number.as_py(), keys.as_py(), np.array(sizes.as_py(), dtype=np.int64), data,
                   batch.column(5)[i].as_py())


def bucket_count(packs: DataFrame) -> int:
    """Buckets for summaries: one for every 32 MB of text, 48 at least."""
    return max(48, (packs.agg(F.sum("n_bytes")).first()[0] or 0) >> 25)


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; hashes in ascending order have buckets in ascending order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def squeeze(numbers: np.ndarray) -> bytes:
    """Small 64-bit numbers in few bytes: their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size).T).view("<u8").ravel()


def with_answers(packs: DataFrame, answers: DataFrame) -> DataFrame:
    """Join to each pack the list ``answers`` of the (bucket, payload) rows meant for it."""
    gathered = answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "payload")).alias("answers"))
    return packs.join(gathered, "pack", "left")
