"""Exact token counts at every prefix of a text, by dynamic programming.

A tokenizer with byte-level pair merges gives the text up to some character
one more token than the text in front of the last token there.  Which token
that is follows from the counts' own table of last tokens and from the merge
rules, so one pass over a piece of text counts the tokens of all its prefixes.
With these counts stored, questions about truncation and budgets ("how much of
this text fits into 1,024 tokens?") are lookups: nothing is encoded again.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import operator
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.bpe import MergeRules, byte_symbols
from triplake.llm.common import BLANK, read_table, tokenizer_file

STRETCHES = re.compile(rf"{BLANK}*[\S\x1c-\x1f]+|{BLANK}+")
"""Blanks and what follows them up to the next blank; pieces never cross from text into blanks."""

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
"""How the tokenizer splits text between blanks."""

LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

MAX_KEPT = 1_000_000
"""Stretches, pieces, token pairs and endings that one worker remembers before it starts afresh."""

LONG = 200
"""Stretches and pieces of more bytes are counted anew each time."""


class PrefixCounter:
    """Counts tokens with the byte-level vocabulary given as the JSON text of its tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        symbols = byte_symbols()
        specials = [token["content"] for token in spec["added_tokens"]]
        vocab = spec["model"]["vocab"]
        self.tokens = {bytes(symbols[c] for c in token): number for token, number in vocab.items()
                       if token not in specials}
        self.rules = MergeRules(vocab, spec["model"]["merges"])
        self.starts = {token[:size] for token in self.tokens for size in range(len(token) + 1)}
        self.endings: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

    def _ending(self, text: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest end of ``text`` that starts some token, and the tokens (id, length) that end it."""
        end = text
        while end not in self.starts:
            end = end[1:]
        tails = (end[start:] for start in range(len(end)))
        found = self.endings[text] = end, [(self.tokens[t], len(t)) for t in tails if t in self.tokens]
        return found

    def piece(self, text: str) -> Sequence[int]:
        """The number of tokens of each prefix of a piece, by characters, the empty prefix left out."""
        known = self.pieces.get(text)
        if known is None:
            data = text.encode()
            known = self._count(data)
            if len(data) != len(text):
                known = [n for n, byte in zip(known, [*data[1:], 0], strict=True) if byte & 0xC0 != 0x80]
            if len(data) <= LONG:
                known = self.pieces[text] = bytes(known)
        return known

    def _count(self, data: bytes) -> list[int]:
        last, counts, end = [-1], [0], b""
        known, follows = self.endings, self.rules.known
        for stop in range(1, len(data) + 1):
            longer = end + data[stop - 1:stop]
            end, candidates = known.get(longer) or self._ending(longer)
            for token, width in candidates:
                start = stop - width
                if not start:
                    break
                pair = last[start], token
                fits = follows.get(pair)
                if self.rules.may_follow(*pair) if fits is None else fits:
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[stop - 1]}")
            last.append(token)
            counts.append(counts[start] + 1)
        del counts[0]
        return counts

    def stretch(self, text: str) -> Sequence[int]:
        """The same for blanks and the text that follows them."""
        if text[0] == " " and text.isascii() and text[1:].isalpha():
            return self.piece(text)
        shown = len(text.lstrip()) if text.isascii() and text.isprintable() else len(re.sub(f"^{BLANK}+", "", text))
        blanks = len(text) - shown
        counts = [*self.piece(text[:blanks])] if blanks else []
        if not shown:
            return counts
        # the last blank leaves the others once text follows: a space joins the text, another blank stands alone
        done = counts[blanks - 2] if blanks > 1 else 0
        joins = blanks and text[blanks - 1] == " "
        if blanks and not joins:
            done += self.piece(text[blanks - 1])[-1]
        at = blanks
        while at < len(text):
            if joins:  # contractions are recognised only without a space before them
                piece = PIECES.match(text, at).group()
                if piece[0] == "'":
                    piece = regex.match(r"[^\s\p{L}\p{N}]+", text, pos=at).group()
                own = self.piece(" " + piece)[1:]
                joins = False
            else:
                piece = PIECES.match(text, at).group()
                own = self.piece(piece)
                if piece in LONG_CONTRACTIONS:  # until its last letter it is a symbol and a letter
                    own = own[0], own[0] + 1, own[2]
            counts.extend(done + n for n in own)
            done += own[-1]
            at += len(piece)
        return counts

    def _steps(self, stretch: str) -> bytes:
        counts = self.stretch(stretch)
        steps = array("h", map(operator.sub, counts, itertools.chain((0,), counts))).tobytes()
        if len(stretch) <= LONG:
            self.stretches[stretch] = steps
        return steps

    def plain(self, text: str) -> np.ndarray:
        """Counts at every prefix of a text whose special tokens are ordinary text."""
        for known in (self.stretches, self.pieces, self.endings, self.rules.known):
            if len(known) > MAX_KEPT:
                known.clear()
        known = self.stretches
        steps = b"".join([known.get(s) or self._steps(s) for s in STRETCHES.findall(text)])
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(np.frombuffer(steps, np.int16), out=counts[1:], dtype=np.int32)
        return counts

    def __call__(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for each i from 0 to the text's length."""
        special = self.specials.search(text)
        if not special:
            return self.plain(text)
        parts, start, done = [np.zeros(1, np.int32)], 0, 0
        while special:  # a special token is ordinary text until its last character
            stop = special.end()
            counts = self.plain(text[start:stop - 1])
            total = counts[special.start() - start] + 1
            parts += [done + counts[1:], np.array([done + total], np.int32)]
            start, done, special = stop, done + total, self.specials.search(text, stop)
        return np.concatenate([*parts, done + self.plain(text[start:])[1:]])


def fitting(counts: np.ndarray, budget: int) -> int:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    if counts[-1] <= budget:
        return len(counts) - 1
    return int(np.flatnonzero(counts <= budget)[-1]) if budget >= 0 else 0


_counters: dict[str, PrefixCounter] = {}


def _over_texts(docs: DataFrame, vocabulary: str, key: str, text: str, columns: dict[str, pa.DataType], result) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    digest = hashlib.sha256(vocabulary.encode()).hexdigest()
    narrow = docs.select(docs[key].alias(key), docs[text].cast("string").alias("text"))
    sql = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary"}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _counters:
            _counters.clear()
            _counters[digest] = PrefixCounter(shared.value)
        counter = _counters[digest]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [result(value, counter(value)) for value in (v.as_py() or "" for v in part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), columns.values(), strict=True))],
                    names=[key, *columns])

    schema = [f"`{key}` {narrow.schema[key].dataType.simpleString()}", *(f"{n} {sql[t]}" for n, t in columns.items())]
    return narrow.mapInArrow(counted, ", ".join(schema))


def store_prefix_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token count at every prefix of every text, for later questions without the tokenizer.

    Returns the key, ``n_tokens`` and ``steps``: for each character, how many
    tokens the text gains with it (little-endian signed 16-bit integers, mostly
    zeros and ones, which compress well).  ``counts_of`` turns steps into
    counts.  A null text counts as empty; repeated rows are kept; other columns
    are not read.
    """
    return _over_texts(docs, vocabulary, key, text, {"n_tokens": pa.int64(), "steps": pa.binary()},
                       lambda value, counts: (int(counts[-1]), np.diff(counts).astype("<i2").tobytes()))


def counts_of(steps: bytes) -> np.ndarray:
    """Token counts of all prefixes from their stored steps."""
    return np.append(0, np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64))


def measure_texts(docs: DataFrame, vocabulary: str, limit: int = 1024, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Token count of each text and how much of it fits into ``limit`` tokens.

    Returns the key, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``fitting_chars``, the length of the longest prefix with at most ``limit``
    tokens.  Null texts, repeated rows and other columns: as in
    ``store_prefix_counts``.
    """
    measured = _over_texts(docs, vocabulary, key, text,
                           {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "fitting_chars": pa.int64()},
                           lambda value, counts: (len(value.encode()), int(counts[-1]), fitting(counts, limit)))
    return measured.select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and which exceed a context of 1,024 tokens."""
    return measure_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
