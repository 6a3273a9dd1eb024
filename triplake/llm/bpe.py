"""Byte-pair encoding and decoding with word-final symbols, one trie walk per batch.

The encoding of a word is settled by its prefixes: the last token of each
prefix, together with the encoding in front of that token, is the whole
encoding of the prefix.  Distinct words are therefore taken in sorted order,
which is a depth-first walk of their trie, and the last token of every prefix
is kept on a stack.  A prefix that several words share is encoded once.

Which token ends a prefix is decided without running merges: a token may
follow another exactly if merging both back apart, latest merge first, never
meets a pair that would have merged across their border earlier.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from triplake.llm.common import read_table, tokenizer_file

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
"""How the vocabulary's tokenizer splits lower-cased text into words."""

MAX_CACHED = 1_200_000
"""Words and token pairs that one worker remembers before it starts afresh."""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


Ending = tuple[bytes, list[tuple[int, int]], list[tuple[int, int]]]
"""The longest end of a text that starts some token, and the tokens (id, length)
that end the text there: those inside a word, and those that end one."""


class MergeRules:
    """Tells which tokens can stand side by side; ``vocab`` and ``merges`` are those of a tokenizer file."""

    def __init__(self, vocab: dict[str, int], merges: list[str] | list[list[str]]):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[vocab[left], vocab[right]] = rank
            self.parts[vocab[left + right]] = (rank, vocab[left], vocab[right])
        self.known: dict[tuple[int, int], bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the tokens stand side by side in the encoding of their joined text."""
        known = self.known.get((left, right))
        if known is None:
            known = self.known[left, right] = self._never_merge(left, right)
        return known

    def _never_merge(self, left: int, right: int) -> bool:
        before = len(self.rank)  # the border symbols stand side by side until a merge of this rank
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                before, left = a[0], a[2]
            else:  # among equal merges the leftmost runs first, so the border pair goes ahead
                before, right = b[0] + 1, b[1]


class PrefixEncoder:
    """Encodes text with a vocabulary given as the JSON text of its tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.length = [0] * (max([*vocab.values(), *self.specials.values()]) + 1)
        self.shown = [b""] * len(self.length)
        self.packed = [number.to_bytes(4, "little") for number in range(len(self.length))]
        for token, number in (vocab | self.specials).items():
            self.shown[number] = token.encode()
            if token in self.specials:
                continue
            ends = token.endswith(end)
            raw = bytes(symbols[c] for c in (token.removesuffix(end) if ends else token))
            (self.final if ends else self.inner)[raw] = number
            self.length[number] = len(raw)
        self.rules = MergeRules(vocab, spec["model"]["merges"])
        self.starts = {token[:size] for token in [*self.inner, *self.final] for size in range(len(token) + 1)}
        self.endings: dict[bytes, Ending] = {}
        self.words: dict[str, bytes] = {}

    def _ending(self, text: bytes) -> Ending:
        end = text
        while end not in self.starts:
            end = end[1:]
        tails = [end[start:] for start in range(len(end))]
        found = self.endings[text] = (end, *([(table[tail], len(tail)) for tail in tails if tail in table]
                                             for table in (self.inner, self.final)))
        return found

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Token ids of distinct non-empty words, in a depth-first walk of their trie."""
        last, ends, previous = [-1], [self._ending(b"")], b""  # last[i]: the token that ends the first i bytes
        endings, follows, length, packed = self.endings, self.rules.known, self.length, self.packed
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(last), size) - 1
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:], ends[shared + 1:]
            for stop in range(shared + 1, size + 1):
                text = ends[-1][0] + word[stop - 1:stop]
                end = endings.get(text) or self._ending(text)
                for token, width in end[1 if stop < size else 2]:
                    if width == stop:
                        break
                    pair = last[stop - width], token
                    fits = follows.get(pair)
                    if self.rules.may_follow(*pair) if fits is None else fits:
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for byte {word[stop - 1]}")
                if stop < size:
                    last.append(token)
                    ends.append(end)
            ids, at = [packed[token]], size - length[token]
            while at:
                ids.append(packed[last[at]])
                at -= length[last[at]]
            ids.reverse()
            yield word, b"".join(ids)
            previous = word

    def _learn(self, chunks: set[str]) -> None:
        """Encode unseen blank-free chunks of text into ``self.words``."""
        for known in (self.words, self.rules.known, self.endings):
            if len(known) > MAX_CACHED:
                known.clear()
        plain, pieces = {}, {}
        for chunk in itertools.filterfalse(self.words.__contains__, chunks):
            if chunk.isascii() and chunk.isalpha():
                plain[chunk] = chunk.lower().encode()
                continue
            # capital sigma is lower-cased alone, without its word-final form
            lowered = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            pieces[chunk] = tuple(p.encode() for p in PIECES.findall(lowered))
        ids = dict(self.encode_words({*plain.values(), *itertools.chain.from_iterable(pieces.values())}))
        for chunk, piece in plain.items():
            self.words[chunk] = ids[piece]
        for chunk, parts in pieces.items():
            self.words[chunk] = b"".join([ids[p] for p in parts])

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text; the words of all of them share one trie."""
        self._learn({chunk for text in texts for chunk in text.split()})
        return map(self.encode, texts)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if "<|" in text and self.special_pattern.search(text):
            return b"".join(self.packed[self.specials[part]] if part in self.specials else
                            self.encode(part) for part in self.special_pattern.split(text))
        # str.split also breaks at the four separator controls, which are symbols to the vocabulary
        chunks = regex.split(r"\s+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        try:
            return b"".join(map(self.words.__getitem__, chunks))
        except KeyError:  # not taken up with the batch
            self._learn(set(chunks))
            return b"".join(map(self.words.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        """The tokens of ``encode``'s ids as shown by the vocabulary, joined by spaces, in UTF-8."""
        return b" ".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, PrefixEncoder] = {}


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text and decode it again.

    ``vocabulary`` is the JSON text of the tokenizer file.  Returns the key,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (UTF-8
    bytes).  A null text counts as empty and gives no ids; repeated rows are
    kept, other columns are not read.
    """
    return _map_texts(docs, vocabulary, key, text, "ids binary, decoded binary",
                      lambda ids, decoded: (ids, decoded))


def digest_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode_documents``, with digests in place of the ids and the decoded text."""
    return _map_texts(docs, vocabulary, key, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                      lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                            hashlib.sha256(decoded).hexdigest()))


def _map_texts(docs, vocabulary, key, text, columns, result) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    digest = hashlib.sha256(vocabulary.encode()).hexdigest()
    narrow = docs.select(docs[key].alias(key), docs[text].alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(digest)
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[digest] = PrefixEncoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = [result(ids, encoder.decode(ids)) for ids in encoder.encode_all(texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows, strict=True))],
                                                 names=names)

    schema = f"{key} {narrow.schema[key].dataType.simpleString()}, {columns}"
    names = [part.split()[0] for part in schema.split(", ")]
    return narrow.mapInArrow(encoded, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    return digest_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
