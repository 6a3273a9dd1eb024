"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from triplake.llm.bpe import PrefixEncoder, encode_documents
from triplake.llm.common import tokenizer_file

# Made-up texts: odd spacing, letters outside ASCII, marker strings, runs and controls.
TEXTS = ["", " ", "Hello, world's BEST!!", "aaaaaaaaaaaaaaaaaaaaaa aaaaaaaab", "don't  stop\n\nnow 12345 x9y",
         "ÀÉÎ õ é ﬁ ΟΔΟΣ İstanbul", "日本語のテスト 中文 한국어", "a<|endoftext|>b <|startoftext|> <| c",
         "x\x1cy\x85z\xa0w", "😀😀 👩‍👩‍👧 ok", "the" * 3000, "'s 'll they'll o'clock", "  ﻿ zero"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def test_same_ids_and_text_as_library(library):
    encoder = PrefixEncoder(tokenizer_file("word_bpe_49k.json"))
    pick = random.Random(5)
    made = ["".join(pick.choice("aeinrstthhelo'.-é") for _ in range(pick.randint(1, 30))) for _ in range(3000)]
    for text in [*TEXTS, *made, " ".join(made)]:
        ids = encoder.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert encoder.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_tables_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(1, "One two", "x"), (1, "One two", "y"), (2, None, None), (None, "z", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, bytes(r.ids), bytes(r.decoded)) for r in
                 encode_documents(docs, tokenizer_file("word_bpe_49k.json")).collect())
    one = np.array(library.encode("One two", add_special_tokens=False).ids, "<u4").tobytes()
    assert [g[:2] for g in got][1:] == [(1, one), (1, one), (2, b"")]
    assert got[1][2] == b"one</w> two</w>"
    assert encode_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_very_long_words(library):
    encoder = PrefixEncoder(tokenizer_file("word_bpe_49k.json"))
    word = "abcde" * 200_000
    began = time.monotonic()
    assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    assert time.monotonic() - began < 20
