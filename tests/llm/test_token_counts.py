"""Token counts of every prefix against the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from triplake.llm.common import tokenizer_file
from triplake.llm.token_counts import PrefixCounter, counts_of, fitting, measure_texts, store_prefix_counts

# Made-up texts: blanks of all kinds, contractions, marker strings, letters outside ASCII, runs.
TEXTS = ["", " ", "   ", "Hello, world's BEST!!", "they'll  we've\n\n 're 'll'll x'r !'ll ''s 'so I'm", "a\n\n\nb \t c\r\n  d",
         "x<|endoftext|>y <|endoftext|><|endof  <|endoftext|>", "!<|endoftext|>  ", "日本語 のテスト 한국어", "😀😀 👩‍👩‍👧 ok 12 345x",
         "a\x1cb \x1d c\x85d\xa0  e　", "----------------------------------------", "aaaa " * 40, "﻿ zero", "½ ² Ⅷ"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(tokenizer_file("byte_bpe_50k.json"))


def test_every_prefix_counts_as_in_the_library(library, counter):
    pick = random.Random(3)
    alphabet = ["'", "'ll", "'ve", "'re", "re", " ", "  ", "\n", "\t", "\xa0", " ", "the", "ing", "1", "é", "語", "!", "-",
                "<|endoftext|>", "<|", "A", "s"]
    made = ["".join(pick.choices(alphabet, k=pick.randint(1, 25))) for _ in range(600)]
    for text in [*TEXTS, *made]:
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter(text).tolist() == want, repr(text)


def test_longest_fitting_prefix(counter):
    text = "unhappiness is not unhappily understood, they'll say " * 5
    counts = counter(text)
    for budget in range(0, int(counts[-1]) + 2):
        assert fitting(counts, budget) == max(i for i, n in enumerate(counts) if n <= budget)


def test_very_long_blanks_and_words(library, counter):
    for text in (" " * 300_000, "\n" * 200_000 + "x", "ab" * 150_000, " \n" * 100_000 + " y"):
        began = time.monotonic()
        assert counter(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)
        assert time.monotonic() - began < 20


def test_tables_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(1, "One two", 5), (1, "One two", 6), (2, None, 7), (None, "z " * 2000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in measure_texts(docs, vocabulary).collect()}
    long = len(library.encode("z " * 2000).ids)
    assert got == {(1, 7, 2, False), (2, 0, 0, False), (None, 4000, long, True)}
    assert measure_texts(docs, vocabulary).count() == 4
    assert measure_texts(docs.limit(0), vocabulary).count() == 0
    stored = store_prefix_counts(docs.where("doc_id = 1"), vocabulary).first()
    assert counts_of(bytes(stored.steps)).tolist() == [len(library.encode("One two"[:i]).ids) for i in range(8)]
