"""Packing: every token once, no gaps, little padding; token ids against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from triplake.llm.common import read_table, tokenizer_file
from triplake.llm.packing import ByteLevelEncoder, pack, packed_documents, plan_patterns


def check_layout(rows, capacity=2048):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


def test_documents_are_covered_once_with_little_padding(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed_documents(spark, folder).collect()
    sequences = check_layout(rows)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc in read_table(spark, folder, "documents").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces.pop(doc.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    assert sum(r.length for r in rows) > 0.985 * 2048 * len(sequences)


def test_plan_meets_demand_exactly():
    pick = np.random.default_rng(1)
    for top, n in ((512, 60_000), (40, 7), (512, 1), (3, 1000)):
        demand = Counter(np.minimum(top, 1 + pick.geometric(0.01, n)).tolist())
        plan, met = plan_patterns(demand, 512), Counter()
        for pattern, times in plan:
            assert sum(s * k for s, k in pattern.items()) <= 512
            for s, k in pattern.items():
                met[s] += k * times
        assert met == demand
        least = sum(s * k for s, k in demand.items()) / 512
        assert sum(t for _, t in plan) <= least * 1.01 + 3


def test_odd_rows(spark):
    # Made-up rows: nulls, a repeated row, a long text and a marker string, with clashing column names.
    rows = [(1, None, 0), (2, "", 0), (3, "a b", 7), (3, "a b", 7), (4, "word " * 9000, 1), (5, "x<|endoftext|>y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = pack(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    check_layout(got)
    assert Counter(r.doc_id for r in got if r.doc_id != 4) == {1: 1, 2: 1, 3: 2, 5: 1}
    assert {r.doc_tokens for r in got if r.doc_id in (1, 2)} == {1}
    assert sum(r.length for r in got if r.doc_id == 5) == 4
    assert pack(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_very_long_blank_runs():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = ByteLevelEncoder(tokenizer_file("byte_bpe_50k.json"))
    for text in (" " * 5_000_000, "\n" * 5_000_000 + "x", "a" + " \n\t" * 1_000_000 + " b",
                 " " * 20_000 + "<|endoftext|>" + "\n" * 20_000 + "\x1c" + "\t" * 10_000 + " ."):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
