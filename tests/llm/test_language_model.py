"""Language-model scores against a plain count, and held-out likelihood."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from triplake.llm.common import WORD_PATTERN, read_table
from triplake.llm.language_model import (
    END,
    LONGER,
    PAIR_PRIOR,
    TRIGRAM_PRIOR,
    build_automaton,
    n_grams,
    score_texts,
    text_likelihoods,
)
from triplake.llm.packs import squeeze


def tokens(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return [*re.findall(WORD_PATTERN, lower), None]


def check_base(rows, docs):
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in docs}
    counts = Counter(t for d, text in docs if not held[d] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    texts = dict(docs)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        want = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = text_likelihoods(spark, folder).collect()
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert len(rows) == len(docs)
    check_base(rows, docs)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def plain_model(docs):
    """The probability of a token after those before it, from counts of all n-grams of the training texts."""
    grams = Counter()
    for d, text in docs:
        if zlib.crc32(str(d).encode()) % 10:
            own = tokens(text)
            grams.update(tuple(own[i:i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    words = [c for gram, c in grams.items() if len(gram) == 1]
    n, once, twice = sum(words), words.count(1), words.count(2)
    discount = once / (once + 2 * twice) if once else 0.5

    def chance(*gram):
        if len(gram) == 1:
            return (grams[gram] - discount) / n if grams[gram] else discount * len(words) / n
        prior = PAIR_PRIOR if len(gram) == 2 else TRIGRAM_PRIOR
        return (grams[gram] + prior * chance(*gram[1:])) / (grams[gram[:-1]] + prior)

    return grams, chance


def test_probabilities_add_up_to_one():
    grams, chance = plain_model([(i, f"a b {'cde'[i % 3]} a c b") for i in range(40)] + [(41, "f"), (42, "g g")])
    vocabulary = [gram[0] for gram in grams if len(gram) == 1] + ["unseen"]
    for context in ((), ("a",), ("a", "b"), ("c", "b"), ("unseen", "a"), ("b", "unseen")):
        assert sum(chance(*context, word) for word in vocabulary) == pytest.approx(1)


def test_every_n_gram_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    _, chance = plain_model(docs)
    texts = dict(docs)
    for r in text_likelihoods(spark, folder).collect():
        own = tokens(texts[r.doc_id])
        want = sum(math.log10(chance(*own[max(0, i - 2):i + 1])) for i in range(len(own)))
        assert r.score == pytest.approx(want, rel=1e-9)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "A a\x0bB  é"), (4, "x " * 5000), (5, " \n"), (6, "a b"), (7, "b É")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    check_base(score_texts(df).collect(), docs)
    repeated = score_texts(df.union(df)).collect()
    assert len(repeated) == 14
    assert len(score_texts(df.union(spark.createDataFrame([(None, "a", 1)], df.schema))).collect()) == 8
    assert score_texts(df.limit(0)).count() == 0


def test_weights_of_every_state_add_up_to_one():
    """From each state of an automaton, over all words and one unseen word."""
    pick = np.random.default_rng(1)
    vocabulary = pick.integers(0, 2**63, 9, dtype=np.uint64)
    tokens = np.insert(vocabulary[pick.integers(0, 9, 3000)], np.arange(10, 3000, 50), END)
    tokens = np.append(tokens, END)
    distinct, counts = np.unique(n_grams(tokens)[0], return_counts=True)
    words = distinct & LONGER == 0
    total, kinds = int(counts[words].sum()), int(words.sum())
    automaton, word, _, _ = build_automaton(tokens, [squeeze(counts.astype(np.int64))], 0.5, 0.5 * kinds / total, total)
    end = word[-1]
    for state in range(len(automaton.failures)):
        if state in (1 + end, *automaton.targets[automaton.arcs % automaton.words == end]):
            continue  # nothing follows the end of a text
        every = np.arange(automaton.words)
        chances = 10 ** automaton.step(np.full(len(every), state), every)[1]
        unseen, here = automaton.unseen, state
        while here:
            unseen, here = unseen + automaton.penalties[here], automaton.failures[here]
        assert chances.sum() + 10**unseen == pytest.approx(1)
