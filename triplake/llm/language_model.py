"""Train a backoff trigram model on documents and score every text with it.

The probability of a token after two others joins their trigram's count with
the token's probability after the last one alone, and that one joins the pair's
count with the plain word count.  For a trigram or pair never seen, what is
left is the shorter context's probability times a weight of the longer one:
exactly the shape of a backoff automaton.

Every word, pair and trigram of the corpus counts, however rare.  Counts are
summed by hash bucket, and each pack of documents gets those of its own
n-grams back.  They become the pack's automaton, which its texts then pass from
left to right, so no task or broadcast ever holds the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.automaton import ROOT, BackoffAutomaton
from triplake.llm.common import read_table, staged
from triplake.llm.hashing import hash_words, mix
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

END = np.uint64(0x6A09E667F3BCC909)
"""Stands for the end of a text among the word hashes."""

LONGER = np.uint64(1 << 8)
"""Set in the hashes of pairs and trigrams, not in those of words.  The 8 bits below are free."""

PAIR_PRIOR, TRIGRAM_PRIOR = 500, 5
"""Occurrences of a context that weigh as much as what the shorter context says."""

PSEUDO_COUNT = 0.1
"""Added to every count in the plain model that ``base_score`` uses."""


def tokens_of(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts of a pack, each text closed by END, and each text's token count."""
    words, counts = hash_words(pack.data, pack.sizes)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def fold_of(keys: list[int | None], folds: int) -> np.ndarray:
    """CRC-32 of each key as text, modulo ``folds``; rows without a key are never held out."""
    return np.array([-1 if key is None else zlib.crc32(str(key).encode()) % folds for key in keys])


def n_grams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, pairs and trigrams within texts; and the last token's place of each pair and trigram."""
    follows = np.append(False, tokens[:-1] != END)
    pairs = np.flatnonzero(follows)
    trigrams = pairs[follows[pairs - 1]]
    coupled = np.append(np.uint64(0), mix(tokens[:-1] * np.uint64(3) + tokens[1:]))
    longer = np.concatenate([coupled[pairs], mix(coupled[trigrams - 1] * np.uint64(5) + tokens[trigrams])])
    low = np.uint64(0x1FF)
    return np.concatenate([tokens & ~low, longer & ~low | LONGER]), pairs, trigrams


def count_n_grams(packs: DataFrame, folds: int) -> DataFrame:
    """Training counts of the n-grams of each pack, and word statistics by bucket.

    Rows with a pack hold, for one bucket, the counts of the pack's distinct
    n-grams in ascending order of hash.  Rows without hold statistics.
    """
    buckets = 2 * bucket_count(packs)
    step = np.uint64(8)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in open_packs(batch):
                tokens, sizes = tokens_of(pack)
                learned = np.repeat(fold_of(pack.keys, folds) != 0, sizes)
                grams, pairs, trigrams = n_grams(tokens)
                grams |= np.concatenate([learned, learned[pairs], learned[trigrams]])
                grams.sort()
                own = grams >> step
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                counts = np.add.reduceat(grams & np.uint64(1), first)
                own = own[first]
                cuts = np.searchsorted(buckets_of(own << step, buckets), np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(full.astype(np.int32)), pa.array([pack.number] * len(full), pa.int64()),
                    pa.array([squeeze(np.diff(own[cuts[b]:cuts[b + 1]], prepend=np.uint64(0))) for b in full],
                             pa.binary()),
                    pa.array([squeeze(counts[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())],
                    names=["bucket", "pack", "steps", "counts"])

    def total(group: pa.Table) -> pa.Table:
        grams = [np.cumsum(expand(s.as_py())) << step for s in group["steps"]]
        counts = np.concatenate([expand(c.as_py()) for c in group["counts"]])
        known, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(inverse, weights=counts, minlength=len(known)).astype("<i8")
        answers = np.split(totals[inverse], np.cumsum([len(g) for g in grams])[:-1])
        seen = totals[(totals > 0) & (known & LONGER == 0)]
        statistics = [int(x) for x in (seen.sum(), len(seen), (seen == 1).sum(), (seen == 2).sum())]
        return pa.table({
            "pack": pa.array([*group["pack"].to_pylist(), None], pa.int64()),
            "bucket": pa.array(group["bucket"].to_pylist() + [group["bucket"][0].as_py()], pa.int32()),
            "payload": pa.array([squeeze(a) for a in answers] + [None], pa.binary()),
            "statistics": pa.array([None] * len(answers) + [statistics], pa.list_(pa.int64()))})

    sent = packs.mapInArrow(summarise, "bucket int, pack bigint, steps binary, counts binary")
    return staged(sent.groupBy("bucket").applyInArrow(
        total, "pack bigint, bucket int, payload binary, statistics array<bigint>"), "n-gram-counts")


def build_automaton(tokens: np.ndarray, answers: list[bytes], discount: float, unseen: float, total: int
                    ) -> tuple[BackoffAutomaton, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton of a pack's n-grams; and the word number, count and following state of each token.

    ``answers`` hold the training counts of the pack's distinct n-grams in
    ascending order of hash.  ``unseen`` is the probability of an unseen word.
    """
    grams, pairs, trigrams = n_grams(tokens)
    order = np.argsort(grams)
    grams = grams[order]
    opens = np.append(True, grams[1:] != grams[:-1])
    del grams
    first = order[opens]  # one place of each distinct n-gram
    own = np.empty(len(order), np.int32)
    own[order] = np.cumsum(opens, dtype=np.int32) - 1
    del order, opens
    counts = np.concatenate([expand(answer) for answer in answers]).astype(float)
    # number the words and the pairs, each from 0
    is_pair = (first >= len(tokens)) & (first < len(tokens) + len(pairs))
    is_word = first < len(tokens)
    number = (np.where(is_word, np.cumsum(is_word), np.cumsum(is_pair)) - 1).astype(np.int32)
    words = int(is_word.sum())
    word = number[own[:len(tokens)]].astype(np.int64)
    pair = np.full(len(tokens), -1)
    pair[pairs] = number[own[len(tokens):len(tokens) + len(pairs)]]
    del own

    word_counts, pair_counts = counts[is_word], counts[is_pair]
    chance = np.maximum(np.where(word_counts > 0, (word_counts - discount) / max(total, 1), unseen), 1e-300)
    at = pairs[first[is_pair] - len(tokens)]  # where each pair ends, for one of its places
    before, last = word[at - 1], word[at]
    pair_chance = (pair_counts + PAIR_PRIOR * chance[last]) / (word_counts[before] + PAIR_PRIOR)
    end = trigrams[first[~is_word & ~is_pair] - len(tokens) - len(pairs)]
    context, tail = pair[end - 1], pair[end]
    trigram_counts = counts[~is_word & ~is_pair]
    trigram_chance = (trigram_counts + TRIGRAM_PRIOR * pair_chance[tail]) / (pair_counts[context] + TRIGRAM_PRIOR)

    word_state, pair_state = 1, 1 + words  # the first state of each kind
    arcs = np.concatenate([np.arange(words), (word_state + before) * words + last,
                           (pair_state + context) * words + word[end]])
    seen = np.flatnonzero(np.concatenate([word_counts, pair_counts, trigram_counts]) > 0)
    seen = seen[np.argsort(arcs[seen])]
    targets = np.concatenate([word_state + np.arange(words), pair_state + np.arange(len(last)), pair_state + tail])
    automaton = BackoffAutomaton(
        words, arcs[seen], np.log10(np.concatenate([chance, pair_chance, trigram_chance])[seen]), targets[seen],
        failures=np.concatenate([[ROOT], np.full(words, ROOT), word_state + last]),
        penalties=np.log10(np.concatenate([[1.0], PAIR_PRIOR / (word_counts + PAIR_PRIOR),
                                           TRIGRAM_PRIOR / (pair_counts + TRIGRAM_PRIOR)])),
        unseen=float(np.log10(max(unseen, 1e-300))))
    known_pair = (pair >= 0) & (np.append(pair_counts, 0)[pair] > 0)
    contexts = np.where(known_pair, pair_state + pair, np.where(word_counts[word] > 0, word_state + word, ROOT))
    return automaton, word, word_counts[word], contexts


def score_texts(docs: DataFrame, folds: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the texts outside fold 0 of ``folds`` and score all texts.

    Returns the key, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word counts with a pseudo-count) and ``score`` (the trigram model), both as
    log10 probabilities.  All unseen words together count as one more word of
    the vocabulary.  A null text is empty: its only token is the end.  Repeated
    rows are scored and learned as often as they occur.
    """
    packs = pack_texts(docs, key, text)
    counted = count_n_grams(packs, folds)
    n, distinct, once, twice = (int(x or 0) for x in counted.where("pack IS NULL").agg(
        *(F.sum(F.get("statistics", F.lit(i))) for i in range(4))).first())
    discount = once / (once + 2 * twice) if once else 0.5
    unseen = max(discount * distinct, 0.5) / max(n, 1)  # mass that discounting frees for unseen words

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack, = open_packs(batch.slice(row, 1))
                answers = [a["payload"] for a in sorted(batch.column(6)[row].as_py(), key=lambda a: a["bucket"])]
                tokens, sizes = tokens_of(pack)
                automaton, words, c, contexts = build_automaton(tokens, answers, discount, unseen, n)
                base = np.log10((c + PSEUDO_COUNT) / (n + PSEUDO_COUNT * (distinct + 1)))
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array(pack.keys, pa.int64()), pa.array(fold_of(pack.keys, folds) == 0), pa.array(sizes),
                    pa.array(np.add.reduceat((c > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(sizes), n)), pa.array(np.add.reduceat(base, starts)),
                    pa.array(automaton.walk(words, sizes, contexts))], names=names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return with_answers(packs, counted.where("pack IS NOT NULL")).select(
        *PACK_COLUMNS, "answers").mapInArrow(
        score, f"{key} bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document under the trigram model; a tenth of the ids is held out."""
    return score_texts(read_table(spark, tables_dir, "documents"))
