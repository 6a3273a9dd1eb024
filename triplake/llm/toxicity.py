"""Find toxic passages by maximum-scoring segments and score documents by them.

Each word is worth the logarithm of how much likelier it is in toxic than in
other text, with a Dirichlet prior that keeps rare words near zero; every other
word costs a little.  The passages of a text are its maximal-scoring segments,
found in one scan.  With likelihood ratios as scores, chance alone gives a text
of ``n`` words about ``rate * n * exp(-s)`` passages worth ``s`` or more (the
extreme-value law of such scans), where ``rate`` is the share of telling words
in toxic text.  A document's score sets its passages against that number and
the odds of toxic documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import fold, read_table, staged
from triplake.operators.joins import broadcast_if_small

TOKENS = re.compile(r"\w+")
STEM = 5
"""A word that was never seen counts as its first letters, so many, where those are telling."""

MAX_TRAINING_DOCUMENTS = 20_000
"""The word scores are learned from about this many labelled documents at most, picked by a hash of the id."""

PRIOR = 0.5
"""Occurrences that the prior adds to a word in either class."""

SIGNIFICANT = 3.5
"""Standard errors by which a word's score must exceed zero to count."""


@dataclass
class PassageModel:
    """Word scores; ``other`` is the cost of any other word, ``rate`` and ``odds`` as in the module text."""

    words: dict[str, float] = field(default_factory=dict)
    other: float = -1e-3
    rate: float = 1e-3
    odds: float = 1.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and each maximal-scoring segment as (first word, end, score).

        Only telling words can start or end a segment, so the scan looks at
        these and charges the words between them at once.
        """
        tokens = TOKENS.findall(text.lower())
        score = self.words.get
        hits = [(at, worth) for at, worth in enumerate(map(score, tokens)) if worth is not None]
        if len(hits) < len(tokens):
            hits += [(at, worth) for at, token in enumerate(tokens)
                     if len(token) > STEM and token not in self.words
                     and (worth := score(token[:STEM] + "*")) is not None]
            hits.sort()
        # segments as (start, end, total before, total after, nearest earlier one with a smaller total before);
        # a new one joins earlier ones that it can lift, and following these references keeps the scan linear
        found: list[tuple[int, int, float, float, int]] = []
        total, end = 0.0, 0
        for at, worth in hits:
            before = total + (at - end) * self.other
            total, end = before + worth, at + 1
            start, below = at, len(found) - 1
            while below >= 0:
                if found[below][2] >= before:
                    below = found[below][4]
                elif found[below][3] >= total:
                    break
                else:
                    start, _, before, _, earlier = found[below]
                    del found[below:]
                    below = earlier
            found.append((start, end, before, total, below))
        return len(tokens), [(start, end, after - before) for start, end, before, after, _ in found]

    def score(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """Probability that a text with these passages is toxic."""
        logit = self.other * n_words - math.log(self.odds)
        if segments:
            chance = math.log(self.rate * n_words * self.odds)
            above = [worth - chance for _, _, worth in segments]
            strong = sum(a for a in above if a > 0) or max(above)
            logit = min(strong, sum(worth for _, _, worth in segments) - math.log(self.odds))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def words_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and stem in batches of (text, toxic).

    Toxic text has a row for each word that comes before, as a checksum in
    ``context``.  Other text only counts its words, under a null context.
    """
    for batch in batches:
        seen: dict[tuple[str, int | None], list[int]] = {}
        for value, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = TOKENS.findall(value.lower())
            for before, word in zip(["", *words], words):
                context = zlib.crc32(before.encode()) if toxic else None
                seen.setdefault((word, context), [0, 0])[toxic] += 1
                if len(word) > STEM:
                    seen.setdefault((word[:STEM] + "*", context), [0, 0])[toxic] += 1
        if seen:
            columns = [*zip(*seen, strict=True), *zip(*seen.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["word", "context", "other", "toxic"])


def fit_passage_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "toxic", limit: int = MAX_TRAINING_DOCUMENTS) -> PassageModel:
    """Learn word scores from labelled documents.

    Uses about ``limit`` labelled documents at most.  Rows with a null text,
    key or label teach nothing.  In toxic text a word counts once for each word
    that it follows, so that copies and near copies of one text do not make all its words telling.  Without
    examples of both classes no word is telling and every score is low.
    """
    labels = labels.select(labels[key].alias("key"), labels[label].cast("boolean").alias("toxic")).dropna()
    n_docs = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(n_docs) < 2:
        return PassageModel(odds=1e3)
    share = min(1.0, limit / sum(n_docs.values()))
    picked = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text")).dropna()
    # the labels picked stay about as many for any input, so the texts need not move to meet them
    sample = texts.where(picked).join(broadcast_if_small(labels.where(picked)), "key").select("text", "toxic")
    pairs = (sample.mapInArrow(words_in_context, "word string, context long, other long, toxic long")
             .groupBy("word", "context").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    counts = staged(pairs.groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"),
                                              F.count_if(F.col("toxic") > 0).alias("contexts")), "word-counts")
    n_words = counts.where("word NOT LIKE '%*'").agg(F.sum("other"), F.sum("toxic")).first()
    if not n_words[0] or not n_words[1]:
        return PassageModel(odds=1e3)
    ratio = n_words[1] / n_words[0]
    found = {row["word"]: (row["other"], row["contexts"]) for row in  # one context is no evidence
             counts.where((F.col("contexts") > 1) & (F.col("contexts") > F.col("other") * ratio)).collect()}
    model = PassageModel(odds=n_docs[False] / n_docs[True])
    shares = [0.0, 0.0]
    for word, counts_by_class in found.items():
        other, toxic = (n + PRIOR for n in counts_by_class)
        worth = math.log(toxic / n_words[1]) - math.log(other / n_words[0])
        if worth > SIGNIFICANT * math.sqrt(1 / toxic + 1 / other):
            model.words[word] = worth
            if not word.endswith("*"):
                shares = [shares[0] + other / n_words[0], shares[1] + toxic / n_words[1]]
    if model.words:
        model.rate = max(shares[1], 1 / n_words[1])
        model.other = min(-1e-6, math.log(max(1e-6, 1 - shares[1])) - math.log(max(1e-6, 1 - shares[0])))
    return model


def score_toxicity(docs: DataFrame, model: PassageModel, key: str = "doc_id", text: str = "text",
                   carry: Sequence[str] = ()) -> DataFrame:
    """Score each text and list its toxic passages.

    Returns the key, ``score`` (0 to 1) and ``passages`` (array of first word,
    end word and score).  Null and empty texts have no passages and a low
    score.  Repeated rows are kept.  Columns named in ``carry`` follow unchanged,
    others are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            scores, passages = [], []
            for value in batch.column(1):
                n_words, segments = fitted.passages(value.as_py() or "")
                scores.append(fitted.score(n_words, segments))
                passages.append([{"first": a, "end": b, "worth": w} for a, b, w in segments])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(passages, kind), *batch.columns[2:]],
                                             names=[key, "score", "passages", *carry])

    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("worth", pa.float64())]))
    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in (key, *carry)]
    return docs.select(docs[key], docs[text], *(docs[name].alias(f"carried_{name}") for name in carry)).mapInArrow(
        scored, ", ".join([kinds[0], "score double", "passages array<struct<first: int, end: int, worth: double>>",
                           *kinds[1:]]))


def learned_model(spark: SparkSession, tables_dir: str) -> PassageModel:
    """The model from the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return fit_passage_model(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), learned_model(spark, tables_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("passages").cast("long").alias("n_passages"))
