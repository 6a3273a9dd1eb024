"""Turn raw documents into packed training sequences.

Five stages run one after the other: drop toxic documents, apply the quality
rules, keep one document of each near-duplicate group, cut out passages that
repeat across documents, and pack what is left into training sequences.  Each
stage's result is written as Parquet to the shared work folder and read again
by the next, so a lost executor or a rerun never goes back further than that.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read_table, staged, tokenizer_file
from triplake.llm.near_duplicates import group_near_duplicates
from triplake.llm.packing import pack
from triplake.llm.quality import apply_quality_rules
from triplake.llm.repeats import remove_repeats
from triplake.llm.toxicity import learned_model, score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ABOUT = ["lang", "source"]
TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``; null and empty texts stay, for the quality rules to judge."""
    scored = score_toxicity(docs, learned_model(spark, tables_dir), carry=["text", "lang", "source", "n_chars"])
    return scored.where(F.col("score") < TOXIC_FROM).select(*COLUMNS)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them; null texts go."""
    kept = apply_quality_rules(docs, carry=ABOUT).where("kept")
    return kept.withColumn("text", F.col("clean_text")).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id stay."""
    kept = group_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without passages of 100 bytes or more that repeat earlier text.

    A character that a cut splits goes as well.  A document that only repeats
    others is left with an empty text.
    """
    about = F.to_json(F.struct(*ABOUT))
    rest = F.from_json("note", "lang string, source string")
    return remove_repeats(docs, note=about).withColumn("rest", rest).select(
        "doc_id", whole_characters(F.col("kept")).alias("text"), "rest.lang", "rest.source").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def whole_characters(data):
    """UTF-8 bytes as text, without the bytes of broken characters."""
    return F.regexp_replace(F.decode(F.make_valid_utf8(data.cast("string")).cast("binary"), "UTF-8"), "�+", "")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in sequences of 2048 tokens, one row per piece."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
