"""Quality rules for documents, line by line first, in built-in functions only.

Lines that look like decoration, menus, shouting or standing boilerplate are
removed.  A document is rejected if it is too short, repeats itself too much,
or loses too much of its text with those lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import let, read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 5
"""A line with a larger share of symbol characters is decoration or a menu."""
MAX_SHOUT_PERCENT = 10
"""A line with more doubled exclamation or question marks per word is shouting."""
MAX_LOST_PERCENT = 30
"""A document that loses a larger share of its characters is rejected."""

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

BOILERPLATE = (r"(?i)^\s*(released|licensed|distributed) under\b|\ball rights reserved\b|^\s*(copyright|©|\(c\))"
               r"|\b(accept|use|uses) (all )?cookies\b|^\s*(terms of (use|service)|privacy policy)\s*$"
               r"|^\s*(share|tweet|print|login|log in|sign up|subscribe|read more|next page|home)\s*$")
"""Short standing lines: licence notices, cookie banners, menu entries."""


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the array.

    Windows are compared by a 64-bit hash: sorted, equal ones are neighbours.
    """
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at"))))

    def places(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))
                         | F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(at, start, lambda seen, i: F.struct(
            (i + 3).alias("end"), (seen["total"] + i + 3 - F.greatest(i, seen["end"])).alias("total")),
            lambda seen: seen["total"])

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(words, lambda w: let(windows(w), lambda s: covered(places(s)))))


def sound_line(line: Column) -> Column:
    """Whether a line passes the punctuation, menu and boilerplate rules."""
    size = F.length(line)
    symbols = size - F.length(F.regexp_replace(line, SYMBOLS, ""))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    return ((symbols * 100 <= size * MAX_SYMBOL_PERCENT)
            & (shouts * 100 <= F.regexp_count(line, F.lit(r"\s+")) * MAX_SHOUT_PERCENT + 100)
            & ~((size < 120) & line.rlike(BOILERPLATE)))


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Measure and clean each text and decide whether to keep the document.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too
    repetitive), ``clean_text`` (the lines that pass, blank lines included)
    and ``kept``.  A null text has no words and is rejected.  Repeated rows
    are judged alike.  Columns named in ``carry`` follow unchanged, others are
    not read.
    """
    rest = F.struct(*(docs[name] for name in carry)) if carry else F.lit(None)
    lines = docs.select(docs[key].alias(key), rest.alias("rest"), F.coalesce(docs[text], F.lit("")).alias("whole")).select(
        key, "rest", "whole", F.split("whole", "\n").alias("lines"),
        F.expr(f"split(btrim(whole, '{BLANKS}'), '[\\\\x20\\\\x09-\\\\x0D]+')").alias("words"))
    worded = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = lines.select(
        key, "rest", "whole",
        F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("whole") - F.length(F.regexp_replace("whole", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", sound_line), "\n").alias("clean_text"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
    lost = (F.length("whole") - F.length("clean_text")) * 100 > F.length("whole") * MAX_LOST_PERCENT
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).select(
        key, *MEASURES, "base_failed", "clean_text", "kept", *(F.col("rest")[name].alias(name) for name in carry))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents")).drop("clean_text")
