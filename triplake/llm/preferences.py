"""Format preference pairs: a shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
"""Marks around each turn; the role stands on the line of the first."""


def rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE))


def answer_spans(turns: Column) -> Column:
    """Where the assistant's words and their closing mark lie in the rendered turns, as [start, end) characters."""
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans"))

    def add(seen: Column, turn: Column) -> Column:
        end = seen["at"] + F.length(rendered(turn))
        body = seen["at"] + F.length(turn["role"]) + len(OPEN) + 1
        own = F.when(turn["role"] == "assistant", F.array(F.struct(body.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.coalesce(own, start["spans"])).alias("spans"))

    return F.aggregate(turns, start, add, lambda seen: seen["spans"])


def conversation_turns(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; null roles and texts count as empty."""
    turn = F.struct(turns["turn"], F.coalesce(turns["role"], F.lit("")).alias("role"),
                    F.coalesce(turns["text"], F.lit("")).alias("text"))
    return turns.where(turns[key].isNotNull()).groupBy(turns[key].alias(key)).agg(
        F.sort_array(F.collect_list(turn)).alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair up chosen and rejected conversations and format them for preference training.

    Both inputs hold turns ``(key, turn, role, text)``; a conversation is one
    training example and fits in a row.  The longest prefix of turns that both
    share, by role and text, is rendered once as ``prompt``.  The other turns
    are ``chosen`` and ``rejected``, each with a mask: the character spans
    that the assistant wrote, which alone count for the loss.

    A conversation without a partner gives no row.  If both are equal, the
    completions are empty.  Repeated turns stay, ordered by turn, role, text.
    """
    pairs = conversation_turns(chosen, key, "good").join(conversation_turns(rejected, key, "bad"), key)
    same = F.aggregate(
        F.arrays_zip("good", "bad"), F.struct(F.lit(0).alias("n"), F.lit(True).alias("open")),
        lambda seen, both: F.struct(
            (seen["n"] + (seen["open"] & alike(both)).cast("int")).alias("n"), (seen["open"] & alike(both)).alias("open")),
        lambda seen: seen["n"])
    cut = pairs.withColumn("shared", same).select(
        key, F.slice("good", F.lit(1), F.col("shared")).alias("prompt_turns"),
        *(F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0))).alias(side)
          for side in ("good", "bad")))
    text = {name: F.array_join(F.transform(column, rendered), "") for name, column in
            (("prompt", "prompt_turns"), ("chosen", "good"), ("rejected", "bad"))}
    return cut.select(key, F.size("prompt_turns").alias("prompt_turns"), text["prompt"].alias("prompt"),
                      text["chosen"].alias("chosen"), answer_spans(F.col("good")).alias("chosen_mask"),
                      text["rejected"].alias("rejected"), answer_spans(F.col("bad")).alias("rejected_mask"))


def alike(both: Column) -> Column:
    """Whether two zipped turns have one role and text; a missing turn is like none."""
    return F.coalesce((both["good"]["role"] == both["bad"]["role"]) & (both["good"]["text"] == both["bad"]["text"]),
                      F.lit(False))
