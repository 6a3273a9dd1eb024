"""Preference pairs: shared prompt, completions and masks."""

from __future__ import annotations

from triplake.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, prompt string"


def test_pairs(spark):
    # Made-up chat turns.
    start = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi", "x")]
    good = [*start, (1, 2, "assistant", "Hello!", "x"), (1, 3, "user", "Bye", "x"), (1, 4, "assistant", "Bye.", "x"),
            (2, 0, "user", "same", "x"), (3, 0, "user", "alone", "x"), (4, 0, None, None, "x"), (4, 1, "assistant", "é", "x"),
            (None, 0, "user", "q", "x")]
    bad = [*start, (1, 2, "assistant", "Go away", "x"), (2, 0, "user", "same", "x"), (4, 0, None, "", "x"),
           (None, 0, "user", "q", "x")]
    rows = {r.conv_id: r for r in format_preferences(spark.createDataFrame(good[::-1], SCHEMA),
                                                     spark.createDataFrame(bad, SCHEMA)).collect()}
    assert rows.keys() == {1, 2, 4}
    one = rows[1]
    assert one.prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert one.rejected == "<|im_start|>assistant\nGo away<|im_end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_mask] == ["Hello!<|im_end|>\n", "Bye.<|im_end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_mask] == ["Go away<|im_end|>\n"]
    assert (rows[2].chosen, rows[2].rejected, rows[2].chosen_mask) == ("", "", [])
    assert rows[4].prompt_turns == 1 and rows[4].rejected == ""
    none = spark.createDataFrame([], SCHEMA)
    assert format_preferences(none, none).count() == 0
