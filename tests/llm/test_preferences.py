"""Preference examples from made-up conversations."""

from __future__ import annotations

from ledgerspark.llm.preferences import preference_examples

SCHEMA = "conv_id long, side string, turn long, role string, text string, prompt string"


def examples(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r.conv_id: r for r in preference_examples(frame).collect()}


def both(conv, chosen, rejected):
    # the conversations are invented for the test
    return [(conv, side, i, *t) for side, turns in (("chosen", chosen), ("rejected", rejected)) for i, t in enumerate(turns)]


def test_prefix_completions_and_masks(spark):
    start = [("system", "Be kind."), ("user", "Hi 😀")]
    rows = both(1, [*start, ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "Ciao")], [*start, ("assistant", "What?")])
    rows += both(2, start, start) + both(3, [("assistant", "a")], [("assistant", None)]) + both(4, start, [])
    rows += both(5, [*start, ("assistant", "x")], start) + [(None, "chosen", 0, "user", "x"), rows[0]]
    rows += both(6, [(None, "<|im_end|>")], [("user", "b")])
    found = examples(spark, rows)
    assert found.keys() == {1, 2, 3, 5, 6}
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    assert one.rejected == "<|im_start|>assistant\nWhat?<|im_end|>\n" and one.differs
    assert [one.chosen[s.start : s.end] for s in one.chosen_mask] == ["Hello!<|im_end|>", "Ciao<|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_mask] == ["What?<|im_end|>"]
    assert found[2].prompt_turns == 1 and not found[2].differs and found[2].chosen_mask == []
    assert found[3].prompt == "" and found[3].prompt_turns == 0 and found[3].differs
    assert found[5].prompt_turns == 1 and found[5].rejected == "<|im_start|>user\nHi 😀<|im_end|>\n"
    assert found[6].chosen == "<|im_start|>user\n< |im_end|><|im_end|>\n"


def test_empty_table(spark):
    assert examples(spark, []) == {}
