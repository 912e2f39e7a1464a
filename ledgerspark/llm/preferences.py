"""Training examples from pairs of a preferred and a rejected conversation.

The turns that both share from the start become the prompt, rendered once; what
follows becomes two completions with masks that select the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{END}\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column) -> Column:
    """(start, end) of the assistant's text with its end mark, in code points of the completion."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        after = state["at"] + F.length(_rendered(turn))
        begin = after - F.length(turn["text"]) - len(END) - 1
        span = F.array(F.struct(begin.alias("start"), (after - 1).alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(after.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row for each conversation that has a chosen and a rejected side.

    `turns` has conv_id, side ("chosen" or "rejected"), turn, role and text. Returns
    conv_id, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask and differs.
    The prompt is the longest common prefix of turns that leaves each side at least its
    last one; differs is false where both completions are equal and so prefer nothing.

    A null role counts as "user" and a null text as empty. Marks of the format inside a text
    are broken up by a space, so no text can open or close a turn. Turns sort by turn, then
    role and text; repeated rows count once. Rows without conv_id and conversations with
    one side only give no example. A conversation is rendered whole and must fit in a task.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), text.alias("text"))
    side = lambda name: F.transform(
        F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
    ).alias(name)
    pairs = turns.where("conv_id is not null").groupBy("conv_id").agg(side("chosen"), side("rejected"))
    pairs = pairs.where((F.size("chosen") > 0) & (F.size("rejected") > 0))

    most = F.least(F.size("chosen"), F.size("rejected")) - 1
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, False).cast("int") - 1
    prefix = F.least(most, F.when(first_difference >= 0, first_difference).otherwise(most))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return (
        pairs.withColumn("prompt_turns", prefix)
        .withColumn("prompt", _render(F.slice("chosen", 1, F.col("prompt_turns"))))
        .withColumns({"chosen": rest("chosen"), "rejected": rest("rejected")})
        .select(
            "conv_id",
            "prompt_turns",
            "prompt",
            _render(F.col("chosen")).alias("chosen"),
            _render(F.col("rejected")).alias("rejected"),
            _mask(F.col("chosen")).alias("chosen_mask"),
            _mask(F.col("rejected")).alias("rejected_mask"),
            (F.col("chosen") != F.col("rejected")).alias("differs"),
        )
    )
