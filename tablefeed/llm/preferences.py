"""Formats pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations start with are rendered once, as the prompt.
The rest of each becomes its completion, with a mask that says which characters
to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.common import unused

TURNS = "array<struct<role:string,text:string>>"
OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_RENDERED = "struct<text:string,mask:array<struct<start:int,end:int>>>"


def gather_turns(conversations: DataFrame, *keys: str) -> DataFrame:
    """One row per conversation with its ``turns`` in order, from ``turn, role, text`` rows.

    A turn without a role counts as the user's, one without text as empty.
    Repeated rows are one turn. Turns of the same number are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy(*keys).agg(turns.alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations start with."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(shorter).cast("int")


def rendered(turns: Column) -> Column:
    """The turns as one ``text``, and the ``mask`` of what the assistant wrote, as character ranges.

    A range holds the assistant's text and the mark that ends its turn.
    """

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(done["text"], F.lit(OPEN), turn["role"], F.lit(MIDDLE))
        whole = F.concat(head, turn["text"], F.lit(CLOSE))
        span = F.struct(F.length(head).alias("start"), (F.length(whole) - len("\n")).alias("end"))
        mask = F.when(turn["role"] == TRAINED_ROLE, F.concat(done["mask"], F.array(span))).otherwise(done["mask"])
        return F.struct(whole.alias("text"), mask.alias("mask")).cast(_RENDERED)

    return F.aggregate(turns, F.expr(f"cast(struct('' as text, array() as mask) as {_RENDERED})"), add)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Turn ``chosen`` and ``rejected`` turn lists into a prompt and two masked completions.

    Adds ``prompt`` and ``prompt_turns``, replaces ``chosen`` and ``rejected`` by
    their completions, and adds ``chosen_mask`` and ``rejected_mask``. ``usable``
    is false when a completion has nothing to train on, as with equal
    conversations or when one only continues the other. Null lists count as empty.
    """
    chosen, rejected, shared, left, right, start = unused(pairs, "c", "r", "shared", "left", "right", "start")
    turns = {c: F.coalesce(F.col(n).cast(TURNS), F.array().cast(TURNS)) for c, n in ((chosen, "chosen"), (rejected, "rejected"))}
    rows = pairs.withColumns(turns).withColumn(shared, common_turns(F.col(chosen), F.col(rejected)))

    def rest(side: str) -> Column:
        return rendered(F.slice(side, F.col(shared) + 1, F.size(side)))

    rows = rows.withColumns(
        {start: rendered(F.slice(chosen, 1, F.col(shared))), left: rest(chosen), right: rest(rejected)}
    )
    return rows.withColumns(
        {
            "prompt": F.col(f"{start}.text"),
            "prompt_turns": F.col(shared),
            "chosen": F.col(f"{left}.text"),
            "chosen_mask": F.col(f"{left}.mask"),
            "rejected": F.col(f"{right}.text"),
            "rejected_mask": F.col(f"{right}.mask"),
            "usable": (F.size(f"{left}.mask") > 0) & (F.size(f"{right}.mask") > 0),
        }
    ).drop(chosen, rejected, shared, left, right, start)
