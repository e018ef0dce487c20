"""Chat pairs for preference training: one prompt and two completions.

The turns that the chosen and the rejected conversation share from their start
are rendered once as the prompt. What follows is rendered for each side, with
the spans that a loss should cover: the assistant's words, not the user's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int>>"


def collect_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, an array of role and text in order.

    Turns of one number follow each other by role and text; repeated rows
    count once. Rows without conv_id belong to no conversation.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.array_sort(F.collect_set(turn))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.role, t.text)).alias("turns"))


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"))


def _body(text: Column) -> Column:
    return F.concat(F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """The text of turns: a header with the role, the words, and an end mark; a missing role is the user's."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t.role), _body(t.text))), "")


def trained_spans(turns: Column) -> Column:
    """Start and end in the rendered text of each assistant turn's words with their end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state.at + F.length(_head(turn.role))
        end = begin + F.length(_body(turn.text))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.role == "assistant", F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state.spans)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format pairs with the columns pair_id, chosen and rejected (arrays of role and text).

    Returns pair_id, prompt_turns, prompt, and for each side its completion and
    the trained spans in it. A side that ends within the common turns has an
    empty completion, as have both sides of equal conversations. A NULL
    conversation counts as one without turns.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("chosen"), F.coalesce("rejected", none).alias("rejected"))
    shortest = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shortest), F.slice("rejected", 1, shortest), lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, False)
    sides = sides.withColumn("common", F.when(first_other > 0, first_other - 1).otherwise(shortest).cast("int"))
    tails = {side: F.slice(side, F.col("common") + 1, F.size(side)) for side in ("chosen", "rejected")}
    return sides.select(
        "pair_id", F.col("common").alias("prompt_turns"), render(F.slice("chosen", 1, F.col("common"))).alias("prompt"),
        *(column for side, turns in tails.items() for column in (
            render(turns).alias(f"{side}_completion"), trained_spans(turns).alias(f"{side}_trained"))))
