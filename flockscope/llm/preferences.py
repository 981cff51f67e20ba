"""Render pairs of conversations for preference training.

A pair is a preferred and a rejected conversation that begin alike. Their longest
common prefix of turns becomes the prompt, rendered once; what follows in each
becomes a completion, with the character spans that the assistant wrote. Only
these should count in a training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


def preference_examples(turns: DataFrame, pair: str, chosen: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per pair that has turns on both sides.

    ``turns`` holds one turn per row; the boolean column ``chosen`` tells the preferred
    conversation from the rejected one. Columns: ``pair``, ``prompt_turns``, ``prompt``, and for either side
    its ``completion`` and ``mask``, an array of ``(start, end)`` in characters of the completion, end
    exclusive. ``informative`` is false if either side has no assistant turn after the prompt.

    Rows with a null pair, side or turn number belong to no conversation and are left out. Exactly repeated
    turns count once; other turns with the same number follow each other by role and text. A null role
    reads ``unknown``, a null text is empty. Other columns are ignored.
    """
    clean = turns.select(
        F.col(pair).alias("pair"),
        F.col(chosen).alias("chosen"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("unknown")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
        ).alias("said"),
    ).where(F.col("pair").isNotNull() & F.col("chosen").isNotNull() & F.col("said.turn").isNotNull())
    side = lambda flag: F.sort_array(F.collect_set(F.when(F.col("chosen") == flag, F.col("said"))))
    both = clean.groupBy("pair").agg(side(True).alias("a"), side(False).alias("b")).where("size(a) > 0 AND size(b) > 0")

    same = lambda c: F.transform(F.col(c), lambda t: F.struct(t["role"], t["text"]))
    differ = F.expr("array_position(zip_with(said_a, said_b, (x, y) -> NOT (x <=> y)), true)")
    shared = F.when(differ > 0, differ - 1).otherwise(F.least(F.size("a"), F.size("b"))).cast("int")
    cut = both.withColumns({"said_a": same("a"), "said_b": same("b")}).withColumn("prompt_turns", shared)
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    return cut.select(
        F.col("pair").alias(pair),
        "prompt_turns",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("prompt_turns")), _rendered), "").alias("prompt"),
        F.array_join(F.transform(rest("a"), _rendered), "").alias("chosen_completion"),
        _mask(rest("a")).alias("chosen_mask"),
        F.array_join(F.transform(rest("b"), _rendered), "").alias("rejected_completion"),
        _mask(rest("b")).alias("rejected_mask"),
        (F.exists(rest("a"), _by_assistant) & F.exists(rest("b"), _by_assistant)).alias("informative"),
    )


def _header(said: Column) -> Column:
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), said["role"], F.lit(after))


def _rendered(said: Column) -> Column:
    return F.concat(_header(said), said["text"], F.lit(CLOSE))


def _by_assistant(said: Column) -> Column:
    return said["role"] == "assistant"


def _mask(turns: Column) -> Column:
    """Where the assistant's words, with their closing mark, stand in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, said: Column) -> Column:
        first = done["at"] + F.length(_header(said))
        end = done["at"] + F.length(_rendered(said))
        span = F.array(F.struct(first.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(_by_assistant(said), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])
