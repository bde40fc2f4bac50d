"""Preference data: pairs of conversations as one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    """One turn as the model reads it."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")),
                    F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per rendered turn: pair_id, part, turn, role, content, trained, place.

    ``turns`` holds both conversations of each pair: pair_id, side ('chosen' or
    'rejected'), turn (a number from the start), role and text. The turns that both
    begin with are the ``part`` 'prompt' and come once; what follows is the part
    'chosen' or 'rejected'. Joined in order of turn and place, a prompt and a part make a training
    text. The loss counts only where ``trained`` is true: on the assistant's turns
    of a completion.

    If one conversation continues the other, or both are equal, the shorter has no
    completion. Null roles and texts are equal to each other and render as empty.
    A turn that comes repeatedly counts once. Different turns under one number all stay, in order of role
    and text, nulls first; ``place`` numbers them from 0.
    Rows without a pair, side or turn belong nowhere and are left out, as are other
    columns. An empty table gives no rows.

    Turns stay separate rows, so the length of a conversation is no matter for memory.
    """
    # Dealt out once; all grouping below happens within a pair's turn number.
    turns = turns.where("pair_id IS NOT NULL AND turn IS NOT NULL AND side IN ('chosen', 'rejected')").repartition(
        "pair_id", "turn").groupBy("pair_id", "turn", "side", "role", "text").agg(F.count("*"))
    place = F.row_number().over(Window.partitionBy("pair_id", "turn", "side").orderBy("role", "text")) - 1
    said = lambda side: F.min(F.when(F.col("side") == side, F.struct("role", "text"))).alias(side)
    turns = turns.withColumn("place", place).groupBy("pair_id", "turn", "place").agg(said("chosen"), said("rejected"))
    at = F.struct("turn", "place")
    parting = turns.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair_id").agg(F.min(at).alias("parting"))
    shared = F.col("parting").isNull() | (at < F.col("parting"))
    part = lambda name, side: F.struct(F.lit(name).alias("part"), F.col(side).alias("said"))
    return (
        turns.join(parting, "pair_id", "left")
        .select("pair_id", "turn", "place", F.explode(F.when(shared, F.array(part("prompt", "chosen"))).otherwise(
            F.array(part("chosen", "chosen"), part("rejected", "rejected")))).alias("row"))
        .where("row.said IS NOT NULL")
        .select("pair_id", "row.part", "turn", "row.said.role",
                render_turn(F.col("row.said.role"), F.col("row.said.text")).alias("content"),
                ((F.col("row.part") != "prompt") & F.col("row.said.role").eqNullSafe("assistant")).alias("trained"), "place"))
