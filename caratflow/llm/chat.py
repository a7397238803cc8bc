"""Dialogues of several parties, seen by each of them.

For every participant the dialogue is rendered once: that speaker's turns are the
assistant's, all others are users with a name, and a mask says which characters
the assistant wrote.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCENERY = ("system", "tool")  # speakers that nobody should learn to imitate


def rotate_perspectives(turns: DataFrame, part_turns: int = 500) -> DataFrame:
    """Render each dialogue of ``turns`` (conv_id, turn, role, text) for each of its speakers.

    Returns (conv_id, speaker, part, n_turns, text, learn).  ``learn`` lists the
    character ranges that ``speaker`` wrote, end marks included.  A turn reads
    ``<|im_start|>assistant``, ``<|im_start|>user name=...`` or the name of a
    scenery role, then a line break, the text and ``<|im_end|>``.

    Every ``part_turns`` turns, counted in their order, start a new part, so no row holds
    more than a part of a long dialogue.  Later parts begin with the system turns of the
    first one.  Turns without a number come first.  Equal rows count once, and turns with
    one number are ordered by role and text.  A null text is empty, a null role is ``unknown``,
    and rows without conv_id belong to no dialogue and are left out.  Marks that
    a text quotes are broken up.
    """
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias("text")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = said.withColumn("part", F.floor((F.row_number().over(in_order) - 1) / part_turns))
    speakers = said.filter(~F.col("role").isin(*SCENERY)).select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = said.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    opening = parts.filter("part = 0").select("conv_id", F.filter("turns", lambda t: t["role"] == "system").alias("opening"))
    parts = parts.join(opening, "conv_id").withColumn(
        "turns", F.when(F.col("part") > 0, F.concat("opening", "turns")).otherwise(F.col("turns")))
    written = F.transform("turns", _written)
    views = parts.join(speakers, "conv_id").withColumn("written", written)
    return views.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                        F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["body"])), "").alias("text"),
                        _learned().alias("learn"))


def _written(turn: Column) -> Column:
    own = turn["role"] == F.col("speaker")
    name = (F.when(own, "assistant").when(turn["role"].isin(*SCENERY), turn["role"])
            .otherwise(F.concat(F.lit("user name="), turn["role"])))
    return F.struct(F.concat(F.lit("<|im_start|>"), name, F.lit("\n")).alias("head"),
                    F.concat(turn["text"], F.lit("<|im_end|>\n")).alias("body"), own.alias("own"))


def _learned() -> Column:
    """Character ranges of the bodies that the speaker wrote."""
    spans = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state: Column, w: Column) -> Column:
        body = state["at"] + F.length(w["head"])
        end = body + F.length(w["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(w["own"], F.concat(state["spans"], span)).otherwise(state["spans"])
                        .cast(spans).alias("spans"))

    return F.aggregate("written", start, step, lambda state: state["spans"])
