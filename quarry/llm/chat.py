"""Rendering logged conversations without the snapshots that lead up to them.

Chat logs often store a conversation again after each turn. Every prefix of a
conversation gets a digest that rolls on from turn to turn; a conversation whose
own digest is that of a shorter part of another one is a snapshot and goes. Of
equal conversations, the one with the smallest id stays.

Conversations may have any length: positions and digests are worked out in
stretches of turns and then joined up, and the rendering has a row for every
``PART`` turns. Turns are ordered by number, role and text (nulls first), and
exact copies of a row count once. Null roles and texts are empty; rows without a
conversation id belong to none and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.series import positions

#: Turns in one row of the rendering.
PART = 1000
DIGEST = ["size", "first_half", "second_half"]


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, pos, role, text, first_half, second_half): each turn with the digest of all turns up to it."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).filter("conv_id IS NOT NULL").distinct()
    placed = positions(rows, ["conv_id"], ["turn", "role", "text"], F.floor(F.coalesce("turn", F.lit(-1)) / PART))
    hashed = placed.select("conv_id", "pos", "role", "text", F.floor(F.col("pos") / PART).alias("part"),
                           F.xxhash64("pos", "role", "text").alias("a"), F.xxhash64("text", "role", "pos").alias("b"))
    running = Window.partitionBy("conv_id", "part").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
             .select("conv_id", "part", *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab")))
    return (hashed.withColumns({f"in_{x}": F.bit_xor(x).over(running) for x in "ab"}).join(parts, ["conv_id", "part"])
            .select("conv_id", "pos", "part", "role", "text", F.col("in_a").bitwiseXOR(F.col("before_a")).alias("first_half"),
                    F.col("in_b").bitwiseXOR(F.col("before_b")).alias("second_half")))


def maximal(found: DataFrame) -> DataFrame:
    """(conv_id, size, copies) of the conversations that no longer one continues."""
    sizes = found.groupBy("conv_id").agg((F.max("pos") + 1).alias("size"))
    marked = found.select("conv_id", "pos", "first_half", "second_half").join(sizes, "conv_id")
    whole = (marked.filter(F.col("pos") + 1 == F.col("size")).groupBy(*DIGEST)
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    begun = (marked.filter(F.col("pos") + 1 < F.col("size"))
             .select((F.col("pos") + 1).alias("size"), "first_half", "second_half").distinct())
    return whole.join(begun, DIGEST, "left_anti").select("conv_id", "size", "copies")


def render(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns, copies, text) of every maximal conversation, in ChatML.

    ``turns`` counts the whole conversation and ``copies`` the equal ones that it stands for.
    """
    found = prefixes(turns)
    line = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"), F.col("text"), F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_list(F.struct("pos", line.alias("line"))))  # at most PART
    return (found.join(maximal(found), "conv_id").groupBy("conv_id", "part", F.col("size").alias("turns"), "copies")
            .agg(F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("text")))
