"""Chat rendering after collapsing conversations that were logged again as they grew.

A log that stores a conversation at every turn holds each of its beginnings.  Every
turn gets a rolling hash of the conversation so far; a conversation whose final hash
appears inside a longer one is such a beginning and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.blocks import read_table

_SPAN = 256


def _turn_hash(seed: int):
    return F.xxhash64(F.lit(seed), "turn", "role", "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, turn, and the hashes a and b of all turns up to this one.

    Running hashes are made per span of turns and joined with the spans before, so
    that a conversation of any length is spread over many tasks.
    """
    tagged = turns.select("conv_id", "turn", F.floor(F.col("turn") / _SPAN).alias("span"),
                          _turn_hash(1).alias("a"), _turn_hash(2).alias("b"))
    spans = tagged.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("conv_id", "span", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "span").orderBy("turn")
    running = tagged.select("conv_id", "span", "turn", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"])
    return running.join(carried, ["conv_id", "span"]).select(
        "conv_id", "turn", *[F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are not the beginning of another one.

    Expects conv_id, turn, role and text; other columns are left out.  Repeated rows
    count once, null roles and texts are empty, and rows with a null conv_id or turn
    are left out.  Of equal conversations the one with the smallest conv_id stays.
    """
    turns = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
             .dropna(subset=["conv_id", "turn"]).distinct())
    whole = turns.groupBy("conv_id").agg(F.bit_xor(_turn_hash(1)).alias("a"), F.bit_xor(_turn_hash(2)).alias("b"),
                                         F.max("turn").alias("last"))
    first = whole.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    ends = whole.select("conv_id", "last")
    inner = (prefix_hashes(turns).join(ends, "conv_id").where(F.col("turn") < F.col("last")).select("a", "b").distinct())
    return turns.join(first.join(inner, ["a", "b"], "left_anti").select("conv_id"), "conv_id", "left_semi")


def render_chats(turns: DataFrame, part_turns: int = _SPAN) -> DataFrame:
    """Maximal conversations as marked-up text: conv_id, part, n_turns, text.

    A conversation is one row for every ``part_turns`` turn numbers; its parts in
    order, put together, are the whole.
    """
    turn = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    listed = F.sort_array(F.collect_list(F.struct("turn", turn.alias("text"))))
    return (maximal_conversations(turns)
            .groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part"))
            .agg(F.count("*").alias("n_turns"), F.array_join(listed["text"], "").alias("text")))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of ``conversations`` that no longer one contains, ready for training."""
    return render_chats(read_table(spark, data_dir, "conversations"))
