"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.blocks import saved

LINKS_PER_TASK = 200_000


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``a`` and the smallest id ``b`` that links (a, b) lead to, for every id that is not itself the smallest.

    Each turn hangs the larger neighbours of an id, then the smaller ones, on the
    smallest neighbour; it ends when nothing moves, after about log(n) turns.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    # The number of links never grows, so a few tasks do where there are few links.
    tasks = 1 + state[0] // LINKS_PER_TASK
    links = links.coalesce(tasks)
    while True:
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
        larger = (around.join(least, F.col("a") == F.col("c")).where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        larger = saved(larger.coalesce(tasks))
        least = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), "m")
        smaller = larger.join(least, F.col("a") == F.col("c")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.union(least.select(F.col("c").alias("a"), F.col("m").alias("b"))).distinct().coalesce(tasks))
        before, state = state, _state(links)
        if state == before:
            return links
