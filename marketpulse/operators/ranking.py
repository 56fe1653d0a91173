"""Top-N per group and ranking change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which keeps at
    most ``n`` rows per group in every partition before the shuffle, so a
    group with millions of candidates moves only ``n`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranking_changes(ranking: DataFrame, step_us: int, group: str, values: Sequence[str]) -> DataFrame:
    """Rows entering and leaving a ranking between consecutive group values.

    ``ranking`` has one row per (group, rank); ``group`` is a timestamp that
    advances by ``step_us``.  A row of R(w) missing from R(w - step) is an add;
    a row of R(w - step) missing from R(w) is a removal, reported at ``w``.
    The step after the last ranking removes everything.  Both sides are keyed
    by (group, *values), so this is one shuffle join per direction.
    """
    cur = ranking.select(F.col(group).alias("_g"), *values)
    prev = ranking.select(F.timestamp_micros(F.unix_micros(F.col(group)) + F.lit(step_us)).alias("_g"), *values)
    keys = ["_g", *values]
    adds = cur.join(prev, keys, "left_anti").withColumn("is_add", F.lit(True))
    removes = prev.join(cur, keys, "left_anti").withColumn("is_add", F.lit(False))
    return adds.unionByName(removes).withColumnRenamed("_g", group)
