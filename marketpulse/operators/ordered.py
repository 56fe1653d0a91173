"""Order-dependent scans that stay parallel when one key holds most rows.

A window function partitioned only by a key sends every row of that key to
one task.  These helpers split each key into order-consistent buckets (time
or offset ranges), compute within each (key, bucket), and carry values
across bucket borders through a small per-bucket table whose size is bounded
by the number of buckets, not by the number of rows.  The join back is
keyed by (key, bucket), the partitioning the windowed rows already have, so
the large side is not shuffled again; the per-bucket table is a second,
partially aggregated read of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _attach(df: DataFrame, table: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Left-join a per-(key, bucket) table back onto the rows."""
    extra = [c for c in table.columns if c not in (*keys, BUCKET)]
    right = table.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(BUCKET).alias("_r_b"), *extra)
    conds = [df[k].eqNullSafe(right[f"_r_{k}"]) if null_safe else df[k] == right[f"_r_{k}"] for k in keys]
    conds.append(df[BUCKET] == right["_r_b"])
    return df.join(right, conds, "left").drop(*[f"_r_{k}" for k in keys], "_r_b")


def running_sum(df: DataFrame, value: str, order: Sequence[str], bucket: Column,
                keys: Sequence[str] = (), out: str = "running", null_safe: bool = False) -> DataFrame:
    """Inclusive running sum of ``value`` per ``keys`` in ``order`` (a unique order).

    ``bucket`` must not decrease along ``order``.  Per (key, bucket) totals
    are prefix-summed in a small table and added to the in-bucket running sum.
    """
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = d.withColumn("_in", F.sum(value).over(w))
    totals = inner.groupBy(*keys, BUCKET).agg(F.sum(value).alias("_t"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, F.sum("_t").over(wb).alias("_off"))
    joined = _attach(inner, offsets, keys, null_safe)
    zero = F.lit(0).cast(inner.schema["_in"].dataType)
    return joined.withColumn(out, F.col("_in") + F.coalesce(F.col("_off"), zero)).drop("_in", "_off", BUCKET)


def running_max_before(df: DataFrame, value: str, order: Sequence[str], bucket: Column,
                       keys: Sequence[str] = (), out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order``; null for the first row."""
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("_in", F.max(value).over(w))
    maxima = inner.groupBy(*keys, BUCKET).agg(F.max(value).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(*keys, BUCKET, F.max("_m").over(wb).alias("_off"))
    joined = _attach(inner, offsets, keys, False)
    return joined.withColumn(out, F.greatest(F.col("_in"), F.col("_off"))).drop("_in", "_off", BUCKET)


def _payload(order: Sequence[str], payload: Sequence[str], when: Column | None) -> Column:
    value = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    return value if when is None else F.when(when, value)


def following_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    payload: Sequence[str], out: str, when: Column | None = None,
                    inclusive: bool = False) -> DataFrame:
    """Struct of the first later row of the same keys (optionally one matching ``when``).

    The struct holds the order columns, then ``payload``; it is null when no
    such row exists.  With ``inclusive`` the row itself is a candidate.
    """
    d = df.withColumn("_v", _payload(order, payload, when)).withColumn(BUCKET, bucket)
    start = 0 if inclusive else 1
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(start, Window.unboundedFollowing)
    inner = d.withColumn("_in", F.first("_v", ignorenulls=True).over(w))
    firsts = inner.groupBy(*keys, BUCKET).agg(F.min("_v").alias("_f"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
    later = firsts.select(*keys, BUCKET, F.first("_f", ignorenulls=True).over(wb).alias("_later"))
    joined = _attach(inner, later, keys, False)
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_later"))).drop("_in", "_later", "_v", BUCKET)


def preceding_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   payload: Sequence[str], out: str, when: Column | None = None,
                   inclusive: bool = False) -> DataFrame:
    """Struct of the last earlier row of the same keys (optionally one matching ``when``)."""
    d = df.withColumn("_v", _payload(order, payload, when)).withColumn(BUCKET, bucket)
    end = 0 if inclusive else -1
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = d.withColumn("_in", F.last("_v", ignorenulls=True).over(w))
    lasts = inner.groupBy(*keys, BUCKET).agg(F.max("_v").alias("_l"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lasts.select(*keys, BUCKET, F.last("_l", ignorenulls=True).over(wb).alias("_earlier"))
    joined = _attach(inner, earlier, keys, False)
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_earlier"))).drop("_in", "_earlier", "_v", BUCKET)


def time_bucket(ts: str, seconds: int) -> Column:
    """Order-consistent bucket of a timestamp column: whole ``seconds``-long spans."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def number_bucket(col: str, width: int) -> Column:
    """Order-consistent bucket of an integer column: ``floor(col / width)``."""
    return F.floor(F.col(col) / F.lit(width))
