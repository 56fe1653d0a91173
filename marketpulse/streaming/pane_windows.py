"""Wide sliding windows on a stream, from pane counts instead of per-window copies.

A one-day window sliding by five seconds holds every event in 17,280
windows; copying each event into each of them does not scale with the
event rate.  Here each micro-batch only counts its rows per key and
slide-sized pane and adds them to stored pane counts.  The watermark is the
largest event time seen, less the allowed delay, carried between batches;
a row is dropped as late only when every window holding it has been emitted.  Windows whose
end the watermark passed in this batch are then emitted once, each computed
from the stored panes of its own span by the +count/-count running sum of
``operators.windows``.  State is read only from earlier batch ids, so a
replayed batch rewrites its folders with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import duration_micros, from_micros, micros
from ..operators.windows import range_delta_counts, window_ratio
from .io import KeyedTable, start


def pane_window_query(rows: DataFrame, keys: Sequence[str], sink: str, state: str, checkpoint: str,
                      size: str, slide: str, delay: str = "0 seconds", with_start: bool = False,
                      available_now: bool = False) -> StreamingQuery:
    """Start the query over ``*keys, ts`` rows; windows go to ``sink/batch=<id>``."""
    keys = list(keys)
    k, slide_us, delay_us = window_ratio(size, slide), duration_micros(slide), duration_micros(delay)
    marks = KeyedTable(f"{state}/high_water", ["scope"])
    panes_path = f"{state}/panes"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        if marks.exists(spark) and batch_id > 0:
            row = marks.read(spark, before=batch_id).first()
            prior = None if row is None else row["max_us"]
        wm_prev = None if prior is None else prior - delay_us
        ts_us = micros(F.col("ts"))
        e_lo = None if wm_prev is None else wm_prev // slide_us + 1  # first window end not emitted yet
        fresh = batch if e_lo is None else batch.where(F.floor(ts_us / F.lit(slide_us)) + k >= F.lit(e_lo))
        fresh = fresh.select(*keys, F.floor(ts_us / F.lit(slide_us)).alias("_p"), ts_us.alias("_us")).cache()
        fresh.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_c")) \
            .write.mode("overwrite").parquet(f"{panes_path}/batch={batch_id}")
        top = fresh.agg(F.max("_us").alias("m")).first()["m"]
        fresh.unpersist()
        high = prior if top is None else (top if prior is None else max(prior, top))
        marks.write_batch(spark.createDataFrame([("all", high)], "scope string, max_us bigint"), batch_id)
        if high is None:
            return
        wm = high - delay_us
        e_hi = wm // slide_us                       # window ends E = e * slide with E <= wm
        if e_lo is not None and e_lo > e_hi:
            return
        stored = spark.read.parquet(panes_path).where(F.col("batch") <= batch_id).where(F.col("_p") <= e_hi - 1)
        if e_lo is not None:
            stored = stored.where(F.col("_p") >= e_lo - k)
        panes = stored.groupBy(*keys, "_p").agg(F.sum("_c").alias("_c"))
        lo = F.col("_p") + 1 if e_lo is None else F.greatest(F.col("_p") + 1, F.lit(e_lo))
        spans = panes.select(*keys, lo.alias("_lo"), F.least(F.col("_p") + k, F.lit(e_hi)).alias("_hi"), "_c") \
            .where(F.col("_lo") <= F.col("_hi"))
        counted = range_delta_counts(spans, keys, "cnt")
        cols = [from_micros((F.col("_e") - k) * slide_us).alias("window_start")] if with_start else []
        out = counted.select(*cols, from_micros(F.col("_e") * slide_us).alias("window_end"), *keys,
                             F.col("cnt").cast("bigint").alias("cnt"))
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return start(rows.select(*keys, "ts"), checkpoint, batch=process, available_now=available_now)
