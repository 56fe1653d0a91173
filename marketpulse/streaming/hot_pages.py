"""The hot-pages job as a stream: arrival-order watermark, lateness, late side output, revisions.

Lines arrive in offset order.  Each micro-batch:

1. parses its lines and gives every request the watermark it arrived
   under: the largest time among all earlier lines (the high-water mark
   carried from previous batches, or an earlier offset in this batch), less
   the delay;
2. writes requests too late for every window holding them to ``late``;
3. adds the batch's per-(window, URL) counts to the stored counts;
4. re-ranks every window whose counts changed and writes those rankings to
   ``rankings`` under the batch id, so a window is re-issued each time late
   rows within the lateness change it.

State is read only from earlier batch ids, so a replayed batch rewrites the
same folders with the same rows.  The latest ranking per window equals the
batch job ``plans.pages.hot_pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import duration_micros, micros
from ..operators.ordered import number_bucket, running_max_before
from ..operators.ranking import top_n
from ..operators.windows import window_end_range_counts
from ..plans.pages import OFFSET_BUCKET, counted_window_range
from ..sources.access_log import ingest_access_log, only_pages
from .io import KeyedTable, start


def hot_pages_query(lines: DataFrame, folder: str, checkpoint: str, n: int = 3, size: str = "5 minutes",
                    slide: str = "5 seconds", lateness: str = "1 minute", delay: str = "1 second",
                    available_now: bool = False) -> StreamingQuery:
    """Start the stream over ``offset, line`` rows of an access log."""
    marks = KeyedTable(f"{folder}/_high_water", ["scope"])
    counts = KeyedTable(f"{folder}/_counts", ["window_end", "url"])
    rankings = KeyedTable(f"{folder}/rankings", ["window_end"])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = ingest_access_log(batch)[0].withColumn("_ts_us", micros(F.col("ts")))
        prior = None
        if marks.exists(spark) and batch_id > 0:
            row = marks.read(spark, before=batch_id).first()
            prior = None if row is None else row["max_us"]
        d = running_max_before(parsed, "_ts_us", ["offset"], number_bucket("offset", OFFSET_BUCKET), out="_prior_us")
        high = F.greatest(F.col("_prior_us"), F.lit(prior).cast("bigint")) if prior is not None else F.col("_prior_us")
        d = d.withColumn("wm_us", high - F.lit(duration_micros(delay)))
        first, last = counted_window_range(size, slide, lateness)
        rows = only_pages(d).withColumn("_first", first).withColumn("_last", last).cache()
        rows.where(F.col("_first") > F.col("_last")).select("offset", "client", "user_id", "ts", "method", "url") \
            .write.mode("overwrite").parquet(f"{folder}/late/batch={batch_id}")
        added = window_end_range_counts(rows.select("url", "_first", "_last"), slide, ["url"], "_first", "_last")
        if counts.exists(spark) and batch_id > 0:
            stored = counts.read(spark, before=batch_id)
            merged = added.join(stored.withColumnRenamed("cnt", "_old"), ["window_end", "url"], "left") \
                .select("window_end", "url", (F.col("cnt") + F.coalesce(F.col("_old"), F.lit(0))).alias("cnt"))
            touched = merged.select("window_end").distinct()
            every = stored.join(touched, "window_end", "left_semi").join(merged, ["window_end", "url"], "left_anti") \
                .unionByName(merged)
        else:
            merged, every = added, added
        counts.write_batch(merged, batch_id)
        ranked = top_n(every, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
        issue = ranked.groupBy("window_end").agg(
            F.array_sort(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), "url", "cnt"))).alias("ranking"))
        rankings.write_batch(issue, batch_id)
        top = parsed.agg(F.max("_ts_us").alias("m")).first()["m"]
        best = top if prior is None else (prior if top is None else max(prior, top))
        marks.write_batch(spark.createDataFrame([("all", best)], "scope string, max_us bigint"), batch_id)
        rows.unpersist()

    return start(lines.select("offset", "line"), checkpoint, batch=process, available_now=available_now)


def current_rankings(spark, folder: str) -> DataFrame:
    """The latest issue of every window: ``window_end, rank, url, cnt``."""
    latest = KeyedTable(f"{folder}/rankings", ["window_end"]).read(spark)
    return latest.select("window_end", F.explode("ranking").alias("r")).select(
        "window_end", "r.rank", "r.url", "r.cnt")


def issued_rankings(spark, folder: str) -> DataFrame:
    """Every issue of every window with the batch that issued it: ``batch, window_end, rank, url, cnt``."""
    issued = spark.read.parquet(f"{folder}/rankings")
    return issued.select("batch", "window_end", F.explode("ranking").alias("r")).select(
        "batch", "window_end", "r.rank", "r.url", "r.cnt")
