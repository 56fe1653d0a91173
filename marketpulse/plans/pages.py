"""Hot pages: requests per URL in five-minute windows sliding by five seconds.

The access log arrives out of order.  Its watermark trails the largest time
seen so far (in offset order, over every parsed line, before filtering) by
one second, and a window keeps accepting rows for one minute after the
watermark passes its end.  So each row counts in a contiguous run of its 60
windows: those whose end still lies within the lateness of the row's
watermark.  A row counting in none of them is a late side output.

The watermark is a running maximum over the whole log in offset order,
computed per offset range and carried across ranges through a small table
(``operators.ordered``), so it never runs in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import ranking_report
from ..functions.timecols import day_at, duration_micros, micros
from ..operators.ordered import number_bucket, running_max_before
from ..operators.ranking import top_n
from ..operators.windows import window_end_range_counts, window_ratio
from ..session import staged
from ..sources.access_log import only_pages, requests
from ..sources.tables import read_table

OFFSET_BUCKET = 1 << 22
ISSUE = pa.schema([("_e", pa.int64()), ("revision", pa.int32()), ("trigger_offset", pa.int64()), ("rank", pa.int32()),
                   ("url", pa.string()), ("cnt", pa.int64())])


def with_watermark(parsed: DataFrame, delay: str = "1 second", order: str = "offset",
                   bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Adds ``wm_us``: largest earlier event time in arrival order, less ``delay`` (null first)."""
    d = parsed.withColumn("_ts_us", micros(F.col("ts")))
    d = running_max_before(d, "_ts_us", [order], number_bucket(order, bucket_width), out="_prior")
    return d.withColumn("wm_us", F.col("_prior") - F.lit(duration_micros(delay))).drop("_ts_us", "_prior")


def counted_window_range(size: str, slide: str, lateness: str) -> tuple[Column, Column]:
    """First and last window-end index a row counts in, given its ``wm_us``.

    Window ends are multiples of ``slide``.  A row counts in window W unless
    ``W.end - 1 ms + lateness <= wm``.
    """
    slide_us, k = duration_micros(slide), window_ratio(size, slide)
    pane = F.floor(micros(F.col("ts")) / F.lit(slide_us))
    # Smallest end index e with e * slide - 1 ms + lateness > wm.
    limit = F.col("wm_us") - F.lit(duration_micros(lateness) - 1_000)
    lowest = F.floor(limit / F.lit(slide_us)) + 1
    first = F.when(F.col("wm_us").isNull(), pane + 1).otherwise(F.greatest(pane + 1, lowest))
    return first, pane + k


def counted_requests(requests_df: DataFrame, size: str = "5 minutes", slide: str = "5 seconds",
                     lateness: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Kept page requests with the range of window ends they count in (``_first``, ``_last``).

    ``requests_df`` holds every parsed request (``offset, client, user_id,
    ts, method, url``); the watermark is taken over all of them before the
    GET and static-file filters.
    """
    marked = only_pages(with_watermark(requests_df, delay))
    first, last = counted_window_range(size, slide, lateness)
    return marked.withColumn("_first", first).withColumn("_last", last)


def page_rows(spark: SparkSession, data_dir: str, size: str = "5 minutes", slide: str = "5 seconds",
              lateness: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Kept page requests of the access log with the window-end range each counts in."""
    return counted_requests(requests(read_table(spark, data_dir, "access_log")), size, slide, lateness, delay)


def page_counts(requests_df: DataFrame, size: str = "5 minutes", slide: str = "5 seconds") -> DataFrame:
    """Non-static GET requests per sliding window and URL, all rows counted: ``window_end, url, cnt``."""
    k = window_ratio(size, slide)
    pane = F.floor(micros(F.col("ts")) / F.lit(duration_micros(slide)))
    ranged = only_pages(requests_df).select("url", (pane + 1).alias("_first"), (pane + k).alias("_last"))
    return window_end_range_counts(ranged, slide, ["url"], "_first", "_last")


def rank_pages(counted: DataFrame, n: int = 3, slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per window from rows carrying ``_first``/``_last``: ``window_end, rank, url, cnt``."""
    counts = window_end_range_counts(counted.select("url", "_first", "_last"), slide, ["url"], "_first", "_last")
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt")


def late_requests(counted: DataFrame) -> DataFrame:
    """Requests that count in none of their windows: ``offset, client, user_id, ts, method, url``."""
    return counted.where(F.col("_first") > F.col("_last")).select("offset", "client", "user_id", "ts", "method", "url")


def page_request_counts(spark: SparkSession, data_dir: str, size: str = "5 minutes",
                        slide: str = "5 seconds") -> DataFrame:
    """Requests of every non-static GET URL in every sliding window: ``window_end, url, cnt``."""
    return page_counts(requests(read_table(spark, data_dir, "access_log")), size, slide)


def hot_pages(spark: SparkSession, data_dir: str, n: int = 3, size: str = "5 minutes", slide: str = "5 seconds",
              lateness: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Top ``n`` URLs per window after the lateness rule: ``window_end, rank, url, cnt``."""
    return rank_pages(page_rows(spark, data_dir, size, slide, lateness, delay), n, slide)


def late_access_rows(spark: SparkSession, data_dir: str, size: str = "5 minutes", slide: str = "5 seconds",
                     lateness: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Page requests too late for every window holding them (the hot-pages side output)."""
    return late_requests(page_rows(spark, data_dir, size, slide, lateness, delay))


def hot_pages_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each window's top pages rendered as the fixed text report: ``window_end, report``."""
    return ranking_report(hot_pages(spark, data_dir, n), "url", "pages")


def daily_url_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per UTC day and non-static GET URL, counted exactly: most pages have few."""
    pages = only_pages(requests(read_table(spark, data_dir, "access_log")))
    return pages.groupBy(day_at(F.col("ts")).alias("day"), "url").agg(
        F.count_distinct("client").alias("clients"))


_PARSED = """
WITH l AS (SELECT "offset", string_split(rtrim(line, ' '), ' ') AS f FROM access_log),
t AS (SELECT "offset", f[1] AS client, f[2] AS user_id, f[6] AS method, f[7] AS url, len(f) AS nf,
  CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN timezone('UTC', try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END AS ts FROM l),
p AS (SELECT * FROM t WHERE nf >= 7 AND ts IS NOT NULL),
w AS (SELECT *, epoch_us(ts) AS us,
        max(epoch_us(ts)) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS wm
      FROM p),
k AS (SELECT *, CAST(floor(us / 5000000) AS BIGINT) AS pane FROM w
      WHERE method = 'GET' AND NOT regexp_matches(url, '[.](css|js|ico)$')),
r AS (SELECT *, pane + 1 AS lo0, pane + 60 AS hi,
        CASE WHEN wm IS NULL THEN pane + 1
             ELSE greatest(pane + 1, CAST(floor((wm - 59999000) / 5000000) AS BIGINT) + 1) END AS lo FROM k)
"""

PAGE_REQUEST_COUNTS_SQL = _PARSED + """
SELECT make_timestamptz(e * 5000000) AS window_end, url, count(*) AS cnt
FROM r, LATERAL range(lo0, hi + 1) AS g(e) GROUP BY 1, 2
"""

HOT_PAGES_SQL = _PARSED + """,
c AS (SELECT make_timestamptz(e * 5000000) AS window_end, url, count(*) AS cnt
      FROM r, LATERAL range(lo, hi + 1) AS g(e) GROUP BY 1, 2)
SELECT window_end, CAST(rn AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url COLLATE "binary") AS rn FROM c
) WHERE rn <= 3
"""

LATE_ACCESS_ROWS_SQL = _PARSED + """
SELECT "offset", client, user_id, ts, method, url FROM r WHERE lo > hi
"""


def hot_pages_revisions(spark: SparkSession, data_dir: str, n: int = 3, size: str = "5 minutes",
                        slide: str = "5 seconds", lateness: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Every issue of every window's top ``n`` pages: on time, then once per accepted late row.

    A window is first issued when the watermark passes its end, over the rows
    that arrived before (revision 0).  Each later row still within the
    lateness re-issues it (revisions 1, 2, ... in arrival order), with
    ``trigger_offset`` the offset of that row.  Between two issues only the
    late row's URL gains a request, so each issue is the top ``n`` of the
    previous issue plus that URL: a fold per window over its late rows whose
    state is ``n`` entries.  The last issue of a window equals its
    ``hot_pages`` ranking.

    Returns ``window_end, revision, trigger_offset, rank, url, cnt``.
    """
    slide_us = duration_micros(slide)
    rows = page_rows(spark, data_dir, size, slide, lateness, delay)
    # Windows ending at or before this index had fired when the row arrived.
    fired = F.when(F.col("wm_us").isNull(), F.lit(None)).otherwise(F.floor((F.col("wm_us") + 1_000) / F.lit(slide_us)))
    rows = staged(rows.select("offset", "url", "_first", "_last", fired.alias("_fired")), "page-requests")
    on_lo = F.when(F.col("_fired").isNull(), F.col("_first")).otherwise(F.greatest(F.col("_first"), F.col("_fired") + 1))
    on_time = rows.select("url", on_lo.alias("_lo"), F.col("_last").alias("_hi")).where(F.col("_lo") <= F.col("_hi"))

    late_hi = F.least(F.col("_last"), F.col("_fired"))
    late = rows.where(F.col("_fired").isNotNull() & (F.col("_first") <= late_hi)).select(
        "offset", "url", F.explode(F.sequence(F.col("_first"), late_hi)).alias("_e"))
    w = Window.partitionBy("url", "_e").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    late = late.withColumn("_k", F.count(F.lit(1)).over(w)).join(
        _counts_at(on_time, late.select("url", "_e")), ["url", "_e"])
    updates = late.select("_e", F.lit(True).alias("late"), "offset", "url", (F.col("_k") + F.col("_base")).alias("cnt"))

    base = window_end_range_counts(on_time, slide, ["url"], "_lo", "_hi")
    first_issue = top_n(base, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n).select(
        F.floor(micros(F.col("window_end")) / F.lit(slide_us)).alias("_e"), F.lit(False).alias("late"),
        F.lit(None).cast("bigint").alias("offset"), "url", "cnt")
    steps = first_issue.unionByName(updates).repartition("_e").sortWithinPartitions(
        "_e", "late", "offset", F.when(F.col("late"), F.col("cnt")).otherwise(-F.col("cnt")), "url")
    issues = steps.mapInArrow(_issues(n), "_e bigint, revision int, trigger_offset bigint, rank int, url string, cnt bigint")
    return issues.select(F.timestamp_micros(F.col("_e") * F.lit(slide_us)).alias("window_end"), "revision", "trigger_offset",
                         "rank", "url", "cnt")


def _counts_at(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """``url, _e, _base``: how many rows of ``spans`` (``url, _lo, _hi``) hold each asked window end.

    A running sum per URL over the ends where its count changes or is asked for, so the
    spans are never expanded into their windows.
    """
    no = F.lit(False)
    points = spans.select("url", F.col("_lo").alias("_e"), F.lit(1).alias("_d"), no.alias("_asked")).union(
        spans.select("url", F.col("_hi") + 1, F.lit(-1), no)).union(asked.select("url", "_e", F.lit(0), F.lit(True)))
    points = points.groupBy("url", "_e").agg(F.sum("_d").alias("_d"), F.max("_asked").alias("_asked"))
    w = Window.partitionBy("url").orderBy("_e").rowsBetween(Window.unboundedPreceding, 0)
    return points.withColumn("_base", F.sum("_d").over(w)).where("_asked").select("url", "_e", "_base")


def _issues(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: the first ranking of each window, then one ranking per late row.

    Rows come by window, its first ranking before its late rows in arrival order.  Only the
    current ranking is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, revision, top = None, 0, []
        for batch in batches:
            out = []
            for end, late, offset, url, cnt in zip(*(c.to_pylist() for c in batch.columns)):
                if end != window:
                    window, revision, top = end, 0, []
                if not late:
                    top.append((-cnt, url))
                    out.append((end, 0, None, len(top), url, cnt))
                    continue
                revision += 1
                if len(top) < n or (-cnt, url) < top[-1]:
                    top = sorted([t for t in top if t[1] != url] + [(-cnt, url)])[:n]
                out += [(end, revision, offset, i, u, -k) for i, (k, u) in enumerate(top, 1)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ISSUE.types)], schema=ISSUE)
    return run


HOT_PAGES_REPORT_SQL = """
WITH x AS (""" + HOT_PAGES_SQL + """)
SELECT window_end,
  '窗口结束时间：' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('NO' || rank || ': ' || chr(9) || '页面URL = ' || url || chr(9) || '热门度 = ' || cnt || chr(10), '' ORDER BY rank)
  || chr(10) || repeat('=', 34) || chr(10) || chr(10) AS report
FROM x GROUP BY window_end
"""
