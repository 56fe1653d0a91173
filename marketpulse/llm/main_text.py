"""The main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers and votes for the best one by its path of tags and classes,
numbers left out.  Votes are counted per host.  Each page is then read again and gives the text
under the path with the most votes that it has itself, so that a page with little text, or with a
long notice, follows its host's other pages.

* Null or empty pages give an empty text; a page without a fitting container follows its own vote.
* Repeated rows and pages without a url are extracted like all others (one host for all without).
* Pages of any length are read whole, in batches of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.blocks import read_table
from marketpulse.llm.page_text import best_container, read_page, score, text_under
from marketpulse.llm.words import text_slices
from marketpulse.session import staged

#: A path wins where at least this share of a host's pages votes for it: 20 paths a host at most.
WINNING_SHARE = 0.05
#: A page follows a winning path that holds at least this share of its own best container's score.
FITTING_SHARE = 0.5
SALTS = 64


def host_of(url: str) -> F.Column:
    """The host of a url in lower case, without user, port or ``www.``; empty where there is none."""
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(host, r"^www\.", "")


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 1):
        votes = Counter((host, best_container(read_page(text)).path)
                        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text)
        if votes:
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.int64()),
                 pa.array(votes.values(), pa.int64())], ["host", "path", "n"])


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host, paths``: the winning paths of every host, most votes first."""
    votes = pages.select(host_of(F.col(url)).alias("host"), F.col(page)).mapInArrow(_votes, "host string, path bigint, n bigint")
    counts = votes.groupBy("host", "path").agg(F.sum("n").alias("n"))
    every = counts.withColumn("all", F.sum("n").over(Window.partitionBy("host")))
    winners = every.where(F.col("n") >= F.lit(WINNING_SHARE) * F.col("all")).groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path"))).alias("_w"))
    return winners.select("host", F.col("_w.path").alias("paths"))


def _agreed_text(text: str | None, paths: list[int] | None) -> str:
    if not text:
        return ""
    page = read_page(text)
    best = best_container(page)
    covered: dict[int, float] = {}
    for element in page.containers:
        covered[element.path] = covered.get(element.path, 0.0) + score(element)
    fitting = (p for p in paths or [] if covered.get(p, 0.0) >= FITTING_SHARE * score(best) and p in covered)
    return text_under(page, next(fitting, best.path))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text`` in place of its mark-up."""
    winners = staged(host_paths(pages, url, page), "host-paths").select(
        F.col("host").alias("__host"), F.col("paths").alias("__paths"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt"))
    salt = F.pmod(F.xxhash64(pages[page]), F.lit(SALTS))
    joined = pages.join(winners, (host_of(pages[url]) == F.col("__host")) & (salt == F.col("__salt")), "left")
    kept = [c for c in pages.columns if c != page]
    rows = joined.select(page, "__paths", *kept)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            texts = [_agreed_text(t, p) for t, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], [*kept, "main_text"])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(extract, f"{fields}, main_text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every row of ``pages``: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.length("main_text").cast("long").alias("n_chars"))
