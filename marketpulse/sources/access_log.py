"""Web-server access lines to typed requests.

A line is ``client user - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL`` split on
single spaces.  The time is read as UTC; the offset field is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import DATE_TIME_DMY, first_failure
from ..functions.timecols import parse_at_offset
from .lines import split_parsed

ACCESS_COLUMNS = ["offset", "client", "user_id", "ts", "method", "url"]
ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def access_parts(line: Column) -> Column:
    """Fields of a line split on single spaces; trailing empty fields are dropped."""
    return F.split(F.regexp_replace(F.coalesce(line, F.lit("")), " +\\z", ""), " ", -1)


def access_time(parts: Column) -> Column:
    text = F.get(parts, 3)
    return F.when(text.rlike(DATE_TIME_DMY), parse_at_offset(text, ACCESS_TIME_PATTERN, "+00:00"))


def access_reason(parts: Column, ts: Column) -> Column:
    """Why a line is rejected; null when accepted."""
    return first_failure((F.size(parts) >= 7, "fewer than 7 fields"), (ts.isNotNull(), "bad time"))


def parse_access_lines(lines: DataFrame, line_col: str = "line", key: str = "offset") -> DataFrame:
    """Every line with its request columns, the raw ``line`` and a ``reason``."""
    split = lines.select(key, F.col(line_col).alias("line"), access_parts(F.col(line_col)).alias("_p"))
    p = F.col("_p")
    typed = split.select(key, "line", "_p", F.get(p, 0).alias("client"), F.get(p, 1).alias("user_id"),
                         access_time(p).alias("ts"), F.get(p, 5).alias("method"), F.get(p, 6).alias("url"))
    return typed.select(key, "client", "user_id", "ts", "method", "url", "line",
                        access_reason(F.col("_p"), F.col("ts")).alias("reason"))


def ingest_access_log(lines: DataFrame, on_error: str = "quarantine", line_col: str = "line",
                      key: str = "offset") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` requests of an access log."""
    return split_parsed(parse_access_lines(lines, line_col, key), ACCESS_COLUMNS, on_error, key)


def requests(lines: DataFrame) -> DataFrame:
    """Accepted requests of an access log; rejected lines take no part."""
    return ingest_access_log(lines)[0]


# Static resources are left out of page rankings by URL suffix, case-sensitively.
STATIC_SUFFIXES = ("css", "js", "ico")


def only_pages(df: DataFrame, suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> DataFrame:
    """GET requests whose whole URL does not end in a static suffix.

    ``/a.css?v=1`` and ``/A.JS`` are pages; ``/a.css`` and ``/f.ico`` are not.
    """
    pattern = "\\.(" + "|".join(suffixes) + ")\\z"
    return df.where((F.col("method") == F.lit("GET")) & ~F.coalesce(F.col("url").rlike(pattern), F.lit(False)))
