"""Comma-separated log lines to typed rows, with quarantine of bad lines.

A feed is described by its fields in wire order.  Every line of a feed gets
its typed columns and a ``reason`` that is null when the line is accepted;
accepted and rejected rows are then two filters of the same DataFrame, so a
job writing both computes the parse once.  Everything is a column
expression, so lines from a file, a table or a topic are handled alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rows import rows_where
from ..functions.parsing import epoch_millis_text, epoch_seconds_text, first_failure, strict_int, strict_long

LONG, INT, TEXT, EPOCH_S, EPOCH_MS = "long", "int", "text", "epoch_s", "epoch_ms"


@dataclass(frozen=True)
class Feed:
    name: str
    fields: tuple[tuple[str, str], ...]  # (column, kind), in wire order

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]


# The six CSV feeds and their wire fields.
FEEDS = {
    "behavior": Feed("behavior", (("user_id", LONG), ("item_id", LONG), ("category_id", INT),
                                  ("behavior", TEXT), ("ts", EPOCH_S))),
    "ad_click": Feed("ad_click", (("user_id", LONG), ("ad_id", LONG), ("province", TEXT),
                                  ("city", TEXT), ("ts", EPOCH_S))),
    "login": Feed("login", (("user_id", LONG), ("ip", TEXT), ("event_type", TEXT), ("ts", EPOCH_S))),
    "order": Feed("order", (("order_id", LONG), ("event_type", TEXT), ("tx_id", TEXT), ("ts", EPOCH_S))),
    "receipt": Feed("receipt", (("tx_id", TEXT), ("pay_channel", TEXT), ("ts", EPOCH_S))),
    "marketing": Feed("marketing", (("user_id", TEXT), ("behavior", TEXT), ("channel", TEXT), ("ts", EPOCH_MS))),
}


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """A text log, one ``value`` row per line, as a table or a stream.

    A table's lines get an ``offset``, unique and rising along every file.  A stream's lines get
    theirs per micro-batch, where ``streaming.ingest`` takes them.
    """
    if stream:
        return spark.readStream.text(path)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("offset"), "value")


def _typed(kind: str, text: Column) -> Column:
    if kind == LONG:
        return strict_long(text)
    if kind == INT:
        return strict_int(text)
    if kind == EPOCH_S:
        return epoch_seconds_text(text)
    if kind == EPOCH_MS:
        return epoch_millis_text(text)
    return text


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line, keeping empty ones."""
    return F.split(F.coalesce(line, F.lit("")), ",", -1)


def typed_fields(feed: Feed, parts: Column) -> list[Column]:
    """Typed columns of a feed from its split fields (null where a field does not convert)."""
    return [_typed(kind, F.get(parts, i)).alias(name) for i, (name, kind) in enumerate(feed.fields)]


def feed_reason(feed: Feed, parts: Column, typed: dict[str, Column]) -> Column:
    """Why a line is rejected, from its split fields and typed columns; null when accepted."""
    checks = [(F.size(parts) >= len(feed.fields), f"fewer than {len(feed.fields)} fields")]
    checks += [(typed[name].isNotNull(), f"bad {name}") for name, kind in feed.fields if kind != TEXT]
    return first_failure(*checks)


def parse_feed(lines: DataFrame, feed: str, line_col: str = "line", keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Every line with its typed fields, the raw ``line`` and a ``reason`` (null when accepted).

    The split and the conversions are separate projections, so each is
    computed once per line and reused by the checks.
    """
    spec = FEEDS[feed]
    split = lines.select(*keep, F.col(line_col).alias("line"), split_fields(F.col(line_col)).alias("_parts"))
    typed = split.select(*keep, "line", "_parts", *typed_fields(spec, F.col("_parts")))
    reason = feed_reason(spec, F.col("_parts"), {c: F.col(c) for c in spec.columns})
    return typed.select(*keep, *spec.columns, "line", reason.alias("reason"))


def checked_rows(parsed: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``columns`` of every row; the first row with a reject reason stops the job.

    The rows come out of a generator, so the check runs whatever columns are read later.
    """
    message = F.concat(F.lit("rejected input at "), F.col(key).cast("string"), F.lit(": "), F.col("reason"))
    row = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.inline(F.when(F.col("reason").isNull(), row).otherwise(F.raise_error(message))))


def split_parsed(parsed: DataFrame, columns: list[str], on_error: str, key: str = "offset",
                 reject_cols: tuple[str, ...] = ("line",)) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` from rows carrying a ``reason``; ``on_error="fail"`` raises instead."""
    if on_error == "quarantine":
        good = rows_where(parsed, F.col("reason").isNull(), columns)
        bad = rows_where(parsed, F.col("reason").isNotNull(), [key, *reject_cols, "reason"])
        return good, bad
    if on_error == "fail":
        return checked_rows(parsed, columns, key), rows_where(parsed, F.lit(False), [key, *reject_cols, "reason"])
    raise ValueError("on_error is 'quarantine' or 'fail'")


def ingest_feed(lines: DataFrame, feed: str, on_error: str = "quarantine", source_col: str | None = "source",
                line_col: str = "line", key: str = "offset") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` rows of one feed; ``on_error="fail"`` raises on a bad line.

    With ``source_col``, only lines whose source is exactly the feed's name are read.
    """
    if source_col:
        lines = lines.where(F.col(source_col) == F.lit(feed))
    parsed = parse_feed(lines, feed, line_col, keep=(key,))
    return split_parsed(parsed, [key, *FEEDS[feed].columns], on_error, key)
