"""Streaming ingestion: typed rows to one output per feed, rejects to a quarantine.

Every micro-batch is parsed once.  Its accepted rows and its rejects are published together
(``streaming.outputs``), so each input line is in exactly one output, once, however often the
batch runs.  The quarantine keeps lines and messages unchanged, as ``plans.ingest.ingest_quarantine``
does for whole tables; ``replay_quarantine`` mends lines with a known formatting fault later and
adds them to their feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rows import rows_where
from ..plans.ingest import QUARANTINE_COLUMNS, judged_lines, mend_line
from ..sources.access_log import ACCESS_COLUMNS, parse_access_lines
from ..sources.changelog import TRADE_COLUMNS, USER_COLUMNS, parse_trade_changes, parse_user_changes
from ..sources.lines import FEEDS, parse_feed
from .io import folder_names, start
from .outputs import read_output, write_outputs

QUARANTINE, RECOVERED = "quarantine", "recovered"
# Positions of lines without an offset: room for 2^44 in each micro-batch.
BATCH_SPAN = 1 << 44


def _with_offset(raw: DataFrame, batch_id: int) -> DataFrame:
    """Text lines of a file get a position that is unique and keeps the order within each file."""
    if "offset" in raw.columns:
        return raw
    return raw.withColumn("offset", F.monotonically_increasing_id() + F.lit(batch_id * BATCH_SPAN))


def _parsed(raw: DataFrame, origin: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Per feed of ``origin``: every row with its typed columns, raw ``value`` and ``reason``, and the typed columns' names."""
    if origin == "log_lines":
        return {f: (parse_feed(raw.where(F.col("source") == f), f).withColumnRenamed("line", "value"),
                    ["offset", *FEEDS[f].columns]) for f in FEEDS}
    if origin in FEEDS:
        return {origin: (parse_feed(raw, origin, "value").withColumnRenamed("line", "value"), ["offset", *FEEDS[origin].columns])}
    if origin == "access_log":
        return {"access": (parse_access_lines(raw).withColumnRenamed("line", "value"), ACCESS_COLUMNS)}
    if origin == "user_binlog":
        return {"user_change": (parse_user_changes(raw), USER_COLUMNS)}
    if origin == "trade_binlog":
        return {"trade_change": (parse_trade_changes(raw), TRADE_COLUMNS)}
    raise ValueError(f"no ingest job for {origin}")


def ingest_query(raw: DataFrame, folder: str, checkpoint: str, origin: str = "log_lines",
                 available_now: bool = False) -> StreamingQuery:
    """Start ingesting ``raw``; outputs are ``folder/<feed>`` and ``folder/quarantine``.

    ``origin`` is ``log_lines`` (all feeds, by ``source``), the name of one feed whose lines are
    in ``value``, ``access_log``, ``user_binlog`` or ``trade_binlog``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = _with_offset(batch, batch_id).persist()
        outputs, rejects, cached = {}, [], [batch]
        for feed, (parsed, columns) in _parsed(batch, origin).items():
            cached.append(parsed.persist())
            outputs[feed] = rows_where(parsed, F.col("reason").isNull(), columns)
            rejects.append(rows_where(parsed, F.col("reason").isNotNull(), ["offset", "value", "reason"])
                           .withColumn("feed", F.lit(feed)))
        if origin == "log_lines":
            unknown = batch.where(~F.coalesce(F.col("source").isin(*FEEDS), F.lit(False)))
            rejects.append(unknown.select("offset", F.col("line").alias("value"), F.lit("unknown source").alias("reason"),
                                          F.col("source").alias("feed")))
        every = rejects[0]
        for part in rejects[1:]:
            every = every.unionByName(part)
        outputs[QUARANTINE] = every.withColumn("origin", F.lit(origin)).select(*QUARANTINE_COLUMNS)
        write_outputs(folder, batch_id, outputs)
        for frame in cached:
            frame.unpersist()

    return start(raw, checkpoint, batch=publish, available_now=available_now)


def feed_rows(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """All rows of a feed: accepted at once, or recovered by a replay."""
    rows = read_output(spark, folder, feed)
    if folder_names(spark, f"{folder}/{RECOVERED}/{feed}"):
        rows = rows.unionByName(spark.read.parquet(f"{folder}/{RECOVERED}/{feed}"))
    return rows


def _recovered_offsets(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Offsets that earlier replays added to a feed."""
    if folder_names(spark, f"{folder}/{RECOVERED}/{feed}"):
        return spark.read.parquet(f"{folder}/{RECOVERED}/{feed}").select("offset")
    return spark.createDataFrame([], "offset bigint")


def replay_quarantine(spark: SparkSession, folder: str) -> dict[str, int]:
    """Mend quarantined feed lines and add those now accepted to their feeds; returns the number added per feed.

    Lines added before are passed over, so a repeated replay adds nothing.  The quarantine keeps
    its record of every reject.
    """
    held = read_output(spark, folder, QUARANTINE).where(F.col("feed").isin(*FEEDS))
    mended = held.select("offset", F.col("feed").alias("source"), mend_line(F.coalesce("value", F.lit(""))).alias("line"))
    good = judged_lines(mended).where(F.col("reason").isNull())
    added = {}
    for feed, spec in FEEDS.items():
        fresh = good.where(F.col("source") == feed).join(_recovered_offsets(spark, folder, feed), "offset", "left_anti")
        rows = rows_where(parse_feed(fresh, feed), F.col("reason").isNull(), ["offset", *spec.columns]).persist()
        added[feed] = rows.count()
        if added[feed]:
            rows.write.mode("append").parquet(f"{folder}/{RECOVERED}/{feed}")
        rows.unpersist()
    return added
