"""Streaming click-fraud cap with the blacklist as a side output.

Clicks are keyed by user, ad and calendar day at UTC+8.  A key's clicks wait
in list state until the watermark passes them and are then counted in
(ts, seq) order: the first ``max_count`` pass, the next one raises the
day's single blacklist warning, later ones are dropped.  A timer at the end
of the day clears the key once the watermark passes it, so the cap resets
on the event-time calendar and state never outlives its day.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.timecols import day_at, offset_micros
from ..plans.marketing import BLACKLIST_MSG, CAP, CAP_TZ

HELD = StructType([StructField("ts_ms", LongType()), StructField("seq", LongType()),
                   StructField("province", StringType()), StructField("city", StringType())])
COUNT = StructType([StructField("n", LongType())])
OUTPUT = StructType([
    StructField("seq", LongType()), StructField("user_id", LongType()), StructField("ad_id", LongType()),
    StructField("province", StringType()), StructField("city", StringType()), StructField("ts", TimestampType()),
    StructField("day", DateType()), StructField("status", StringType()), StructField("msg", StringType())])


class ClickCapProcessor(StatefulProcessor):
    def __init__(self, max_count: int = CAP, tz: str = CAP_TZ):
        self.max_count = max_count
        self.offset_ms = offset_micros(tz) // 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)
        self.count = handle.getValueState("count", COUNT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        held = [(int(pd.Timestamp(t).value // 1_000_000), int(s), p, c)
                for t, s, p, c in zip(frame["ts"], frame["seq"], frame["province"], frame["city"])]
        self.held.appendList(held)
        for t in sorted({h[0] for h in held}):
            self.handle.registerTimer(t)
        day_end_ms = (pd.Timestamp(key[2]).value // 1_000_000 + 86_400_000) - self.offset_ms
        self.handle.registerTimer(int(day_end_ms))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        user, ad, day = int(key[0]), int(key[1]), pd.Timestamp(key[2]).date()
        held = list(self.held.get()) if self.held.exists() else []
        ready = sorted((h for h in held if h[0] < wm), key=lambda h: (h[0], h[1]))
        rest = [h for h in held if h[0] >= wm]
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for ts_ms, seq, province, city in ready:
            n += 1
            if n <= self.max_count or n == self.max_count + 1:
                passed = n <= self.max_count
                out.append({"seq": seq, "user_id": user, "ad_id": ad, "province": province, "city": city,
                            "ts": pd.Timestamp(ts_ms, unit="ms", tz="UTC"), "day": day,
                            "status": "pass" if passed else "blacklist",
                            "msg": None if passed else BLACKLIST_MSG})
        day_end_ms = (pd.Timestamp(key[2]).value // 1_000_000 + 86_400_000) - self.offset_ms
        if wm > day_end_ms and not rest:
            self.held.clear()
            self.count.clear()
        else:
            if rest:
                self.held.put(rest)
            else:
                self.held.clear()
            self.count.update((n,))
        if out:
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def capped_clicks_stream(clicks: DataFrame, max_count: int = CAP, tz: str = CAP_TZ,
                         delay: str = "0 seconds") -> DataFrame:
    """Passing clicks (``status = 'pass'``) and blacklist warnings (``'blacklist'``) of a click stream."""
    keyed = clicks.withWatermark("ts", delay).withColumn("day", day_at(F.col("ts"), tz))
    return keyed.select("user_id", "ad_id", "day", "seq", "province", "city", "ts").groupBy(
        "user_id", "ad_id", "day").transformWithStateInPandas(
        statefulProcessor=ClickCapProcessor(max_count, tz), outputStructType=OUTPUT,
        outputMode="Append", timeMode="EventTime")


def click_cap_query(clicks: DataFrame, sink: str, checkpoint: str, max_count: int = CAP, tz: str = CAP_TZ,
                    delay: str = "0 seconds", available_now: bool = False) -> StreamingQuery:
    """Run the cap; passing clicks and blacklist warnings land in ``status=pass`` and ``status=blacklist``."""
    writer = (capped_clicks_stream(clicks, max_count, tz, delay).writeStream
              .option("checkpointLocation", checkpoint).partitionBy("status"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.format("parquet").option("path", sink).start()
