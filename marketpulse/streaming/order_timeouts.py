"""Streaming order timeouts: each creation finds a payment within the timeout or times out.

An order's events wait in list state until the watermark passes them and
are then replayed in (ts, seq) order.  Open creations are kept with a timer
at their deadline.  A payment settles every open creation before it:
``paid`` when it came less than the timeout after the creation, otherwise
``timeout`` (no later payment can be earlier).  When the watermark passes a
deadline with the creation still open, it times out.  Paid results and
timeouts are one stream with a ``status`` column, split by the sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..plans.orders import CREATE, MSG, PAY

HELD = StructType([StructField("ts_ms", LongType()), StructField("seq", LongType()), StructField("pay", LongType())])
OPEN = StructType([StructField("ts_ms", LongType()), StructField("seq", LongType())])
OUTPUT = StructType([
    StructField("order_id", LongType()), StructField("create_seq", LongType()),
    StructField("create_ts", TimestampType()), StructField("deadline", TimestampType()),
    StructField("status", StringType()), StructField("pay_ts", TimestampType()),
    StructField("pay_seq", LongType()), StructField("msg", StringType())])


def _ts(ms):
    return None if ms is None else pd.Timestamp(int(ms), unit="ms", tz="UTC")


class OrderTimeoutProcessor(StatefulProcessor):
    def __init__(self, timeout_ms: int = 900_000):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)
        self.open = handle.getListState("open", OPEN)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        held = [(int(pd.Timestamp(t).value // 1_000_000), int(s), int(k == PAY))
                for t, s, k in zip(frame["ts"], frame["seq"], frame["event_type"])]
        self.held.appendList(held)
        for t in sorted({h[0] for h in held}):
            self.handle.registerTimer(t)
        return iter([])

    def _result(self, order_id, create, status, pay=None):
        deadline = create[0] + self.timeout_ms
        return {"order_id": order_id, "create_seq": create[1], "create_ts": _ts(create[0]), "deadline": _ts(deadline),
                "status": status, "pay_ts": _ts(pay[0]) if pay else None, "pay_seq": pay[1] if pay else None,
                "msg": MSG["paid"] if status == "paid" else f"timeout : +{deadline}"}

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        order_id = int(key[0])
        held = list(self.held.get()) if self.held.exists() else []
        ready = sorted((h for h in held if h[0] < wm), key=lambda h: (h[0], h[1]))
        rest = [h for h in held if h[0] >= wm]
        waiting = list(self.open.get()) if self.open.exists() else []
        out = []
        for ts_ms, seq, is_pay in ready:
            if is_pay:
                for c in waiting:
                    out.append(self._result(order_id, c, "paid" if ts_ms - c[0] < self.timeout_ms else "timeout",
                                            (ts_ms, seq) if ts_ms - c[0] < self.timeout_ms else None))
                waiting = []
            else:
                waiting.append((ts_ms, seq))
                self.handle.registerTimer(ts_ms + self.timeout_ms)
        still = []
        for c in waiting:
            if c[0] + self.timeout_ms <= wm and not any(h[0] < c[0] + self.timeout_ms for h in rest if h[2]):
                out.append(self._result(order_id, c, "timeout"))
            else:
                still.append(c)
        if rest:
            self.held.put(rest)
        else:
            self.held.clear()
        if still:
            self.open.put(still)
        else:
            self.open.clear()
        if out:
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def order_timeouts_stream(events: DataFrame, timeout_ms: int = 900_000, delay: str = "0 seconds") -> DataFrame:
    """Creation outcomes of an order-event stream: ``status`` is ``paid`` or ``timeout``."""
    kept = events.where(F.col("event_type").isin(CREATE, PAY)).select("order_id", "event_type", "ts", "seq")
    return kept.withWatermark("ts", delay).groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=OrderTimeoutProcessor(timeout_ms), outputStructType=OUTPUT,
        outputMode="Append", timeMode="EventTime")
